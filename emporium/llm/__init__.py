"""Preparation of text corpora for language-model training: filters,
duplicate removal, private-data and secret scans, source mixing, token files.

Nothing else in the package depends on this subpackage."""
