"""Whole runs and path-level entry points of the analyses."""
