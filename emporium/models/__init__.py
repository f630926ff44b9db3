"""Low-review risk model study on Spark ML.

A reviewed order is *low review* when its mean score is at most 2.  The study
predicts that flag from 18 order features known once the order is delivered
(so it is a post-delivery risk model), compares several classifiers on a
stratified 80/20 split, tunes probability thresholds for F1 and reports
impurity importances.
"""
