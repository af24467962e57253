"""Preparation of text corpora for language-model training.

URL rules, main-text extraction, exact sharding, token files, packing,
decontamination, duplicate and near-duplicate detection, toxicity grades,
quality scores, document fingerprints, ranked search and vector compression,
each as a DataFrame operator.  ``jobs`` holds the
corpus jobs that apply them to stored tables.
"""
