"""Preparing text corpora for language-model training.

Each module holds one job of the pipeline: quality sampling, repeated-line
removal, near-duplicate detection, source mixing, packing, nearest-vector
search, web-page text extraction, toxicity scoring, personal-data search,
edit-tolerant fingerprints, alignment of two tokenizers and sampling towards a
target set.  ``queries`` applies them to stored tables.
Nothing else in the library imports this package.
"""
