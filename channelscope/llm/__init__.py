"""Preparation of text corpora for language models.

Operators work on DataFrames and return DataFrames: tokenising, packing, near-duplicate and
repeated-passage removal, language and toxicity models, surrogates for personal data, and vector
search.  `jobs` applies them to the tables below a folder.
"""
