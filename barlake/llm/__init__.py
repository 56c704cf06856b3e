"""Operators that prepare text corpora for training language models.

Deduplication, decontamination, quality scoring, main-text extraction, packing and token files,
each a function from DataFrame to DataFrame.  Nothing else in the library imports this package.
"""
