"""Operators that prepare text corpora for language-model training.

Filtering, duplicate removal, search, tokenising and packing over a table of
documents. Inside a task the texts of many rows are handled as one flat byte
array (``textarrays``); Spark places, shuffles and groups the work.
"""
