"""Prepare language model training data from raw text.

The operators take a DataFrame of documents with the columns `doc_id` and `text`. Operators that return documents
pass other columns through and overwrite any input column with the same name as an output column.
"""
