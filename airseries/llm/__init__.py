"""Prepare a text corpus for language-model training: filter, deduplicate, score and pack it.

Every operator takes a DataFrame of documents with an integer `doc_id` and a string `text`. Extra
columns never affect an operator, regardless of their names. Operators that annotate or clean rows
pass extra columns through, overwriting only those that share a name with an output column.
"""
