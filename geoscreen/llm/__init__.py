"""Operators that prepare a text corpus for language-model training.

Each module holds one operator and the query that applies it to a folder of
tables.  A document is a row with an id (``doc_id``) and a text (``text``); any
other columns travel along untouched and never clash with an operator's own.
"""
