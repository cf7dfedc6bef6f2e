"""Operators that prepare a text corpus for training a language model.

They take a DataFrame of documents with `doc_id` and `text`, plus `source`, `lang` and `n_chars` where
documented. Other columns are never read, so their names cannot collide with output columns. Nothing else
in the library imports this package.
"""
