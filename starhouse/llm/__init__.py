"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, null text is treated as empty, each row is a separate document even if its id
is null or duplicated, text is never truncated, and empty input produces empty output.
Operators that return a new table ignore all other columns, and those that return the documents
pass them through unchanged, so no column name is reserved.
"""
