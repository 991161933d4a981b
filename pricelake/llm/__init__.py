"""Operators that turn a corpus of documents into training data for language models.

They take a DataFrame with an integer `doc_id` column and a `text` column. Unless documented otherwise, null text
is treated as empty, every row is a document even if its id is null or duplicated, extra columns are ignored or
passed through unchanged regardless of their names, and empty input produces empty output.
"""
