"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Both may contain
duplicates and nulls. Every operator processes the full text of each document.
"""
