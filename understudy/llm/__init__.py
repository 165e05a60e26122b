"""Operators that turn a raw text corpus into training data for language models.

A corpus is a table with an integer ``doc_id`` and a string ``text``. Both are nullable, and the
table may contain duplicate rows and extra columns; each operator documents how it handles these
cases. Empty input always produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
