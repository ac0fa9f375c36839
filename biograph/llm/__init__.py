"""Operators that turn a raw text corpus into training data for language models.

A documents DataFrame has an integer ``doc_id`` and a string ``text``. Unless documented otherwise,
an operator ignores all other columns regardless of name, treats null text as empty, processes
duplicate rows and rows with a null id like any other, and returns no rows for empty input.

The rest of the library does not depend on this package.
"""
