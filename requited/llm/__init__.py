"""Operators that turn a raw corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise, null text is treated as
empty, duplicate rows are preserved, empty input produces empty output, and other columns pass through. An input
column with the same name as an output column is overwritten.
"""
