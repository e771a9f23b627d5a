"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text``. Each operator reads only its documented columns, so other columns may
have any name. Unless documented otherwise, operators return one row per input row (even with duplicate rows, duplicate
ids or null ids), treat null text as empty, never truncate long text, and return an empty result for empty input. Each
document's text must fit in a single task's memory.
"""
