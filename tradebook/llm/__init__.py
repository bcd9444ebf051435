"""Operators that turn a text corpus into training data. Nothing else in the library depends on them.

Each operator reads only the columns it needs, usually ``doc_id`` and ``text``, so extra input columns
never cause name collisions. Null text is treated as an empty string, and empty input gives an empty result.
``jobs`` applies the operators to a directory of tables.
"""
