"""Operators that turn a document corpus into training data for language models.

They take DataFrames with ``doc_id`` and ``text`` and ignore other columns unless documented
otherwise. ``queries`` applies each of them to whole tables. Nothing else in the library depends on
this subpackage.
"""
