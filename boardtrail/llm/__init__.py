"""Operators that prepare a text corpus for training language models.

They take DataFrames with ``doc_id`` and ``text`` columns and read no other columns unless documented. Nothing else
in the library depends on this subpackage.
"""
