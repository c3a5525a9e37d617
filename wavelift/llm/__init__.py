"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text`` columns, both of which may contain duplicates or
nulls. Operators that add columns overwrite any with the same name and preserve the rest.
"""
