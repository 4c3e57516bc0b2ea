"""Operators that prepare a text corpus for training language models.

They take documents as rows of (``doc_id``, ``text``) and ignore any other columns. Nothing else in marquee depends
on this package.
"""
