"""Operators that prepare a text corpus for training language models.

Each takes DataFrames with conventional column names (``doc_id`` and ``text``; ``page_id``, ``url`` and ``html``;
``vec_id`` and ``embedding``) and reads only the columns it needs, so extra columns never collide with internal ones.
Nothing else in the library depends on this package.
"""
