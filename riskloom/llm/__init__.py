"""Operators that prepare text, vector and web-page corpora for training language models.

Each module holds one operator with a general DataFrame interface; ``jobs`` applies them to the
corpus tables. Nothing outside this subpackage depends on it.
"""
