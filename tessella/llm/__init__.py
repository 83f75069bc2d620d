"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and, at its end, the
query that applies it to the standard tables (``documents``, ``labels``,
``embeddings``) in a folder.
"""
