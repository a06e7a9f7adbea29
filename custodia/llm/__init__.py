"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
``documents`` and ``embeddings`` tables of a folder with production settings.
Nothing else in the library depends on this subpackage.
"""
