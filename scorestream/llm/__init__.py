"""Operators that turn crawled text into training data for language models.

Each module holds one operator over plain DataFrames; ``queries`` applies them to
the stored tables ``documents``, ``pages``, ``embeddings``, ``labels`` and
``benchmark``.
"""
