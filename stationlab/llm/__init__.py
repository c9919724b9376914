"""Preparing text and embeddings as training data for language models.

Each module holds one operator with a general interface; ``jobs`` applies them
to the tables of a dataset folder.  Nothing outside this package imports it.
"""
