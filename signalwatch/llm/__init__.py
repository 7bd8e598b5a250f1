"""Operators that prepare text, web pages and embeddings as model training data.

Each module holds one operator with its own general interface; ``queries``
holds the jobs over a folder of tables. Nothing outside this package imports it.
"""
