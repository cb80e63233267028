"""Operators that turn raw pages, documents and embeddings into training data for language models.

``jobs`` applies each operator to a directory of tables. Nothing else in the library imports this package.
"""
