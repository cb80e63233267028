"""Classifiers built on fuzzy sets, serving as both their main use case and their benchmark."""
