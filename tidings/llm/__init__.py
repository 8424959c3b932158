"""Preparing document collections for training language models.

Each module holds one operation on a table of documents: quality rules, mixing
to target weights, language identification, near-duplicate detection and so
on. ``queries`` applies them to a folder of stored tables with production
settings. Nothing else in the library imports this subpackage.
"""
