"""Operators for preparing text and embedding corpora for model training.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to the standard tables of a corpus folder.
"""
