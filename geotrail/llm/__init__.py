"""Preparing text corpora for training: counting, cleaning, de-duplicating, mixing and packing documents.

Each module holds one operator with its own parameters; ``queries`` applies
them to the tables of a folder. Nothing else in the library imports this
subpackage.
"""
