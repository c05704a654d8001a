"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions on DataFrames; ``queries`` applies them to
the tables of a folder.
"""
