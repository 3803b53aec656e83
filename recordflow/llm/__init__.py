"""Operators that prepare a text corpus for language-model training.

Each module holds one operator; `queries` applies them to the tables of a data
folder.  Nothing outside this package imports it.
"""
