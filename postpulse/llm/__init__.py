"""Operators that prepare text for language-model training.

Each module holds one operator; ``queries`` applies them to the tables of a
folder.  Nothing outside this package imports it.
"""
