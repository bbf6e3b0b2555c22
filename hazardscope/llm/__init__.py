"""Operators that prepare text for training language models, and their queries.

Each module holds one operator with a general interface; ``jobs`` applies them
to the tables of a folder.  Nothing else in the package imports this one.
"""
