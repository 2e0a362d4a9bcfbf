"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents. Operators read
only the columns named in their arguments, so other columns may have any
names, and treat a null text as an empty one.
"""
