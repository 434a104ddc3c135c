"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general DataFrame interface and a function of a session and
a folder of tables that applies it to a whole table. Nothing else in the library imports this
subpackage.
"""
