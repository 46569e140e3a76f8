"""Operators that turn a document table into language-model training data.

Each module holds one operator: a function from DataFrame to DataFrame that
works on whole texts and the whole table.  ``queries`` applies them to the
tables of a folder with production parameters.
"""
