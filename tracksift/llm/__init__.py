"""Operators for preparing large text collections as model training data.

Each module holds one operator over plain DataFrames; queries.py applies them
to the tables of a data folder.  Nothing outside this subpackage imports it.
"""
