"""Operators that prepare text collections for language-model training.

Every operator takes and returns DataFrames. Documents are identified by an id
column and carry a text column; other columns are ignored unless an operator
says otherwise.
"""
