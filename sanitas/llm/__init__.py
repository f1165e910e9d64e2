"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and column names, reads only the columns it
names (others, whatever they are called, are ignored) and returns one row per
input row unless its docstring says otherwise.
"""
