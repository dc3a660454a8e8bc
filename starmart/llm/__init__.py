"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns a DataFrame.  ``queries`` applies
each one to the tables of a folder with production parameters; the other
modules hold the operators themselves, each with its own general interface.
"""
