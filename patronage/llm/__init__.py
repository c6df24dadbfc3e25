"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this package.  Every operator takes
DataFrames, selects the columns it needs by name first (so extra columns never
clash) and returns a DataFrame.
"""
