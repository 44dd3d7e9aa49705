"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Operators that annotate rows preserve the input
columns, overwriting any that share a name with an output column.
"""
