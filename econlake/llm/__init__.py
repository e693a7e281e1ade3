"""Operators that turn a web-scale corpus into training data for language models.

Unless documented otherwise, an operator preserves all input rows and columns and adds its output
columns. An output column replaces any input column of the same name.
Nothing else in the library depends on this package.
"""
