"""Operators for building language-model training data from large document tables.

Each module holds one operator over plain DataFrames; ``queries`` applies them to a folder of
tables.  Nothing outside this subpackage imports it.
"""
