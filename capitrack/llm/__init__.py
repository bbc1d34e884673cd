"""Operators that prepare a text corpus for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame that
keeps its caller's columns and adds its own.  ``jobs`` applies every operator to
the stored ``documents`` table.  Nothing outside this package imports it.
"""
