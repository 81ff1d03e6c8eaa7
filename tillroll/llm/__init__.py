"""Operators that prepare text for training language models.

Each operator is a module with a general function on DataFrames; ``queries``
applies them to a folder of tables.  Nothing else in the library imports this
subpackage.
"""
