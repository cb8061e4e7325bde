"""Operators that prepare text collections for language-model training.

Each module holds one operator with a DataFrame-in, DataFrame-out interface.
``jobs`` applies them to a folder of tables.
"""
