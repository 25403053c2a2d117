"""Operators that prepare a text corpus for training a language model.

Each operator takes and returns DataFrames. Unless documented otherwise, it treats null text as
empty, returns one row per input row (including duplicates), passes other columns through
unchanged, and overwrites any input column with the same name as an output column.
"""
