"""Operators that prepare text for language-model training.

Nothing else in the library imports this package. Each module holds one
operator as a function from DataFrames to a DataFrame; ``jobs`` holds the
registered jobs that apply the operators to whole tables.
"""
