"""Operators that turn a raw document corpus into training data.

Each module holds one operator as functions over DataFrames; ``queries`` binds
them to a folder of tables.
"""
