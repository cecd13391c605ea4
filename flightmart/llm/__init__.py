"""Operators that prepare text and vectors for training language models.

Each module holds one operator over DataFrames; :mod:`flightmart.llm.queries`
applies them to a folder of tables. Nothing else in the library imports this
subpackage.
"""
