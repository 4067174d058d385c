"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface over DataFrames and a
function of ``(spark, root)`` that applies it to the tables in a folder.
"""
