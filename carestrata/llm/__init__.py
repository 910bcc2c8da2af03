"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer `doc_id` column and a `text` column. Operators that return
the input rows preserve any other columns, and an added column overwrites one with the same name.
"""
