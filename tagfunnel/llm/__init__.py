"""Preparing text, vector and web-page tables as training data for language models.

Each module holds one operator with a general interface and a query that
applies it to a whole table of a data folder.
"""
