"""Operators that prepare a text corpus for language-model training.

Each module holds one operator: a function from DataFrames to DataFrames with
its own parameters and full results (texts, spans, scores).  ``queries``
applies them to the tables of a folder and derives short per-document digests.
"""
