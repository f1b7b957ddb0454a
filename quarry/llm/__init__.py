"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface and, where it
applies, the thin query over the ``documents`` table that reports its digest.
"""
