"""Operators that prepare text for training language models.

Each module holds one operator with its general interface, and the job that
applies it to a table of the corpus.  Jobs read ``<base>/<table>.parquet``.
"""
