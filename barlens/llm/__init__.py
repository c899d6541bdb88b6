"""Operators that prepare training text, pages and embeddings for language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions and a job
``(spark, folder)`` that applies it to its whole input table.

Rules they share. Ids are longs that identify a row; documents without an id
are never compared with others. Rows that repeat an id share one result. Extra
input columns are ignored, whatever their names.
"""
