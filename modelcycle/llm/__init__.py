"""Preparation of large text corpora for language-model training.

Every module holds one operation on a table of documents, pages or vectors.  Each operation takes
and returns DataFrames; the functions that take ``(spark, data_dir)`` apply it to a whole table.
"""
