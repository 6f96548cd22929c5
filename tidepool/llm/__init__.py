"""Operators for preparing language-model training data from a table of documents.

Each module holds one operator with its own general interface and a thin job of
(spark, folder of tables) that applies it to the whole ``documents`` table.
"""
