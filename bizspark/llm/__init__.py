"""Operators for preparing language-model training data.

Each module holds one operator with its general interface, followed by a job of
``(spark, folder)`` that applies it to the tables of a folder.
"""
