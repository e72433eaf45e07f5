"""Preparation of language-model training data as Spark jobs.

Each module holds one operator that takes and returns DataFrames; ``jobs.py``
applies the operators to a folder of tables. Nothing outside this subpackage
imports it.
"""
