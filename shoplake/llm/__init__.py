"""Operators that prepare text corpora for training language models.

Each module holds one operator: a general function from DataFrames to a
DataFrame, and a job of ``(spark, folder)`` that applies it to a whole stored
table.  Intermediate results that feed several branches are written to the
cluster's shared checkpoint folder (``staging.staged``), so a lost executor costs
only the tasks it ran.
"""
