"""Operators for preparing language-model training data on Spark.

Each module holds one operator with a general DataFrame interface and a thin
job ``(spark, data_dir)`` that applies it to a whole table.
"""
