"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operation: the general function with its parameters, and
a job ``(spark, folder_of_tables) -> DataFrame`` that applies it to a whole table.
"""
