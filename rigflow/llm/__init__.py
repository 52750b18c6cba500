"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface and one job
``job(spark, data_dir) -> DataFrame`` that applies it to the tables of a corpus folder.
"""
