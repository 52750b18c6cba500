"""rigflow: drilling and retail analytics on Spark DataFrames.

The package turns XML well logs into typed tables and CSV files, reads and checks
Kafka telemetry (batch and Structured Streaming), profiles tabular data, trains and
explains fault and failure models with Spark ML, and clusters products with k-means.

Layout:

- ``rigflow.sources``: readers and writers (XML documents, retail CSV, Kafka records).
- ``rigflow.functions``: column expressions shared by the operators.
- ``rigflow.operators``: DataFrame-in, DataFrame-out building blocks.
- ``rigflow.plans``: end-to-end jobs that take ``(spark, data_dir)`` and return a DataFrame.
- ``rigflow.streaming``: Structured Streaming jobs over telemetry topics.
"""

__version__ = "0.1.0"
