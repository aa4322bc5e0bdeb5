"""inkwell: ingest, prepare, train on, score and evaluate labelled image tables with Spark.

Samples, model weights and metrics are ordinary DataFrames. Column expressions do the
per-row work; NumPy inside Arrow-batched UDFs does the network maths; Spark partitions,
shuffles and aggregates everything else.
"""

__version__ = "0.1.0"
