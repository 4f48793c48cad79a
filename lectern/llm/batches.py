"""How documents reach Python functions: in small Arrow batches."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Bounds what a task holds of long texts at once; functions keep their tables from batch to batch.
SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


def bound_batches(spark: SparkSession) -> SparkSession:
    """Apply the batch limits to the session."""
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    return spark
