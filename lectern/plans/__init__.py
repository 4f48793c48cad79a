"""Batch jobs. Each reads the tables it needs from a folder of Parquet files
(``root``), runs an operator chain, writes any sinks the job delivers to,
and returns its result as a DataFrame."""
