"""lectern: Spark jobs for a keyed stream of JSON article messages.

The package reads raw topic messages (Kafka envelopes, or their Parquet dump),
parses them with a fixed or an open schema, flags them processed, sets
unreadable ones aside and delivers the results to a processed topic and a
document store. The same DataFrame transforms serve batch backfills and
checkpointed Structured Streaming jobs.

Layout:

* ``lectern.functions``  column expressions (UTF-8 decoding, JSON parsing,
  time-stamp text, partition hashing).
* ``lectern.operators``  DataFrame -> DataFrame transforms, usable on batch and
  streaming frames alike.
* ``lectern.sources``    readers and writers: topic dumps, topic sinks, the
  document store, the Kafka and MongoDB connector option builders.
* ``lectern.plans``      batch jobs that read the tables from a folder and run
  an operator chain end to end.
* ``lectern.streaming``  checkpointed streaming jobs.
"""

from lectern.session import configure, run_folder, shared_root

__all__ = ["configure", "run_folder", "shared_root"]
