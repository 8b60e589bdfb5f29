"""streamrelay: a Spark-native relay and audit toolkit for partitioned message logs.

The relay reads raw records from a topic (Kafka, or a folder of Parquet envelope
rows), cuts a fixed six-character prefix off each value, and writes the rest as a
one-field JSON record to a sink, resuming from checkpoints after failures and
upgrades.  Around the relay sit batch and streaming jobs that audit the logs,
offsets, checkpoints, producer receipts, metrics and task load the relay leaves
behind.

Layout:
  sources/    reading and writing topics and the project tables
  functions/  column expressions (UTF-8 repair, the relay cut, JSON, globs)
  operators/  DataFrame -> DataFrame building blocks for every job
  streaming/  Structured Streaming jobs (relay, live reports, load generator)
  plans/      ready-to-run jobs over a folder of tables: (spark, folder) -> DataFrame
"""

__version__ = "0.1.0"
