"""Continuous forms of the jobs, on Structured Streaming.

Sources are topics (Kafka, or Parquet folders with Kafka's columns when
offline); sinks are folders of files written by Spark's file sink, which
commits a replayed batch once.
"""
