"""Structured Streaming jobs that keep results current as rows arrive.

Each job reads a table as a stream of Parquet files, keeps its state in the
query's checkpoint (RocksDB state store recommended), and writes its output
through an idempotent sink, so a stop and restart neither loses nor doubles
anything. The final result of every stream equals its batch counterpart.
"""
