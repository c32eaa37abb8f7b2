"""Structured Streaming jobs: the same rules applied as export rows arrive.

Every job reads a folder of Parquet files as a stream, keeps its progress and
state in a checkpoint folder, and writes to a sink that a restarted run
completes without losing or repeating rows.
"""
