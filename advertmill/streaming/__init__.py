"""Structured Streaming jobs that incrementally update output tables as files land.

Each job takes streaming DataFrames, such as those from `sources.tables.stream_table`, and an output folder. It
processes all available input and returns its table. A rerun resumes from the checkpoint in that folder.
Given a trigger `interval` such as "1 minute", the job keeps running instead.

The jobs use no watermarks, because arbitrarily late rows must still be counted exactly once. Job state is
partitioned by day or by key, and each batch reads only the partitions that its rows affect.
"""
