"""Streaming monitors that run the checks incrementally and maintain a result table.

Late rows are always processed, so no monitor uses a watermark. State bounded by the date range or
the number of securities is kept in Spark's state store. State that would grow with the stream is
kept in date-partitioned tables, where each micro-batch touches only the affected partitions.
The monitor's `unit` sets the partition granularity: day, week or month.
"""
