"""Structured Streaming jobs that incrementally update tables as files land in the raw zone.

Trips can arrive months late and must still be counted, so no job sets a watermark. Instead, streaming state is
limited to aggregates, whose cardinality depends on time periods and zones. Data that grows with trip volume is
stored in tables.
"""
