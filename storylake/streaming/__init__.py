"""Structured Streaming jobs that incrementally update tables as input files arrive.

Rows can be duplicated or arrive days late and must not be dropped or double-counted, so no job uses
a watermark. Simple aggregations use Spark's state store. Jobs that track every ID keep that state
in Parquet instead, where it uses no executor memory and each micro-batch reads only its ID range.
"""
