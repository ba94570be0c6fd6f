"""Structured Streaming jobs that incrementally maintain output tables.

Jobs handle out-of-order, late and duplicate rows without data loss. Each job takes a stream and a
directory and returns the running query. The directory holds the job's tables and checkpoint, so
starting a job with the same directory resumes it. Read a table with
`Store(spark, folder).read(TABLE)`.
"""
