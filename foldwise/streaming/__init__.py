"""Structured Streaming jobs that update features incrementally as files arrive.

Each call processes the Parquet files that have arrived since the last call with the same ``output_dir``,
and then stops. Run them on a schedule; an interruption at any point neither loses nor duplicates data.
"""
