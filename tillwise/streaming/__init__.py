"""Structured Streaming jobs that incrementally update warehouse tables as Parquet files arrive.

The jobs accept arbitrarily late data, so they use no watermarks. Per-key state stays in the state
store indefinitely, and each micro-batch writes only the changes caused by its own records.
"""
