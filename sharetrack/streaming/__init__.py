"""Structured Streaming jobs that update tables as Parquet files arrive in a landing folder."""
