"""paddock: a Spark-native batch engine for motor-racing results.

It loads dated deliveries of eight results feeds into typed, audited Parquet
tables, keeps them current with upserts, partition reloads and row-level
changes, answers as-of questions from a row history of the driver master, and
maintains season standings and cross-era rankings incrementally.

Layout:
    sources/    feed specifications and readers (landing Parquet, raw CSV/JSON)
    sinks/      table writes: replace, append, staged upserts, partition reloads
    functions/  column expressions shared by the jobs
    operators/  DataFrame-to-DataFrame building blocks (merge, dedup, rank, ...)
    plans/      the jobs: ingestion, reporting tables, analyses, race statistics
    streaming/  Structured Streaming versions of the incremental loads
"""

__all__ = ["session"]
