"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillsight.sources.tables import fresh_store_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes `df` to a new Parquet table and reads it back, so later steps
    neither recompute it nor depend on executors that may be lost."""
    path = fresh_store_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
