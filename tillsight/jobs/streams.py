"""Streaming jobs over the till feed.

Every job keeps its checkpoint and tables in one place per shop under the shared
store. A run processes the feed files that have landed since the last one (an
`availableNow` trigger), also where that one was stopped halfway, and returns the
whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.enrichment import recipe_unit_cost
from tillsight.sources.tables import read_table, shop_path
from tillsight.streaming.feed import (
    FeedSink, daily_drivers_live, hourly_sales, ingested_lines, read_feed_stream, run_feed,
)


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed files land in the tables folder as `shop_txns*.parquet`."""
    return read_feed_stream(spark, f"{tables_dir.rstrip('/')}/shop_txns*.parquet")


def txn_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = shop_path(spark, tables_dir, "txn_stream_ingest")
    sink = FeedSink(f"{run}/lines")
    run_feed(_feed(spark, tables_dir), sink, f"{run}/checkpoint")
    return ingested_lines(spark, sink.lines_path)


def _costing(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    menu = read_table(spark, tables_dir, "menu_items")
    costs = recipe_unit_cost(read_table(spark, tables_dir, "recipe_lines"),
                             read_table(spark, tables_dir, "ingredients"))
    return menu, costs


def txn_stream_hourly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = shop_path(spark, tables_dir, "txn_stream_hourly_sales")
    sink = FeedSink(f"{run}/lines", f"{run}/hourly", _costing(spark, tables_dir))
    run_feed(_feed(spark, tables_dir), sink, f"{run}/checkpoint")
    return hourly_sales(spark, sink.hourly_path)


def txn_stream_daily_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily drivers of the costed feed, kept live as lines arrive: late lines
    update their sale date, redeliveries are dropped, restarts resume."""
    run = shop_path(spark, tables_dir, "txn_stream_daily_drivers")
    sink = FeedSink(f"{run}/lines", costing=_costing(spark, tables_dir), daily_path=f"{run}/daily")
    run_feed(_feed(spark, tables_dir), sink, f"{run}/checkpoint")
    return daily_drivers_live(spark, sink.daily_path)
