"""Continuous ingest of the till feed and live hourly sales.

The feed is read with Structured Streaming as files land, in arrival order.
Each micro-batch is written by an idempotent `foreachBatch` sink:

* Ingest. The batch is reduced to the first arrival per line id and joined to
  what earlier batches stored of the same lines. Redeliveries are dropped. Should
  one have arrived before the stored row (files can land out of order), it is stored
  too, marked as `again`, and readers take it instead. The stored
  table is partitioned by sale date and batch id, and a redelivery repeats its
  line's content (sale time included), so the join reads only the sale
  dates present in the batch. The batch's rows are written with dynamic
  partition overwrite into `batch=<id>` partitions: when Spark replays a batch
  after a crash, the same rows replace the same partitions, so nothing is
  lost or written twice.
* Hourly sales. The lines the batch added are costed and summed per clock
  hour of their sale time into a per-batch delta table (again replaced on
  replay). The live totals are the sum of the deltas, so a line that arrives
  days late still lands in its sale hour, and the state kept is one small row
  per hour and batch rather than per line.
* Daily drivers. The same costed lines are summed per sale date into a
  second delta table. Distinct orders are not additive, so each delta counts
  only the orders that are new to their sale date: the batch's (date, order)
  pairs minus those already present among mapped lines of earlier batches,
  found with an anti-join that reads only the batch's sale dates. Summing the
  deltas gives exact daily orders, units, revenue and profit, and the ratios
  are taken from those sums.

Checkpoints and tables live under shared storage, so a restarted query (on any
driver) resumes from its offset log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from tillsight.functions.measures import ratio, rounded
from tillsight.operators.enrichment import costed_lines, first_arrivals

FEED_SCHEMA = T.StructType([
    T.StructField("txn_line_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("cust_name", T.StringType()),
    T.StructField("in_or_out", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("quantity", T.DecimalType(18, 4)),
])
FEED_COLUMNS = tuple(f.name for f in FEED_SCHEMA.fields)
LINE_FIELDS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FEED_SCHEMA.fields)
DELTA_FIELDS = "units decimal(28,4), revenue decimal(28,4), profit decimal(28,4)"


def read_feed_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The till feed as a stream of Parquet files, oldest first."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _on_dates(dates: list) -> Column:
    """Rows whose order_date is one of `dates`, a NULL date included."""
    known = [d for d in dates if d is not None]
    cond = F.col("order_date").isin(known) if known else F.lit(False)
    return cond | F.col("order_date").isNull() if len(known) < len(dates) else cond


def _same(keys: list[str], left: DataFrame, right: DataFrame) -> Column:
    """Null-safe equality on `keys`, so a NULL sale date matches itself."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class FeedSink:
    """foreachBatch sink keeping the deduplicated feed and its live rollups.

    `costing` is an optional (menu, unit_costs) pair of DataFrames; with it,
    `hourly_path` receives hourly deltas and `daily_path` daily driver deltas.
    Without it only the ingest table is maintained.
    """

    def __init__(self, lines_path: str, hourly_path: str | None = None,
                 costing: tuple[DataFrame, DataFrame] | None = None,
                 daily_path: str | None = None):
        self.lines_path = lines_path
        self.hourly_path = hourly_path
        self.daily_path = daily_path
        self.costing = costing

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = first_arrivals(batch).withColumn("order_date", F.to_date("created_at"))
        dates = [r[0] for r in first.select("order_date").distinct().collect()]
        if not dates:
            return
        new = first.withColumn("again", F.lit(False))
        stored = _stored(spark, self.lines_path)
        if stored is not None:
            earlier = (
                stored.filter(_on_dates(dates) & (F.col("batch") < batch_id))
                .groupBy("order_date", "txn_line_id").agg(F.min("received_at").alias("_arrived"))
            )
            new = (
                first.join(earlier, _same(["order_date", "txn_line_id"], first, earlier), "left")
                .filter(F.col("_arrived").isNull() | (first["received_at"] < F.col("_arrived")))
                .select(*[first[c] for c in first.columns], F.col("_arrived").isNotNull().alias("again"))
            )
        (
            new.withColumn("batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("order_date", "batch")
            .parquet(self.lines_path)
        )
        if not self.costing or not (self.hourly_path or self.daily_path):
            return
        menu, unit_costs = self.costing
        lines = spark.read.parquet(self.lines_path)
        added = lines.filter(_on_dates(dates) & (F.col("batch") == batch_id) & ~F.col("again"))
        costed = costed_lines(added.select(*FEED_COLUMNS), menu, unit_costs)
        if self.hourly_path:
            deltas = costed.groupBy(F.window("created_at", "1 hour").start.alias("window_start")).agg(
                F.count(F.lit(1)).alias("lines"),
                F.sum("quantity").alias("units"),
                F.sum("revenue").alias("revenue"),
                F.sum("contribution").alias("profit"),
            )
            _write_delta(deltas, batch_id, self.hourly_path)
        if self.daily_path:
            earlier_orders = (
                lines.filter(_on_dates(dates) & (F.col("batch") < batch_id) & F.col("order_id").isNotNull())
                .join(menu.select("item_id"), "item_id", "left_semi")
                .select("order_date", "order_id")
            )
            _write_delta(daily_deltas(costed, earlier_orders), batch_id, self.daily_path)


def daily_deltas(costed: DataFrame, earlier_orders: DataFrame) -> DataFrame:
    """Per sale date: the batch's units, revenue and profit, and the number of
    its orders not already seen on that date (`earlier_orders` holds the
    (order_date, order_id) pairs of earlier batches)."""
    pairs = costed.filter(F.col("order_id").isNotNull()).select("order_date", "order_id").distinct()
    fresh = (
        pairs.join(earlier_orders, _same(["order_date", "order_id"], pairs, earlier_orders), "left_anti")
        .groupBy("order_date").agg(F.count(F.lit(1)).alias("new_orders"))
    )
    sums = costed.groupBy("order_date").agg(
        F.sum("quantity").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("contribution").alias("profit"),
    )
    return sums.join(fresh, _same(["order_date"], sums, fresh), "left").select(
        sums["order_date"], F.coalesce(fresh["new_orders"], F.lit(0)).alias("new_orders"),
        "units", "revenue", "profit",
    )


def _write_delta(deltas: DataFrame, batch_id: int, path: str) -> None:
    """Replaces the `batch=<id>` partition, so a replayed batch rewrites it."""
    (
        deltas.withColumn("batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def run_feed(stream: DataFrame, sink: FeedSink, checkpoint: str, available_now: bool = True,
             timeout_s: float | None = None):
    """Starts the sink on the stream; with `available_now`, processes what has
    landed and stops. Returns the StreamingQuery."""
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout_s)
    return query


def _stored_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at `path`; without rows if no batch has written it yet."""
    stored = _stored(spark, path)
    return spark.createDataFrame([], schema) if stored is None else stored


def ingested_lines(spark: SparkSession, lines_path: str) -> DataFrame:
    """The feed without redeliveries: of every line the row that arrived first."""
    lines = _stored_or_empty(spark, lines_path, f"{LINE_FIELDS}, again boolean")
    first = lines.filter("again").groupBy("txn_line_id").agg(F.min("received_at").alias("_first"))
    return lines.join(first, "txn_line_id", "left").filter(
        F.col("_first").isNull() | (F.col("received_at") == F.col("_first"))).select(*FEED_COLUMNS)


def hourly_sales(spark: SparkSession, hourly_path: str) -> DataFrame:
    """Live hourly totals: the exact sum of all batch deltas per hour."""
    return (
        _stored_or_empty(spark, hourly_path, f"window_start timestamp_ntz, lines bigint, {DELTA_FIELDS}")
        .groupBy("window_start")
        .agg(
            F.sum("lines").cast("long").alias("lines"),
            F.sum("units").cast("double").alias("units_sold"),
            rounded(F.sum("revenue")).alias("revenue"),
            rounded(F.sum("profit")).alias("profit"),
        )
        .orderBy("window_start")
    )


def daily_drivers_live(spark: SparkSession, daily_path: str) -> DataFrame:
    """Live daily drivers: per sale date the exact sums of all batch deltas,
    with order value, basket size and average price taken from those sums."""
    deltas = _stored_or_empty(spark, daily_path, f"order_date date, new_orders bigint, {DELTA_FIELDS}")
    sums = deltas.groupBy("order_date").agg(
        F.sum("new_orders").cast("long").alias("orders"),
        F.sum("units").alias("_units"),
        F.sum("revenue").alias("_revenue"),
        F.sum("profit").alias("_profit"),
    )
    return sums.select(
        "order_date", "orders",
        F.col("_units").cast("double").alias("items_sold"),
        rounded("_revenue").alias("revenue"),
        rounded("_profit").alias("profit"),
        ratio("_revenue", "orders").alias("avg_order_value"),
        ratio("_units", "orders").alias("avg_items_per_order"),
        ratio("_revenue", "_units").alias("avg_price_per_item"),
    ).orderBy(F.asc_nulls_last("order_date"))
