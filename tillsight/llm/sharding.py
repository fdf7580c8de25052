"""Sharding by jump consistent hashing.

A row's shard follows from its key and the number of shards alone, without a
ring table. The key draws a series of jumps through ever higher shard numbers
and stays at the last one below the shard count, so appending a shard moves
only the rows that jump into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.llm.storage import stored
from tillsight.sources.tables import fresh_store_path, read_table


def jump_hash(key: Column, shards: int) -> Column:
    """Shard of `key`, from 0 to `shards` - 1. NULL keys share one shard."""

    def jump(state: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11) + 1
        landed = F.floor((state["next"] + 1) * F.lit(2.0**53) / draw).cast("long")
        return F.when(
            state["next"] < shards, F.struct(state["next"].alias("at"), landed.alias("next"))
        ).otherwise(state)

    start = F.struct(F.lit(-1).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda s: s["at"].cast("int"))


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id") -> DataFrame:
    """Writes `docs` into the folders `shard=0` .. of the new table `path` and
    returns the stored rows with these columns added:

    - shard: the row's shard by `key`; rows with a NULL key share one shard;
    - grown_shard: its shard if there were one more;
    - slot: its place in the shard, gapless from 0.

    Input columns of these names are replaced. Repeated rows each get a slot.
    An empty input gives an empty table. Shards larger than one file are
    split, so a crowded shard is never written by a single task.
    """
    placed = docs.drop("slot").withColumns(
        {"grown_shard": jump_hash(F.col(key), shards + 1), "shard": jump_hash(F.col(key), shards)}
    )
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return read_shards(docs.sparkSession, path, placed)


def read_shards(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Reads shards written by `write_shards`; a row's slot is its row number
    in its file plus the rows of the shard's earlier files."""
    rows = spark.read.schema(like.schema).parquet(path).withColumns(
        {"_file": F.col("_metadata.file_name"), "_row": F.col("_metadata.row_index")}
    )
    earlier = Window.partitionBy("shard").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        rows.groupBy("shard", "_file").agg(F.count(F.lit(1)).alias("_rows"))
        .select("shard", "_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    )
    # Once stored, the list of files has a known size and is sent to the rows if small.
    return (
        rows.join(stored(files, "shard_files"), ["shard", "_file"])
        .withColumn("slot", F.col("_before") + F.col("_row"))
        .drop("_file", "_row", "_before")
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Puts the documents into 16 shards by doc_id; one row per document with
    its size in bytes plus one, the checksum of its text, shard and slot."""
    path = fresh_store_path(spark, "llm", "shards")
    text = F.coalesce("text", F.lit(""))
    return write_shards(read_table(spark, tables_dir, "documents"), path, 16).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard", "slot", "grown_shard",
    )
