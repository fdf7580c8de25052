"""Telling apart rows by their keys without sending whole tables through a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hash places that keys are marked at; 64 share one broadcast row, so at most a
# million rows are sent.
PLACES = 1 << 26


def key_hash(key: str) -> Column:
    return F.xxhash64(key).alias("_hash")


def split_by_keys(rows: DataFrame, key: str, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits `rows` into those whose key may be among some keys, given by their
    `key_hash`, and those whose key is certainly not, or is NULL.

    The first part holds every row of these keys and a few others whose hash
    falls on the same place, so an exact join or grouping must follow. It is all
    that has to be shuffled for it: the table of marked places has a bounded
    size and goes to every task.
    """
    places = F.lit(PLACES)
    marked = (
        hashes.select(F.pmod("_hash", places).alias("_place"))
        .groupBy(F.shiftright("_place", 6).alias("_word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(_place % 64 AS int)))").alias("_marks"))
    )
    place = F.pmod(F.xxhash64(key), places)
    looked_up = rows.withColumn("_word", F.shiftright(place, 6)).join(F.broadcast(marked), "_word", "left")
    found = F.col(key).isNotNull() & F.coalesce(F.getbit("_marks", (place % 64).cast("int")) == 1, F.lit(False))
    return looked_up.filter(found).select(*rows.columns), looked_up.filter(~found).select(*rows.columns)


def distinct_counts(rows: DataFrame, **values: str | Column) -> DataFrame:
    """One row with the exact number of distinct non-NULL texts of each value.

    Every text is dealt to one of the session's shuffle partitions and counted
    there, so a task holds only its share. Ids hardly repeat: collecting them
    before the shuffle would fill the memory of the scanning tasks for nothing.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = None
    for i, value in enumerate(values.values()):
        one = rows.select(F.lit(i).alias("_of"), (F.col(value) if isinstance(value, str) else value).alias("_text"))
        texts = one if texts is None else texts.unionByName(one)
    found = texts.filter(F.col("_text").isNotNull()).repartition(parts, "_of", "_text").distinct()
    return found.agg(*[F.count_if(F.col("_of") == i).alias(name) for i, name in enumerate(values)])
