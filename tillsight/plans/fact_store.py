"""Storing the typed fact, publishing report views, and merging re-exports.

Tables are Parquet folders on shared storage, one per version. A full refresh
adds a version and reads go to the latest, so rerunning a load adds no duplicates. The stored fact is
what reports should read at scale: it is typed once, and every report then
reads only the columns it needs (column pruning at the Parquet scan).

A table can also have names in the session catalog. Such a name is a lasting
view of the latest version: storing a version moves it, in one step, so other
sessions read whole versions only and never need to be told of a reload.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.keys import key_hash, split_by_keys
from tillsight.plans.view_statements import EXECUTIVE_VIEWS, TYPED_VIEW


def replace_table(df: DataFrame, path: str, source: str = "") -> DataFrame:
    """Writes `df` as the new current version of the table at `path` and
    returns it. Every version has its own folder, so what was read from an
    earlier one stays readable. A version counts once it is complete and listed,
    so a write that fails changes nothing. `source` may tell what the version
    was made from. Catalog names of the table move to the new version."""
    spark, version = df.sparkSession, f"{path}/data/{time.time_ns():020d}"
    df.write.parquet(version)
    spark.range(1).select(F.lit(version).alias("version"), F.lit(source).alias("source")).write.mode(
        "append").parquet(f"{path}/versions")
    for name in _catalog_names(spark, path):
        _point(spark, name, version)
    return spark.read.parquet(version)


def current_table(spark: SparkSession, path: str, source: str | None = None) -> DataFrame | None:
    """The latest version of the table at `path`, or None. With `source`, only
    if that version was made from it."""
    latest = _latest(spark, path)
    if latest is None or source not in (None, latest["source"]):
        return None
    return spark.read.parquet(latest["version"])


def table_source(spark: SparkSession, path: str) -> str | None:
    """What the latest version of the table at `path` was made from."""
    latest = _latest(spark, path)
    return latest and latest["source"]


def _latest(spark: SparkSession, path: str):
    try:
        versions = spark.read.schema("version string, source string").parquet(f"{path}/versions")
    except AnalysisException:
        return None
    return versions.agg(F.max(F.struct("version", "source")).alias("v")).first()["v"]


def _catalog_names(spark: SparkSession, path: str) -> list[str]:
    """The names given to the table that still lead to it in this catalog."""
    try:
        names = spark.read.schema("name string").parquet(f"{path}/names").distinct().collect()
    except AnalysisException:
        return []
    return [n for (n,) in names if spark.catalog.tableExists(n)
            and f"`{path}/data/" in spark.sql(f"SHOW CREATE TABLE {n}").first()[0]]


def _point(spark: SparkSession, name: str, version: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{version}`")


def name_table(spark: SparkSession, path: str, namespace: str, name: str) -> str:
    """Gives the stored table at `path` the name `namespace.name` in the
    catalog. Every session that shares the catalog reads its latest version by
    that name, also after later loads and merges, until the name is given to
    another table."""
    latest = _latest(spark, path)
    if latest is None:
        raise ValueError(f"no table is stored at {path}")
    full = f"`{namespace}`.`{name}`"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    if full not in _catalog_names(spark, path):
        spark.range(1).select(F.lit(full).alias("name")).write.mode("append").parquet(f"{path}/names")
    _point(spark, full, latest["version"])
    return full


def publish_views(spark: SparkSession, path: str, namespace: str) -> list[str]:
    """Publishes the fact stored at `path` as `v_sales_typed`, and the six
    executive reports over it, as lasting views in `namespace`. Each read
    computes the report from the fact's latest version."""
    fact = name_table(spark, path, namespace, TYPED_VIEW)
    for name, statement in EXECUTIVE_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS {statement.format(sales=fact)}")
    return [TYPED_VIEW, *EXECUTIVE_VIEWS]


def view_contents(spark: SparkSession, namespace: str) -> DataFrame:
    """What each published view holds: its columns, its rows and its total
    profit, to tell at a glance whether they agree."""
    rows = []
    for name in (TYPED_VIEW, *EXECUTIVE_VIEWS):
        view = spark.table(f"`{namespace}`.`{name}`")
        profit = "contribution" if name == TYPED_VIEW else "profit"
        rows.append(view.agg(
            F.lit(name).alias("view_name"),
            F.lit(len(view.columns)).cast("int").alias("column_count"),
            F.count(F.lit(1)).alias("row_count"),
            F.round(F.sum(F.col(profit).cast("decimal(24,4)")), 2).cast("double").alias("profit"),
        ))
    return reduce(DataFrame.unionByName, rows)


def upsert_by_key(stored: DataFrame, incoming: DataFrame, key: str, sequence: str) -> DataFrame:
    """Merge: every stored row whose key appears in `incoming` is replaced by
    the incoming row of that key with the largest `sequence`, or that row is
    added if no stored row has the key; other stored rows are kept as they are.

    Rows with a NULL key match nothing: the stored ones stay and the incoming
    ones are all added. These, and stored rows that no incoming key can match,
    bypass the shuffle. The newest version per key is found by an aggregate that
    combines before its shuffle on the key.
    """
    columns = stored.columns
    keyed = incoming.filter(F.col(key).isNotNull())
    newest = (
        keyed.groupBy(key).agg(F.max_by(F.struct(*columns), F.col(sequence)).alias("_row"))
    )
    matching, others = split_by_keys(stored, key, keyed.select(key_hash(key)))
    return (
        matching.join(newest, key, "left_anti")
        .unionByName(newest.select("_row.*"))
        .unionByName(others)
        .unionByName(incoming.filter(F.col(key).isNull()).select(*columns))
    )


def source_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Identity of the files under `paths`: an order-independent hash of each
    file's path, size and modification time, plus the file count. Computed by
    a Spark job over the file listing, one row per file."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
        .select("path", "length", "modificationTime")
    )
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("path", "length", "modificationTime") % F.lit(1 << 40)).alias("h"),
    ).first()
    return f"{row['n']}_{row['h']}".replace("-", "m")
