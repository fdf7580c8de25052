"""Landing jobs: audit, clean, type, store, correct and publish a till export.

Two facts are stored for every shop. The loaded fact is the export as it came;
the corrected fact has the lines of later re-exports merged in. Both have a
quarantine of what could not be typed, and both are published as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import quality
from tillsight.plans.fact_store import (
    current_table, publish_views, replace_table, source_fingerprint, table_source, upsert_by_key, view_contents,
)
from tillsight.sources.notebook_read import notebook_frame
from tillsight.sources.pos_export import (
    drop_header_rows,
    find_header_rows,
    is_header_row,
    landed,
    read_raw_csv,
    sales_fact,
    typed_sales,
    untypable_fields,
)
from tillsight.sources.tables import read_table, shop_path, table_path

# Columns of a re-export besides the export's own: the running number over all
# re-exported lines, which tells the later of two versions, and the export time.
REEXPORT_COLUMNS = ("reexport_line_id", "exported_at")

# Where the executive views are published: over the corrected fact, and over
# the export as it was loaded.
VIEWS, LOADED_VIEWS = "sales", "sales_as_loaded"


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed(read_table(spark, tables_dir, "pos_lines"))


def fact_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the shop's loaded fact is kept."""
    return shop_path(spark, tables_dir, "typed_fact")


def corrected_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the shop's corrected fact is kept."""
    return shop_path(spark, tables_dir, "corrected_fact")


def _source(spark: SparkSession, tables_dir: str, *tables: str) -> str:
    return source_fingerprint(spark, *[table_path(tables_dir, t) for t in tables])


def load_export(raw: DataFrame, fact_path: str, quarantine_path: str, source: str = "",
                namespace: str | None = None) -> DataFrame:
    """Drops header rows, types every line, and stores the typed fact and the
    quarantine of untypable fields (both replaced on rerun). With `namespace`,
    the typed view and the executive report views are published there."""
    body = drop_header_rows(landed(raw))
    replace_table(untypable_fields(body), quarantine_path)
    stored = replace_table(typed_sales(body), fact_path, source)
    if namespace:
        publish_views(raw.sparkSession, fact_path, namespace)
    return stored


def merge_reexport(reexport: DataFrame, fact_path: str, quarantine_path: str,
                   into: DataFrame | None = None, source: str | None = None) -> DataFrame:
    """Merges re-exported till lines into the stored typed fact.

    The re-export is cleaned and typed like any export. Per row_id its typed
    line with the largest reexport_line_id replaces all stored lines of that
    row_id, or is added if there are none; lines without a row_id are added.
    Lines that fail typing change nothing and are listed in the quarantine,
    field by field. The result is the fact's new version, which reports and
    published views read from then on.

    `into` is the fact to merge into, by default the table's latest version.
    Batches merged in the order of reexport_line_id give the same fact as one
    merge of them all.
    """
    spark = reexport.sparkSession
    body = drop_header_rows(landed(reexport, REEXPORT_COLUMNS))
    if into is None:
        into = current_table(spark, fact_path)
        source = table_source(spark, fact_path)
    replace_table(untypable_fields(body, REEXPORT_COLUMNS), quarantine_path)
    merged = upsert_by_key(into, typed_sales(body, REEXPORT_COLUMNS), "row_id", REEXPORT_COLUMNS[0])
    return replace_table(merged, fact_path, source or "")


def sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed fact of the shop's export, typed and stored first if the
    export's files have changed since (or were never loaded)."""
    path, source = fact_path(spark, tables_dir), _source(spark, tables_dir, "pos_lines")
    stored = current_table(spark, path, source)
    if stored is None:
        stored = replace_table(sales_fact(read_table(spark, tables_dir, "pos_lines")), path, source)
    return stored


def corrected_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact with all re-exports merged in, merged first if the files of the
    export or the re-exports have changed since."""
    source = _source(spark, tables_dir, "pos_lines", "pos_reexports")
    stored = current_table(spark, corrected_path(spark, tables_dir), source)
    return pos_line_upsert(spark, tables_dir) if stored is None else stored


def pos_export_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the shop's export as the fact that its reports read."""
    path = fact_path(spark, tables_dir)
    return load_export(read_table(spark, tables_dir, "pos_lines"), path, path + "_quarantine",
                       _source(spark, tables_dir, "pos_lines"), LOADED_VIEWS)


def pos_line_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges all re-exported lines into the loaded fact and stores the result
    as the corrected fact."""
    path = corrected_path(spark, tables_dir)
    return merge_reexport(read_table(spark, tables_dir, "pos_reexports"), path, path + "_quarantine",
                          into=sales(spark, tables_dir), source=_source(spark, tables_dir, "pos_lines", "pos_reexports"))


def refresh_executive_views(spark: SparkSession, tables_dir: str, namespace: str = VIEWS) -> DataFrame:
    """Publishes the corrected fact and the six executive reports over it as
    lasting views that other sessions and tools can read, and tells what each
    holds. The views follow later loads and merges by themselves."""
    corrected_sales(spark, tables_dir)
    publish_views(spark, corrected_path(spark, tables_dir), namespace)
    return view_contents(spark, namespace)


def load_csv_exports(spark: SparkSession, files: str, fact_path: str, quarantine_path: str) -> DataFrame:
    """Loads CSV exports (a file, a folder or a pattern) into the typed fact at
    `fact_path`, replacing what it held."""
    return load_export(read_raw_csv(spark, files), fact_path, quarantine_path)


def pos_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return find_header_rows(_landed(spark, tables_dir))


def raw_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.raw_load_audit(_landed(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_profile(_landed(spark, tables_dir))


def untypable_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return untypable_fields(drop_header_rows(_landed(spark, tables_dir)))


def pos_export_notebook_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook_frame(_landed(spark, tables_dir), is_header_row())
