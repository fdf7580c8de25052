"""Jobs on what re-exports change in the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.jobs.load import REEXPORT_COLUMNS, corrected_sales, sales
from tillsight.operators import corrections, quality
from tillsight.plans.fact_store import replace_table
from tillsight.sources.pos_export import drop_header_rows, landed, untypable_fields
from tillsight.sources.tables import read_table, shop_path


def _reexports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed(read_table(spark, tables_dir, "pos_reexports"), REEXPORT_COLUMNS)


def restated_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corrections.restated_daily_sales(sales(spark, tables_dir), corrected_sales(spark, tables_dir))


def reexport_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corrections.reexport_lateness(_reexports(spark, tables_dir), sales(spark, tables_dir))


def sales_line_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores every version of every sales line, from the first load through all
    re-exports, and a quarantine of re-exported fields that can't be typed."""
    path, lines = shop_path(spark, tables_dir, "line_history"), _reexports(spark, tables_dir)
    replace_table(untypable_fields(drop_header_rows(lines), REEXPORT_COLUMNS), path + "_quarantine")
    return replace_table(corrections.line_history(sales(spark, tables_dir), corrections.typed_reexports(lines)), path)


def clean_sales_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the corrected fact with tidy text and one version per line, and a
    quarantine of the lines whose row_id has conflicting versions."""
    path = shop_path(spark, tables_dir, "clean_fact")
    kept, doubtful = corrections.one_version_per_line(corrections.tidy_text(corrected_sales(spark, tables_dir)))
    replace_table(doubtful, path + "_quarantine")
    return replace_table(kept, path)


def derived_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks the values that a line's other values imply, and stores the lines
    that break a rule with the rule's name."""
    fact = sales(spark, tables_dir)
    replace_table(quality.lines_breaking_rules(fact), shop_path(spark, tables_dir, "derived_value_failures"))
    return quality.derived_value_audit(fact)
