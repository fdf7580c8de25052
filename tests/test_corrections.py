"""Loading, correcting and publishing the fact: hand-made exports and re-exports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillsight.functions.keys import key_hash, split_by_keys
from tillsight.jobs import corrections as jobs
from tillsight.jobs import load, reports
from tillsight.operators import corrections
from tillsight.plans.fact_store import current_table
from tillsight.sources.pos_export import (
    FACT_COLUMNS, LANDING_COLUMNS, landed, read_raw_csv, sales_fact, write_csv_exports,
)
from test_typing import HEADER, frame, line

MONDAY = dt.datetime(2024, 2, 19, 6, 0)


def reexport(spark, *numbered, at=MONDAY):
    """Re-exported lines: (reexport_line_id, landed line)."""
    fields = ", ".join(f"{c} string" for c in LANDING_COLUMNS)
    return spark.createDataFrame(
        [(n, at, *fields_) for n, fields_ in numbered],
        f"reexport_line_id bigint, exported_at timestamp_ntz, {fields}")


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


@pytest.fixture
def shop(spark, tmp_path):
    """An export with a line repeated, one without an id, and its re-exports."""
    frame(spark, [HEADER, line(row_id="1"), line(row_id="2"), line(row_id="2"), line(row_id=None), line(row_id="5")]
          ).write.parquet(str(tmp_path / "pos_lines.parquet"))
    reexport(
        spark, (1, HEADER), (2, line(row_id="2", revenue="5.00")), (3, line(row_id="2", revenue="6.00")),
        (4, line(row_id="2", quantity="1 cup")), (5, line(row_id=None, revenue="7.00")), (6, line(row_id="9")),
        (7, line(row_id="1", order_date="13-02-2024")),
    ).write.parquet(str(tmp_path / "pos_reexports.parquet"))
    return str(tmp_path)


def test_the_latest_typed_version_replaces_all_lines_of_its_row_id(spark, shop):
    merged = load.pos_line_upsert(spark, shop)
    assert merged.columns == list(FACT_COLUMNS)
    assert [(r or "", m) for r, m in sorted(
        ((r.row_id, r.revenue) for r in merged.collect()), key=lambda x: (x[0] or "", x[1]))] == [
        ("", Decimal("4.5")), ("", Decimal("7")), ("1", Decimal("4.5")), ("2", Decimal("6")), ("5", Decimal("4.5")),
        ("9", Decimal("4.5"))]
    rejected = current_table(spark, load.corrected_path(spark, shop) + "_quarantine")
    assert rows(rejected, "reexport_line_id", "row_id", "column_name", "value") == [(4, "2", "quantity", "1 cup")]


def test_batches_in_order_give_the_same_fact_as_one_merge(spark, shop, tmp_path):
    whole = load.pos_line_upsert(spark, shop)
    lines = spark.read.parquet(f"{shop}/pos_reexports.parquet")
    fact = str(tmp_path / "fact")
    load.load_export(spark.read.parquet(f"{shop}/pos_lines.parquet"), fact, fact + "_quarantine")
    for batch in ("reexport_line_id < 3", "reexport_line_id = 3", "reexport_line_id > 3"):
        stepwise = load.merge_reexport(lines.filter(batch), fact, fact + "_quarantine")
    assert whole.exceptAll(stepwise).count() == stepwise.exceptAll(whole).count() == 0


def test_an_open_table_does_not_change_under_its_reader(spark, shop, tmp_path):
    fact = str(tmp_path / "fact")
    before = load.load_export(spark.read.parquet(f"{shop}/pos_lines.parquet"), fact, fact + "_quarantine")
    load.merge_reexport(reexport(spark, (1, line(row_id="1", revenue="9.00"))), fact, fact + "_quarantine")
    assert {r.revenue for r in before.collect()} == {Decimal("4.5")}


def test_reports_see_a_correction_merged_into_the_loaded_fact(spark, shop):
    load.pos_export_load(spark, shop)
    assert reports.category_summary(spark, shop).first()["revenue"] == 22.5
    path = load.fact_path(spark, shop)
    load.merge_reexport(reexport(spark, (1, line(row_id="1", revenue="9.00"))), path, path + "_quarantine")
    assert reports.category_summary(spark, shop).first()["revenue"] == 27.0


def test_a_changed_export_is_typed_again(spark, shop):
    assert load.sales(spark, shop).count() == 5
    frame(spark, [line(row_id="77")]).write.mode("append").parquet(f"{shop}/pos_lines.parquet")
    assert load.sales(spark, shop).count() == 6
    assert load.corrected_sales(spark, shop).count() == 7


def test_views_follow_reloads_and_merges_in_other_sessions(spark, shop):
    report = {r.view_name: r for r in load.refresh_executive_views(spark, shop, "corner_cafe").collect()}
    assert len(report) == 7
    assert (report["v_sales_typed"].column_count, report["v_sales_typed"].row_count) == (20, 6)
    assert report["v_exec_category_summary"].profit == 23.22

    other = spark.newSession()
    for name in report:
        assert other.table(f"corner_cafe.{name}").count() == report[name].row_count
    path = load.corrected_path(spark, shop)
    load.merge_reexport(reexport(spark, (8, line(row_id="10", revenue="100.00"))), path, path + "_quarantine")
    assert other.table("corner_cafe.v_sales_typed").count() == 7
    assert other.table("corner_cafe.v_exec_category_summary").first()["revenue"] == 131.0
    load.load_export(frame(spark, [line(revenue="1.00")]), path, path + "_quarantine")
    assert [other.table(f"corner_cafe.{name}").count() for name in report] == [1] * 7
    assert other.table("corner_cafe.v_exec_category_summary").first()["revenue"] == 1.0


def test_a_name_given_to_another_table_stays_with_it(spark, tmp_path):
    for shop, revenue in (("a", "1.00"), ("b", "2.00")):
        load.load_export(frame(spark, [line(revenue=revenue)]), str(tmp_path / shop), str(tmp_path / "q"), namespace="shared_name")
    load.load_export(frame(spark, [line(revenue="3.00")]), str(tmp_path / "a"), str(tmp_path / "q"))
    assert spark.table("shared_name.v_sales_typed").first()["revenue"] == 2


def test_csv_fields_come_back_unchanged(spark, tmp_path):
    # Names made up for the test.
    names = ['Zoë "Z", barista', "two\nlines", "carriage\r\nreturn", "  padded\t", "\U0001f600 \\", "'", "a\\\"b", "#", None, ""]
    frame(spark, [HEADER, *[line(row_id=str(i), cust_name=n) for i, n in enumerate(names)]]).write.parquet(
        str(tmp_path / "lines"))
    raw = spark.read.parquet(str(tmp_path / "lines"))
    write_csv_exports(raw.repartition(3), str(tmp_path / "csv"), header=True)
    fact = load.load_csv_exports(spark, str(tmp_path / "csv"), str(tmp_path / "fact"), str(tmp_path / "quarantine"))
    assert {r.row_id: r.cust_name for r in fact.collect()} == {str(i): n or None for i, n in enumerate(names)}
    assert read_raw_csv(spark, str(tmp_path / "csv")).columns == list(LANDING_COLUMNS)


def test_no_csv_file_has_more_lines_than_one_task_should_read(spark, tmp_path):
    raw = frame(spark, [line(row_id=str(i)) for i in range(100)]).coalesce(1)
    write_csv_exports(raw, str(tmp_path / "csv"), lines_per_file=30)
    files = list((tmp_path / "csv").glob("*.csv"))
    assert sorted(len(f.read_text().splitlines()) for f in files) == [10, 30, 30, 30]


def test_columns_are_taken_by_position(spark):
    odd_names = frame(spark, [line(row_id="7")]).toDF(*[f"c{i % 2}_{i}" for i in range(21)]).withColumn("extra", F.lit(1))
    assert sales_fact(odd_names).first()["row_id"] == "7"
    assert landed(reexport(spark, (3, line())), ("reexport_line_id", "exported_at")).first()["reexport_line_id"] == 3


def test_a_line_with_a_corrected_date_moves_between_days(spark, shop):
    days = {r.order_date: r for r in jobs.restated_daily_sales(spark, shop).collect()}
    monday, tuesday = days[dt.date(2024, 2, 12)], days[dt.date(2024, 2, 13)]
    assert (monday.lines_before, monday.lines_after, monday.revenue_change) == (5, 5, 4.0)
    assert (tuesday.lines_before, tuesday.lines_after, tuesday.revenue_before, tuesday.revenue_after) == (0, 1, 0.0, 4.5)


def test_lateness_counts_rejects_new_ids_and_days(spark):
    fact = sales_fact(frame(spark, [line(row_id="1")]))
    early = dt.datetime(2024, 2, 11, 23, 0)
    lines = landed(
        reexport(spark, (1, HEADER), (2, line(row_id="1")), (3, line(row_id="8")), (4, line(row_id="8")),
                 (5, line(row_id="9", quantity="1 cup")), (6, line(row_id=None, order_date=None)))
        .union(reexport(spark, (7, line(row_id="8")), at=early)).union(reexport(spark, (8, HEADER), at=early.replace(day=9))),
        load.REEXPORT_COLUMNS)
    found = [tuple(r)[1:] for r in corrections.reexport_lateness(lines, fact).collect()]
    assert found == [(0, 0, 0, None, None), (1, 0, 1, -1.0, -1), (5, 1, 1, 7.0, 7)]


def test_history_reproduces_every_earlier_state(spark, shop):
    history = jobs.sales_line_history(spark, shop)
    loaded, lines = load.sales(spark, shop), spark.read.parquet(f"{shop}/pos_reexports.parquet")
    columns = loaded.columns
    for n in range(8):
        valid = history.filter(f"(from_line IS NULL OR from_line <= {n}) AND (to_line IS NULL OR to_line > {n})").select(*columns)
        path = f"{shop}/state_{n}"
        merged = load.merge_reexport(lines.filter(f"reexport_line_id <= {n}"), path, path + "_quarantine", into=loaded)
        assert valid.exceptAll(merged).count() == merged.exceptAll(valid).count() == 0, n


def test_a_repeated_line_opens_no_version(spark):
    fact = sales_fact(frame(spark, [line(row_id="1"), line(row_id="2"), line(row_id="2")]))
    lines = corrections.typed_reexports(landed(reexport(
        spark, (1, line(row_id="1")), (2, line(row_id="2")), (3, line(row_id="2")), (4, line(row_id="2", sku=None)),
        (5, line(row_id="2", sku=None)), (6, line(row_id="1"))), load.REEXPORT_COLUMNS))
    versions = [tuple(r) for r in corrections.line_history(fact, lines).select("row_id", "from_line", "to_line").collect()]
    assert sorted(versions, key=str) == sorted(
        [("1", None, None), ("2", None, 2), ("2", None, 2), ("2", 2, 4), ("2", 4, None)], key=str)


def test_clean_fact_keeps_one_version_and_sets_conflicts_aside(spark):
    fact = sales_fact(frame(spark, [
        line(row_id=" 1", cust_name=" Ann ", in_or_out="OUT ", item_size="N/A"), line(row_id="1", cust_name="Ann", in_or_out="out", item_size=""),
        line(row_id="2"), line(row_id="2", quantity="2"), line(row_id="2"), line(row_id=None), line(row_id="")]))
    kept, doubtful = corrections.one_version_per_line(corrections.tidy_text(fact))
    assert sorted((r.row_id or "", r.cust_name, r.in_or_out, r.item_size) for r in kept.collect()) == [
        ("", "Walk-in", "in", "Medium"), ("", "Walk-in", "in", "Medium"), ("1", "Ann", "out", None)]
    assert [r.row_id for r in doubtful.collect()] == ["2"] * 3


def test_only_lines_with_repeated_ids_are_shuffled(spark):
    fact = spark.range(20_000).selectExpr("if(id < 10, 'again', if(id < 20, NULL, string(id))) AS row_id", "id AS quantity")
    kept, doubtful = corrections.one_version_per_line(fact)
    assert (kept.count(), doubtful.count()) == (19_990, 10)
    shuffled, others = split_by_keys(fact, "row_id", spark.range(1).select(F.lit("again").alias("k")).select(key_hash("k")))
    assert shuffled.filter("row_id = 'again'").count() == 10 and shuffled.count() < 20
    assert others.filter("row_id IS NULL").count() == 10 and shuffled.count() + others.count() == 20_000
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("getbit") >= 2


def test_history_shuffles_only_loaded_lines_that_a_reexport_names(spark, shop):
    lines = corrections.typed_reexports(landed(spark.read.parquet(f"{shop}/pos_reexports.parquet"), load.REEXPORT_COLUMNS))
    plan = corrections.line_history(load.sales(spark, shop), lines)._jdf.queryExecution().executedPlan().toString()
    # The loaded lines are scanned for those that are named, twice, and for the others.
    assert plan.count("getbit") >= 3
