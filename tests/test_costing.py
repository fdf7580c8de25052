"""Recipe costs, menu mapping, the costed fact, lateness, the notebook reader
and the re-export merge."""

from __future__ import annotations

import datetime as dt
from tillsight.plans.fact_store import upsert_by_key
from tillsight.sources.notebook_read import infer_types, notebook_frame, read_inferred_csv
from tillsight.sources.pos_export import is_header_row
from tillsight.sources.tables import read_table

from test_typing import HEADER, frame, line


def test_inferred_types_and_missing_tokens(spark):
    text = spark.createDataFrame(
        [("1", "2.5", "N/A", "x"), ("2", "", "3", "NA"), ("3", "1e2", "null", "y")],
        "a string, b string, c string, d string")
    out = infer_types(text)
    assert dict(out.dtypes) == {"a": "bigint", "b": "double", "c": "bigint", "d": "string"}
    assert [r.c for r in out.orderBy("a").collect()] == [None, 3, None]


def test_notebook_frame_reads_margin_in_points(spark):
    raw = frame(spark, [HEADER, line(row_id="1", margin_pct="82.35%"), line(row_id="2", margin_pct="")])
    out = notebook_frame(raw, is_header_row())
    assert out.count() == 2
    assert dict(out.dtypes)["margin_pct"] == "double"
    assert sorted(r.margin_pct for r in out.collect() if r.margin_pct is not None) == [82.35]


def test_upsert_replaces_by_key_and_keeps_latest_version(spark):
    stored = spark.createDataFrame([("1", 1), ("2", 2), (None, 3)], "row_id string, v int")
    incoming = spark.createDataFrame([("2", 20, 1), ("2", 21, 2), ("4", 40, 1), (None, 50, 1)], "row_id string, v int, seq int")
    out = sorted((r.row_id or "", r.v) for r in upsert_by_key(stored, incoming, "row_id", "seq").collect())
    assert out == [("", 3), ("", 50), ("1", 1), ("2", 21), ("4", 40)]


def test_inferred_csv_keeps_doubled_quotes_in_one_field(spark, tmp_path):
    (tmp_path / "names.csv").write_text('id,name\n1,"Zoe ""Z"",\nbarista"\n')
    assert read_inferred_csv(spark, str(tmp_path / "names.csv")).collect() == [(1, 'Zoe "Z",\nbarista')]
