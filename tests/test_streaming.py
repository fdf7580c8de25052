"""Continuous feed ingest: redeliveries dropped, late lines kept, restarts safe."""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from tillsight.jobs import streams
from tillsight.sources.tables import shop_path
from tillsight.streaming.feed import (
    FEED_SCHEMA,
)

T0 = dt.datetime(2024, 2, 12, 8, 0, 0)

ARROW_SCHEMA = pa.schema([
    ("txn_line_id", pa.int64()), ("order_id", pa.string()), ("created_at", pa.timestamp("us")),
    ("received_at", pa.timestamp("us")), ("cust_name", pa.string()), ("in_or_out", pa.string()),
    ("item_id", pa.string()), ("quantity", pa.decimal128(18, 4)),
])


def feed_line(line_id, minute, delay_s, item="IT-1", qty="1"):
    created = T0 + dt.timedelta(minutes=minute)
    return (line_id, f"S-{line_id // 10}", created, created + dt.timedelta(seconds=delay_s),
            "Walk-in", "in", item, Decimal(qty))


def land(folder, name, lines):
    cols = list(zip(*lines))
    table = pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, ARROW_SCHEMA)], schema=ARROW_SCHEMA)
    pq.write_table(table, os.path.join(folder, name))
    time.sleep(0.05)


# Made-up feed for the test: line 2 is redelivered in the same file and again
# two files later; line 5 arrives nine days late; line 6 has an unknown item.
FILE_1 = [feed_line(1, 0, 5), feed_line(2, 1, 5), feed_line(2, 1, 9), feed_line(3, 65, 10)]
FILE_2 = [feed_line(4, 70, 3, qty="1.5"), feed_line(6, 71, 3, item="IT-404")]
FILE_3 = [feed_line(2, 1, 7200), feed_line(5, 2, 9 * 86400, item="IT-2")]


def order_line(line_id, order, minute, delay_s, item="IT-1", qty="1"):
    created = T0 + dt.timedelta(minutes=minute)
    return (line_id, order, created, created + dt.timedelta(seconds=delay_s), "Walk-in", "in", item, Decimal(qty))


# Made-up feed for the test: order A spans two files; order B's first line is
# unmapped, so B first counts when its mapped line arrives; order C's second
# line arrives two days after its sale day has otherwise been reported.
DAILY_1 = [order_line(1, "A", 0, 5), order_line(2, "B", 1, 5, item="IT-404"), order_line(3, "C", 2, 5)]
DAILY_2 = [order_line(4, "A", 0, 600), order_line(1, "A", 0, 700), order_line(5, "B", 1, 600, item="IT-2", qty="2")]
DAILY_3 = [order_line(6, "C", 3, 2 * 86400, qty="3"), order_line(7, "D", 24 * 60, 5)]


def split_feed_by_arrival(source, folder, parts):
    """Lands `source` as `parts` files in received_at order (redeliveries and
    late lines fall into later files)."""
    table = pq.read_table(source).sort_by("received_at")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"shop_txns-{i:03d}.parquet"))
        time.sleep(0.05)


def test_a_second_run_takes_only_new_files(spark, tmp_path):
    noon = dt.datetime(2024, 2, 12, 12, 0)

    def land(name, *lines):
        spark.createDataFrame(
            [(i, "S1", noon, noon + dt.timedelta(minutes=late), None, "in", "i1", Decimal(1)) for i, late in lines],
            FEED_SCHEMA).coalesce(1).write.parquet(str(tmp_path / name))

    for name, schema in (("menu_items", "item_id string, sku string, item_name string, item_cat string, item_size string, item_price decimal(18,4)"),
                         ("recipe_lines", "sku string, ing_id bigint, amount decimal(18,4)"),
                         ("ingredients", "ing_id bigint, pack_amount decimal(18,4), pack_price decimal(18,4)")):
        rows = [("i1", "A", "Latte", "Hot Drinks", "Medium", Decimal(4))] if name == "menu_items" else []
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    shop = str(tmp_path)
    land("shop_txns_0.parquet")
    assert streams.txn_stream_ingest(spark, shop).count() == 0
    assert streams.txn_stream_hourly_sales(spark, shop).count() == streams.txn_stream_daily_drivers(spark, shop).count() == 0
    land("shop_txns_1.parquet", (1, 5), (2, 5), (1, 9))
    assert [r.lines for r in streams.txn_stream_hourly_sales(spark, shop).collect()] == [2]
    assert streams.txn_stream_ingest(spark, shop).count() == 2
    # A redelivery, an earlier arrival of a line that was stored late, and a new line.
    land("shop_txns_2.parquet", (1, 60), (2, 1), (3, 2))
    lines = {r.txn_line_id: r.received_at for r in streams.txn_stream_ingest(spark, shop).collect()}
    assert lines == {i: noon + dt.timedelta(minutes=late) for i, late in ((1, 5), (2, 1), (3, 2))}
    assert [(r.lines, r.revenue) for r in streams.txn_stream_hourly_sales(spark, shop).collect()] == [(3, 12.0)]
    batches = spark.read.parquet(shop_path(spark, shop, "txn_stream_ingest") + "/lines").select("batch").distinct().count()
    assert batches == 2, "files were read again"
