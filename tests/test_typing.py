"""Landing, header removal and strict typing of till exports."""

from __future__ import annotations

from decimal import Decimal

from tillsight.sources.pos_export import (
    LANDING_COLUMNS,
    drop_header_rows,
    find_header_rows,
    landed,
    read_raw_csv,
    sales_fact,
    typed_sales,
    untypable_fields,
)

HEADER = list(LANDING_COLUMNS)


def line(**over):
    base = dict(
        row_id="1", order_id="T1", created_at="12-02-2024 08:15", order_date="12-02-2024",
        order_hour="8", shift_bucket="Morning", day_of_week="Monday", cust_name="Walk-in",
        in_or_out="in", item_id="IT-1", sku="LAT-M", item_name="Latte", item_cat="Hot Drinks",
        item_size="Medium", quantity="1", item_price="4.50", revenue="4.50", unit_cost="0.6300",
        total_cost="0.6300", contribution="3.8700", margin_pct="86.00%",
    )
    base.update(over)
    return [base[c] for c in LANDING_COLUMNS]


def frame(spark, rows):
    return spark.createDataFrame(rows, schema=",".join(f"{c} string" for c in LANDING_COLUMNS))


def test_header_rows_found_and_dropped_null_safe(spark):
    rows = [
        HEADER,
        line(),
        line(row_id="2", quantity=None, item_price=None, revenue=None),
        line(row_id="3", quantity=None, item_price="item_price", revenue=None),
    ]
    raw = frame(spark, rows)
    headers = find_header_rows(raw).collect()
    assert sorted(r.row_id for r in headers) == ["3", "row_id"]
    kept = drop_header_rows(raw).collect()
    assert sorted(r.row_id for r in kept) == ["1", "2"]


def test_typing_rules(spark):
    rows = [
        line(row_id="a", order_date="1-2-2024", margin_pct="82.35%"),
        line(row_id="b", margin_pct=""),
        line(row_id="c", margin_pct=None, quantity=None),
        line(row_id="d", in_or_out=" In", cust_name="  padded  "),
        line(row_id="e", quantity="0.5", revenue="2.25", contribution="-0.3690"),
    ]
    fact = {r.row_id: r for r in typed_sales(frame(spark, rows)).collect()}
    assert fact["a"].order_date.isoformat() == "2024-02-01"
    assert fact["a"].margin_pct == Decimal("0.823500")
    assert fact["b"].margin_pct is None
    assert fact["c"].quantity is None and fact["c"].margin_pct is None
    assert fact["d"].in_or_out == " In" and fact["d"].cust_name == "  padded  "
    assert fact["e"].quantity == Decimal("0.5000") and fact["e"].contribution == Decimal("-0.3690")
    assert fact["a"].order_hour == 8


def test_untypable_lines_are_quarantined_field_by_field(spark):
    rows = [
        line(row_id="ok"),
        line(row_id="d", order_date="30-02-2024"),
        line(row_id="h", order_hour="8.0"),
        line(row_id="q", quantity="1 cup", item_price="£3.00"),
        line(row_id="y", order_date="012-02-2024"),
        line(row_id="m", margin_pct="abc%"),
        line(row_id="q", quantity="1 cup", item_price="£3.00"),
    ]
    raw = frame(spark, rows)
    typed = typed_sales(raw).collect()
    assert [r.row_id for r in typed] == ["ok"]
    bad = sorted((r.row_id, r.column_name, r.value) for r in untypable_fields(raw).collect())
    assert bad == sorted([
        ("d", "order_date", "30-02-2024"),
        ("h", "order_hour", "8.0"),
        ("q", "quantity", "1 cup"), ("q", "item_price", "£3.00"),
        ("q", "quantity", "1 cup"), ("q", "item_price", "£3.00"),
        ("y", "order_date", "012-02-2024"),
        ("m", "margin_pct", "abc%"),
    ])


def test_headers_fact_and_quarantine_partition_the_export(spark, tables_dir):
    from tillsight.sources.tables import read_table

    raw = landed(read_table(spark, tables_dir, "pos_lines"))
    body = drop_header_rows(raw)
    quarantined_lines = untypable_fields(body).select("row_id").count()
    assert quarantined_lines >= 1
    bad_lines = body.count() - typed_sales(body).count()
    n_headers = find_header_rows(raw).count()
    assert n_headers + typed_sales(body).count() + bad_lines == raw.count()
    assert sales_fact(raw).count() == typed_sales(body).count()


def test_csv_landing_by_position(spark, tmp_path):
    path = tmp_path / "export.csv"
    rows = [HEADER, line(row_id="7", cust_name='Zoë "Z", barista')]
    with open(path, "w", encoding="utf-8") as out:
        for r in rows:
            out.write(",".join('"' + v.replace('"', '""') + '"' for v in r) + "\n")
    raw = read_raw_csv(spark, str(path))
    assert raw.columns == HEADER
    fact = sales_fact(raw).collect()
    assert len(fact) == 1 and fact[0].cust_name == 'Zoë "Z", barista'
