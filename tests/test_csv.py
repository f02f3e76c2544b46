"""CSV round trips: written tables read back exactly, bound by column name."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockside.schemas import SCHEMAS
from dockside.sources.csv import read_csv, read_table_csv, write_csv
from dockside.sources.tables import conform
from tests.conftest import normalized

ODD_TEXTS = [
    "plain", "trailing space ", " leading", "tab\tinside", "comma, inside", 'quote " inside',
    "line\nbreak", "", "no-break space", "Ünïcödé",
]


def test_round_trip_keeps_odd_text_and_types(spark, scratch):
    rows = []
    for i, text in enumerate(ODD_TEXTS):
        rows.append((f"ORD_{i}", dt.date(2026, 1, 1 + i), text, f"SKU_{i} ", i * 10 if i % 3 else None,
                     dt.date(2026, 2, 1) if i % 2 else None, None, "WH_1", "CR_A",
                     dt.datetime(2026, 1, 2, 3, 4, 5, 123456 + i), 7))
    df = conform(spark.createDataFrame(rows, SCHEMAS["customer_orders"]), SCHEMAS["customer_orders"])
    path = os.path.join(scratch, "orders")
    write_csv(df, path)
    back = read_table_csv(spark, path, "customer_orders")
    assert normalized(back.collect()) == normalized(df.collect())


def test_many_tasks_share_a_file_with_line_breaks_in_quotes(spark, scratch):
    # Made-up notes: line breaks of both kinds, quotes, commas, one text longer than several splits.
    notes = ["plain", 'a "quoted" word', "two\nlines", "three\r\nmore\n\nlines", ',"\n",', '"\n"', "x\ny," * 3000, "", None]
    rows = [(str(i), notes[i % len(notes)] if i % 7 else notes[2], f'{i}" pipe') for i in range(300)]
    path = os.path.join(scratch, "large.csv")
    with open(path, "w", newline="") as fh:
        fh.write("id,note,part\r\n")
        for i, note, part in rows:
            text = "" if note is None else '"' + note.replace('"', '""') + '"'
            fh.write(f"{i},{text},{part}\r\n")
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("part", "id", "note")])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    spark.conf.set("spark.sql.files.openCostInBytes", "4000")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 20
        got = [tuple(r) for r in read_csv(spark, path, schema).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(got, key=str) == sorted([(part, i, note) for i, note, part in rows], key=str)


def test_files_with_other_headers_are_an_error(spark, scratch):
    path = os.path.join(scratch, "mixed")
    os.makedirs(path)
    for name, header in (("a", "id,note"), ("b", "note,id")):
        with open(os.path.join(path, f"{name}.csv"), "w") as fh:
            fh.write(header + '\n1,"two\nlines"\n')
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("id", "note")])
    with pytest.raises(Exception, match="differ in their headers"):
        read_csv(spark, path, schema).collect()


def test_binds_by_header_name_and_drops_extra_columns(spark, scratch):
    src = conform(spark.createDataFrame(
        [(dt.date(2026, 1, 5), "WH_1", "SKU_1", 10, 5, float("nan"), dt.datetime(2026, 1, 6), 3),
         (dt.date(2026, 1, 6), "WH_1", "SKU_2", None, 5, 2.5, dt.datetime(2026, 1, 7), 3)],
        SCHEMAS["inventory"]), SCHEMAS["inventory"], nan_as_null=False)
    reordered = src.select(*reversed(src.columns), F.lit("extra").alias("note"))
    path = os.path.join(scratch, "inv")
    write_csv(reordered, path)
    back = read_table_csv(spark, path, "inventory").orderBy("sku").collect()
    assert back[0]["unit_cost"] is None
    assert back[0]["on_hand_units"] == 10 and back[1]["on_hand_units"] is None
    assert back[1]["unit_cost"] == 2.5
    assert list(back[0].asDict()) == [f.name for f in SCHEMAS["inventory"].fields]


def test_missing_markers_and_time_of_day(spark, scratch):
    path = os.path.join(scratch, "raw.csv")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write("carrier_id,contracted_sla_days,mode,carrier_name\n")
        fh.write("CR_A,2,Parcel,Alpha\nCR_B,NA,parcel ,Beta\nCR_C,,LTL,null\nCR_A,2,Parcel,Alpha\n")
    back = read_table_csv(spark, path, "carriers").collect()
    assert [tuple(r) for r in back] == [
        ("CR_A", "Alpha", "Parcel", 2), ("CR_B", "Beta", "parcel ", None),
        ("CR_C", None, "LTL", None), ("CR_A", "Alpha", "Parcel", 2)]
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write("forecast_date,sku,warehouse_id,forecast_units,actual_units,loaded_at,load_batch\n")
        fh.write("2026-01-03 10:30:00,S,W,5,NaN,2026-01-04 01:02:03.000001,4\n")
    row = read_table_csv(spark, path, "demand_forecast").first()
    assert row["forecast_date"] == dt.date(2026, 1, 3) and row["actual_units"] is None
    assert row["loaded_at"] == dt.datetime(2026, 1, 4, 1, 2, 3, 1)


def test_missing_declared_column_is_an_error(spark, scratch):
    path = os.path.join(scratch, "bad")
    spark.createDataFrame([("W1", "x")], "warehouse_id string, region string").write.option("header", True).csv(path)
    try:
        read_csv(spark, path, SCHEMAS["warehouses"])
    except ValueError as err:
        assert "daily_capacity_units" in str(err)
    else:
        raise AssertionError("expected a missing-column error")


def test_nan_survives_raw_export(spark, scratch):
    df = conform(spark.createDataFrame(
        [(dt.date(2026, 1, 5), "W", "S", 1, 1, float("nan"), dt.datetime(2026, 1, 6), 1)],
        SCHEMAS["inventory"]), SCHEMAS["inventory"], nan_as_null=False)
    path = os.path.join(scratch, "nan")
    write_csv(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert "NaN" in text
    assert math.isnan(df.first()["unit_cost"])
