"""Column helpers: rounding like NumPy, null-safe clipping, region cleaning."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from dockside.functions import canonical_region, clip0, r2, rint_long, strip_unicode_space, sum0


def test_r2_matches_numpy_round_half_even(spark):
    values = [i / 1000 for i in range(0, 200001, 7)] + [0.545, 0.125, 2.675, -0.545, 1.005]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(r2("x")).collect()]
    want = [float(np.round(v * 100) / 100) for v in values]
    assert got == want


def test_rint_long_rounds_ties_to_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-0.5,), (57.49999,), (50 * 1.15,)], "x double")
    assert [r[0] for r in df.select(rint_long("x")).collect()] == [0, 2, 2, 0, 57, 57]


def test_clip0_keeps_null_and_sum0_is_zero_on_nothing(spark):
    df = spark.createDataFrame([(-3,), (None,), (4,)], "x bigint")
    assert [r[0] for r in df.select(clip0("x")).collect()] == [0, None, 4]
    empty = spark.createDataFrame([(None,)], "x bigint")
    assert empty.agg(sum0("x")).first()[0] == 0


def test_region_cleaning(spark):
    # Made-up region texts with tabs, no-break and ideographic spaces.
    texts = [" midwest ", "\tSOUTH ", "Southeast", "　west", "north east", "", None, "Northeast\n"]
    df = spark.createDataFrame([(t,) for t in texts], "r string")
    got = [r[0] for r in df.select(canonical_region("r")).collect()]
    assert got == ["Midwest", "South", "Southeast", "West", "Unknown", "Unknown", "Unknown", "Northeast"]
    stripped = [r[0] for r in df.select(strip_unicode_space("r")).collect()]
    assert stripped[1] == "SOUTH" and stripped[4] == "north east"
