"""Boundary tests for the column expressions."""

import math
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from hazeline.functions import air, numbers, text, times
from tests.builders import bag, collect_by_key, create_df, level


def apply(spark, data_type, column_fn, inputs):
    df = create_df(spark, f"given {data_type}", [(value,) for value in inputs])
    return collect_by_key(
        df.withColumn("result", column_fn(F.col("given"))), "given", "result"
    )


def test_aqi_rounds_halves_toward_positive_infinity(spark):
    cases = {
        20.19: 50,
        20.2: 51,
        40.19: 100,
        40.2: 101,
        48.2: 121,
        -1: -2,
        -0.2: 0,
        None: 0,
    }
    expected = {level(pm25): aqi for pm25, aqi in cases.items()}
    assert apply(spark, numbers.LEVEL_TYPE, air.air_quality_index, expected) == expected


def test_health_band_upper_bounds_are_inclusive(spark):
    step = Decimal("0.01")
    cases = [("lead", level(999), "Optimal"), ("pm25", None, "Optimal")]
    for key, thresholds in air.BAND_THRESHOLDS.items():
        low, high = map(Decimal, thresholds)
        cases += [(key, low, "Optimal"), (key, low + step, "Moderate")]
        cases += [(key, high, "Moderate"), (key, high + step, "Fair")]
    df = create_df(
        spark, f"name string, amount {numbers.LEVEL_TYPE}, band string", cases
    )
    actual_df = df.withColumn(
        "band", air.health_band(df.amount, air.lookup_band_thresholds(df["name"]))
    )
    assert bag(actual_df) == bag(df)


def test_dashboard_key_normalizes_only_first_dot_and_subscript(spark):
    expected = {
        "PM2.5": "pm25",
        "P.M.2": "pm.2",
        "N₂O₂": "n2o₂",
        "Ozone": "o3",
        "OZ.ONE": "o3",
        "Ozone ": "ozone ",
        "a\n.b": "a\nb",
    }
    assert apply(spark, "string", air.dashboard_key, expected) == expected


def test_parse_level_accepts_only_plain_decimal_strings(spark):
    valid = {"7": 7, "-0.005": -0.01, "0012.344": 12.34, "99999999.994": 99999999.99}
    invalid = ["99999999.995", "1e2", "+1", " 1", "1\n", "1.", ".1", "1,5", "", "٣"]
    invalid += ["9" * 60, None]
    expected = {
        **{raw: level(value) for raw, value in valid.items()},
        **dict.fromkeys(invalid),
    }
    assert apply(spark, "string", numbers.parse_level, expected) == expected


def test_exact_mean_avoids_double_rounding(spark):
    rng = random.Random(0)
    cases = [
        (rng.randint(-(10**15), 10**15), rng.randint(10**6, 10**13)) for _ in range(300)
    ]
    cases += [(1, 20_000), (-1, 20_000), (10**9, 20_000 * 10**9 + 1)]
    cases += [(9_999_999_999 * 10**13, 10**13)]

    def reference_mean(hundredths, count):
        millionths = math.floor(
            abs(Fraction(hundredths * 10_000, count)) + Fraction(1, 2)
        )
        return Decimal(millionths if hundredths > 0 else -millionths).scaleb(-6)

    expected = [
        (Decimal(total).scaleb(-2), n, reference_mean(total, n)) for total, n in cases
    ]
    df = create_df(
        spark,
        f"total {numbers.TOTAL_TYPE}, n bigint, mean {numbers.MEAN_TYPE}",
        expected,
    )
    assert bag(df.withColumn("mean", numbers.exact_mean(df.total, df.n))) == bag(df)


def test_epoch_seconds_are_utc_and_null_on_overflow(spark):
    expected = {
        1704067200: datetime(2024, 1, 1),
        1741487400: datetime(2025, 3, 9, 2, 30),
        -1: datetime(1969, 12, 31, 23, 59, 59),
        2**63 - 1: None,
        -(2**63): None,
    }
    assert apply(spark, "bigint", times.from_epoch_seconds, expected) == expected


def test_timezone_aware_datetime_is_converted_to_utc(spark):
    aware_dt = datetime(
        2025, 1, 1, 5, 30, tzinfo=timezone(timedelta(hours=5, minutes=30))
    )
    assert spark.range(1).select(times.timestamp_literal(aware_dt)).first()[
        0
    ] == datetime(2025, 1, 1)


def test_stable_id_avoids_delimiter_collisions(spark):
    df = create_df(
        spark, "one string, other string", [("a:b", "c"), ("a", "b:c"), ("", "a:b:c")]
    )
    assert len(bag(df.select(text.stable_id("thing", "one", "other")))) == 3
