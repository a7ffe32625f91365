"""Tests for model output rows, accuracy on held-out data, and target leakage."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hazeline.definitions import exact_parts
from hazeline.models import gap_fill, next_day
from hazeline.models.fitting import MAIN_POLLUTANTS
from hazeline.plans import learning
from hazeline.sources.store import open_tables
from tests import builders as make
from tests.awkward import generate_edge_case_tables
from tests.builders import query_duckdb, at, collect_by_key, network, reading

MODEL_JOBS = [
    learning.pm25_gap_fill,
    learning.pm25_next_day_forecast,
    learning.breach_early_warning,
    learning.location_profiles,
]


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, sample_data):
    return str(sample_data / request.param)


def sort_rows(pdf):
    return pdf.sort_values(list(pdf.columns[:2]), ignore_index=True)


def run_and_check_rows(job, spark, data_dir, store_dir):
    """Run a job, check its non-prediction columns against SQL, and return its result and report."""
    result = job(spark, data_dir, store_dir).toArrow().to_pandas()
    expected = query_duckdb(data_dir, exact_parts()[job.__name__]).to_pandas()
    pd.testing.assert_frame_equal(
        sort_rows(result[expected.columns]), sort_rows(expected)
    )
    predictions = result.iloc[:, -1]
    assert (np.isfinite(predictions) & (predictions >= 0)).all()
    store = open_tables(spark, store_dir)
    return result, store[store.written_tables()[-1]].toArrow().to_pandas()


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_every_edge_case_row_gets_a_prediction(spark, exports, store_dir, job):
    run_and_check_rows(
        job, spark, exports(**generate_edge_case_tables(seed=1)), store_dir
    )


@pytest.mark.parametrize("job", MODEL_JOBS)
@pytest.mark.parametrize("days", [2, 12])
def test_models_handle_short_or_constant_history(spark, exports, store_dir, job, days):
    history = [
        reading(
            f"{location}{day}{pollutant}",
            3,
            at(-24 * day),
            location,
            pollutant["pollutant_id"],
        )
        for location in ("north", "south")
        for day in range(days)
        for pollutant in make.POLLUTANTS
    ]
    history.append(reading("one breach", 400, at(-24 * 9)))
    result, _ = run_and_check_rows(
        job, spark, exports(**network(readings=history)), store_dir
    )
    assert len(result) >= 2


def test_gap_fill_beats_training_median_baseline(spark, data_dir, store_dir):
    pdf, report = run_and_check_rows(learning.pm25_gap_fill, spark, data_dir, store_dir)
    test_pdf = pdf[pdf.split == "test"]
    median = pdf.actual_pm25[pdf.split == "train"].median()
    mae = (test_pdf.estimated_pm25 - test_pdf.actual_pm25).abs().mean()
    baseline_mae = (median - test_pdf.actual_pm25).abs().mean()
    assert mae <= 0.4 * baseline_mae
    assert list(report.iloc[0]) == pytest.approx(
        [len(test_pdf), mae, baseline_mae], rel=1e-3
    )


def test_forecast_beats_persistence_baseline(spark, data_dir, store_dir):
    pdf, report = run_and_check_rows(
        learning.pm25_next_day_forecast, spark, data_dir, store_dir
    )
    mae = (pdf.forecast_mean - pdf.actual_mean).abs().mean()
    baseline_mae = (pdf.previous_mean - pdf.actual_mean).abs().mean()
    assert mae <= 0.9 * baseline_mae
    assert list(report.iloc[0]) == pytest.approx(
        [pdf.actual_mean.count(), mae, baseline_mae]
    )


def test_breach_risk_meets_minimum_auc(spark, data_dir, store_dir):
    pdf, report = run_and_check_rows(
        learning.breach_early_warning, spark, data_dir, store_dir
    )
    positives, negatives = (
        pdf.risk[pdf.did_breach.eq(label)].to_numpy() for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2
    assert auc >= 0.85
    assert pdf.risk.max() <= 1
    assert list(report.iloc[0]) == pytest.approx(
        [len(positives), len(negatives), auc], abs=2e-3
    )


def test_five_profiles_explain_most_of_the_variance(spark, data_dir, store_dir):
    pdf, report = run_and_check_rows(
        learning.location_profiles, spark, data_dir, store_dir
    )
    log_levels = np.log1p(pdf[list(MAIN_POLLUTANTS)])
    z_scores = (log_levels - log_levels.mean()) / log_levels.std(ddof=0)
    residuals = z_scores - z_scores.groupby(pdf.profile_no).transform("mean")
    assert (residuals**2).sum().sum() <= 0.4 * (z_scores**2).sum().sum()
    assert set(pdf.profile_no) == set(range(5))
    assert dict(zip(report.profile_no, report.locations)) == dict(
        pdf.profile_no.value_counts()
    )


def halve_readings_from(readings_df, start_date, pollutant_ids):
    affected = (F.to_date("reading_time") >= start_date) & F.col("pollutant_id").isin(
        pollutant_ids
    )
    value = F.col("reading_value")
    halved = F.when(affected & value.between(0, 1000), value / 2).otherwise(value)
    return readings_df.withColumn("reading_value", halved.cast("decimal(10,2)"))


def test_models_have_no_target_leakage(spark, sample_data):
    tables = open_tables(spark, str(sample_data / "sf0.01"))
    readings_df = tables["readings"]
    pollutants_df = tables["pollutants"]
    names_by_id = collect_by_key(pollutants_df, "pollutant_id", "pollutant_name")
    target_ids = [
        key for key, name in names_by_id.items() if name.upper() in ("PM2.5", "AQI")
    ]
    start, end = date(2025, 3, 25), date(2025, 3, 28)

    def predict(df):
        features_df = next_day.build_daily_features(df, pollutants_df)
        yield gap_fill.estimate_pm25(df, pollutants_df, at(days=-7)).drop("actual_pm25")
        yield next_day.forecast_means(features_df, start, end).drop("actual_mean")
        yield next_day.breach_risks(features_df, start, end).drop("did_breach")

    for results in zip(
        predict(readings_df), predict(halve_readings_from(readings_df, end, target_ids))
    ):
        pd.testing.assert_frame_equal(
            *[sort_rows(df.toArrow().to_pandas()) for df in results]
        )


def test_detects_injected_faults_but_not_real_pollution(spark, exports):
    rng = random.Random(4)
    baseline_levels = {"north": 10, "south": 400}
    values = {
        (location, hour): round(level * rng.lognormvariate(0, 0.3), 2)
        for location, level in baseline_levels.items()
        for hour in range(200)
    }
    smog = {
        ("north", hour): round(values["north", hour] * 2, 2) for hour in range(150, 170)
    }
    short_flatline = {("south", hour): 410 for hour in range(90, 94)}
    injected_faults = {
        ("north", 20): ("spike", 400),
        ("south", 20): ("spike", 99999999.99),
        ("south", 30): ("negative", -1),
        **{("north", hour): ("stuck", 0) for hour in range(40, 60)},
        **{("south", hour): ("stuck", 390) for hour in range(70, 76)},
    }
    values |= (
        smog
        | short_flatline
        | {key: value for key, (_, value) in injected_faults.items()}
    )
    history = [
        reading(str(key), value, at(-key[1]), key[0]) for key, value in values.items()
    ]
    history += [
        reading(f"index {hour}", 0, at(-hour), of="pol-aqi") for hour in range(20)
    ]
    history += [reading("untimed", 5000, None), reading("nowhere", 5000, place=None)]
    history += [
        reading(f"dust {n}", 20 + n % 7, at(-n), of="coarse") for n in range(50)
    ]
    history += [
        reading(f"fire {pollutant}", 600, at(1), of=pollutant)
        for pollutant in ("fine", "coarse")
    ]
    faults_df = learning.sensor_fault_detection(
        spark, exports(**network(readings=history))
    )
    expected = {
        str(key): (fault, value > 100)
        for key, (fault, value) in injected_faults.items()
    }
    expected["untimed"] = ("spike", True)
    assert collect_by_key(faults_df, "reading_id", "fault", "marks_danger") == expected


def test_flags_out_of_range_sample_values_and_few_others(spark, data_dir):
    flagged = collect_by_key(
        learning.sensor_fault_detection(spark, data_dir), "reading_id", "fault"
    )
    query = "FROM readings JOIN pollutants USING (pollutant_id) WHERE location_id IS NOT NULL"
    values = collect_by_key(
        query_duckdb(data_dir, query), "reading_id", "reading_value"
    )
    assert {
        key for key, value in values.items() if not 0 <= value <= 2000
    } <= flagged.keys()
    assert len(flagged) < 0.01 * len(values)
