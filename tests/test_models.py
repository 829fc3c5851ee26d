"""Evaluate the models on held-out data and check for data leakage."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterloom import schemas
from meterloom.models import anomalies, hourly, peers, segments
from meterloom.models.trend import fit_panel_trend
from meterloom.queries import contracts_sql, learning, published_sql
from meterloom.queries.tables import Tables
from tests.builders import MONDAY, make_df, hour
from tests.compare import assert_same_rows, rows, run_sql


@pytest.fixture(scope="module")
def observed(sample_tables):
    return run_sql(sample_tables, published_sql.OBSERVED_HOURS).to_pandas()


def mean_absolute_error(result, prediction_col):
    return (
        (result[prediction_col].to_pandas() - result["actual_kwh"].to_pandas())
        .abs()
        .mean()
    )


def test_forecast_beats_seasonal_naive_baseline_without_last_day_leakage(
    spark, sample_tables, observed
):
    result = learning.forecast_day_ahead(spark, sample_tables).toArrow()
    test_set_sql = f"""
    WITH hours AS (SELECT *, max(dt::DATE) OVER (PARTITION BY id) AS last_day FROM ({published_sql.OBSERVED_HOURS}))
    SELECT now.id, now.dt, now.kwh AS actual_kwh, past.kwh AS naive_kwh
    FROM hours now JOIN hours past ON now.id = past.id AND past.dt = now.dt - INTERVAL 7 DAY
    WHERE now.last_day - now.dt::DATE < 7"""
    assert_same_rows(
        result.drop_columns("forecast_kwh"), run_sql(sample_tables, test_set_sql)
    )
    assert result["forecast_kwh"].to_pandas().between(0, 1000).all()
    assert mean_absolute_error(result, "forecast_kwh") < 0.85 * mean_absolute_error(
        result, "naive_kwh"
    )

    series = spark.createDataFrame(observed, schemas.STUDY_READINGS.ddl).withColumn(
        "imp", F.lit(0)
    )
    day = F.col("dt").cast("date")
    is_last_day = day == F.max(day).over(Window.partitionBy("id"))
    perturbed = series.withColumn(
        "kwh", F.when(is_last_day, 99.0).otherwise(F.col("kwh"))
    )
    columns = ["id", "dt", "forecast_kwh"]
    assert_same_rows(
        hourly.forecast_last_week(perturbed).select(columns), result.select(columns)
    )


def test_learned_imputation_beats_weekly_baseline_without_holdout_leakage(
    spark, sample_tables
):
    result = learning.learned_gap_filling(spark, sample_tables).toArrow()
    gaps_sql = f"""
    WITH observed AS ({published_sql.OBSERVED_HOURS}),
    visible AS (SELECT * FROM observed WHERE day(dt) NOT IN (10, 20, 30)),
    gaps AS (
        SELECT * FROM (SELECT id, dt FROM meter_series EXCEPT SELECT id, dt FROM visible)
        LEFT JOIN observed USING (id, dt) JOIN (SELECT id, avg(kwh) AS mean FROM visible GROUP BY id) USING (id))
    SELECT gaps.id, gaps.dt, gaps.kwh AS actual_kwh,
           coalesce(list_avg([arg_max(donor.kwh, donor.dt) FILTER (donor.dt < gaps.dt),
                              arg_min(donor.kwh, donor.dt) FILTER (donor.dt > gaps.dt)]), mean) AS weekly_kwh
    FROM gaps LEFT JOIN visible donor
        ON gaps.id = donor.id AND epoch(gaps.dt) % 604800 = epoch(donor.dt) % 604800
    GROUP BY gaps.id, gaps.dt, gaps.kwh, mean"""
    assert_same_rows(
        result.drop_columns("filled_kwh"), run_sql(sample_tables, gaps_sql)
    )
    assert result["filled_kwh"].to_pandas().between(0, 1000).all()
    assert mean_absolute_error(result, "filled_kwh") < 0.85 * mean_absolute_error(
        result, "weekly_kwh"
    )

    held_out = F.dayofmonth(F.col("dt").cast("date")).isin(10, 20, 30)
    perturbed = (
        Tables(spark, sample_tables)
        .series()
        .withColumn("kwh", F.when(held_out, 99.0).otherwise(F.col("kwh")))
    )
    assert_same_rows(
        hourly.fill_gaps(perturbed).drop("actual_kwh"),
        result.drop_columns("actual_kwh"),
    )


def test_household_classifier_has_high_auc_without_label_leakage(spark, sample_tables):
    result = learning.classify_household_meters(spark, sample_tables).toArrow()
    labels_sql = f"""
    SELECT id, is_household, CASE WHEN is_household IS NULL THEN 'unlabelled'
                                  WHEN regexp_matches(id, '[0-3]$') THEN 'test' ELSE 'train' END AS subset
    FROM (SELECT id FROM ({published_sql.OBSERVED_HOURS}) GROUP BY id HAVING count(*) >= 168)
    LEFT JOIN (SELECT id, bool_or({contracts_sql.RESIDENTIAL}) AS is_household
               FROM ({contracts_sql.CONTRACTS}) GROUP BY id) USING (id)"""
    assert_same_rows(result.drop_columns("score"), run_sql(sample_tables, labels_sql))
    scores = (
        result.to_pandas().query("subset == 'test'").groupby("is_household")["score"]
    )
    assert (
        np.greater.outer(
            scores.get_group(True).values, scores.get_group(False).values
        ).mean()
        > 0.9
    )

    tables = Tables(spark, sample_tables)
    train_contracts = tables.contracts().where(~F.col("id").rlike("[0-3]$"))
    rescored = segments.classify_households(tables.series(), train_contracts)
    expected = dict(zip(result["id"].to_pylist(), result["score"].to_pylist()))
    assert dict(rows(rescored, "id", "score")) == pytest.approx(expected)


def test_clustering_has_low_inertia_and_assigns_meters_to_nearest_centroid(
    spark, sample_tables, observed
):
    result = (
        learning.cluster_load_shapes(spark, sample_tables)
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    means = observed.pivot_table("kwh", "id", observed["dt"].dt.hour).dropna()
    shapes = means.div(means.sum(axis=1), axis=0)[means.sum(axis=1) > 0.1]
    assert (
        result["n_hours"].to_dict()
        == observed["id"].value_counts()[shapes.index].to_dict()
    )

    centroids = shapes.groupby(result["cluster"]).mean()
    distances = np.linalg.norm(shapes.values[:, None] - centroids.values, axis=2)
    assert list(centroids.index) == list(range(6))
    assert distances[range(len(shapes)), result["cluster"]] == pytest.approx(
        result["distance"].values
    )
    assert (distances.argmin(axis=1) == result["cluster"]).mean() >= 0.98
    assert (result["distance"] ** 2).sum() < 0.25 * (
        (shapes - shapes.mean()) ** 2
    ).values.sum()


def test_trend_has_near_zero_mean_residual_per_date(spark, sample_tables):
    sql = f"""
    SELECT id, dt::DATE AS reading_date, sum(kwh) AS total
    FROM (SELECT id, dt, max(kwh) AS kwh FROM ({published_sql.SERIES}) WHERE kwh IS NOT NULL GROUP BY ALL)
    GROUP BY ALL HAVING count(*) = 24"""
    daily_totals = run_sql(sample_tables, sql).to_pandas()
    trend = (
        learning.panel_adjusted_daily_load(spark, sample_tables)
        .toPandas()
        .set_index("reading_date")
        .sort_index()
    )
    unadjusted = daily_totals.groupby("reading_date")["total"].agg(
        n_meters="count", mean_kwh="mean"
    )
    pd.testing.assert_frame_equal(trend.drop(columns="adjusted_kwh"), unadjusted)

    detrended = daily_totals["total"] - daily_totals["reading_date"].map(
        trend["adjusted_kwh"]
    )
    residual = detrended - detrended.groupby(daily_totals["id"]).transform("mean")
    assert residual.groupby(daily_totals["reading_date"]).mean().abs().max() < 0.005
    assert detrended.mean() == pytest.approx(0, abs=1e-6)


def test_trend_stays_flat_when_large_meter_enters_panel(spark):
    readings = [("small", hour(offset), 1, 1.0, 0) for offset in range(24 * 4)]
    readings += [
        ("large", hour(offset), 1, 10.0, 0) for offset in range(24 * 2, 24 * 4)
    ]
    trend = rows(fit_panel_trend(make_df(spark, schemas.SERIES, readings)))
    assert [row[2] for row in trend] == [24, 24, 132, 132]
    assert [row[3] for row in trend] == pytest.approx([96] * 4)


def test_flags_injected_anomalies_without_false_positives(spark):
    rng = np.random.default_rng(0)
    baseline = np.array([0.05] * 8 + [0.3] * 8 + [0.6] * 8)
    faults = {
        2: ("negative", lambda profile: profile * np.where(np.arange(24) == 12, -1, 1)),
        4: ("stuck", lambda profile: np.full(24, 0.2)),
        8: ("low_use", lambda profile: profile / 10),
        13: ("high_use", lambda profile: profile * 8),
        16: ("spike", lambda profile: profile + 30 * (np.arange(24) == 20)),
        22: ("shifted", lambda profile: np.roll(profile, 8)),
        24: (None, lambda profile: profile * 0),
    }
    readings = []
    for meter, scale, weekend_factor in [
        ("faulty", 1, 1),
        ("large", 20, 1),
        ("shut at weekends", 5, 0.1),
    ]:
        for day in range(35):
            values = (
                baseline
                * scale
                * (weekend_factor if day % 7 > 4 else 1)
                * rng.lognormal(0, 0.3, 24)
            )
            if meter == "faulty" and day in faults:
                values = faults[day][1](values)
            readings += [
                (meter, hour(24 * day + offset), 1, kwh, 0)
                for offset, kwh in enumerate(values)
            ]
    flagged = anomalies.anomalous_days(make_df(spark, schemas.SERIES, readings))
    assert rows(flagged, "id", "reading_date", "kind") == [
        ("faulty", MONDAY.date() + timedelta(days=day), kind)
        for day, (kind, _) in faults.items()
        if kind
    ]


def test_anomaly_detection_uses_available_hours_for_partial_days_and_new_meters(spark):
    baseline = [0.05] * 8 + [0.3] * 8 + [0.6] * 8
    days = {("known", day): baseline for day in range(14)}
    days["known", 14] = [-5.0, 500.0, *baseline[2:19]]
    days["known", 15] = baseline[:6]
    days["known", 16] = [*baseline[:11], 500.0]
    days["new and fine", 0] = baseline
    days["new and faulty", 0] = [500.0, *baseline[1:]]
    readings = [
        (m, hour(24 * day + n), 1, kwh, 0)
        for (m, day), values in days.items()
        for n, kwh in enumerate(values)
    ]
    flagged = anomalies.anomalous_days(make_df(spark, schemas.SERIES, readings))
    assert rows(flagged, "id", "n_hours", "kind", "norm") == [
        ("known", 12, "spike", "like_days"),
        ("known", 19, "negative", "like_days"),
        ("new and faulty", 24, "spike", "all_hours"),
    ]


def test_trend_raises_on_infinite_totals(spark):
    readings = [
        ("m", hour(offset), 1, np.inf if offset == 5 else 1.0, 0)
        for offset in range(48)
    ]
    with pytest.raises(ArithmeticError):
        fit_panel_trend(make_df(spark, schemas.SERIES, readings))


def test_nearest_peer_search_has_high_recall_with_many_identical_profiles(spark):
    means = np.random.default_rng(0).lognormal(0, 0.5, (900, 24))
    means[:300] = means[0]
    readings = [
        (f"{meter:03}", hour(n), 1, kwh, 0)
        for meter, day in enumerate(means)
        for n, kwh in enumerate(day)
    ]
    result = peers.find_nearest_peers(
        make_df(spark, schemas.SERIES, readings), meters_per_cell=12
    ).toPandas()
    result = result.sort_values(["id", "place"])
    meter_ids = result["id"].astype(int)
    peer_ids = result["peer_id"].astype(int)

    shapes = means / means.sum(axis=1, keepdims=True)
    distances = np.linalg.norm(shapes[:, None] - shapes, axis=2) + np.diag(
        [np.inf] * 900
    )
    assert (
        result["place"].tolist() == list(range(1, 11)) * 900
        and not result.duplicated(["id", "peer_id"]).any()
    )
    assert result["distance"].values == pytest.approx(distances[meter_ids, peer_ids])
    assert result["use_ratio"].values == pytest.approx(
        means.sum(axis=1)[meter_ids] / means.sum(axis=1)[peer_ids]
    )
    assert (result["distance"] <= np.sort(distances)[meter_ids, 9] + 1e-9).mean() > 0.95
