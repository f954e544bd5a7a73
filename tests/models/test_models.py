import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from cabstand.functions.sql import TRIP_MICROS, is_finite
from cabstand.models import anomalies, clusters, demand, queries
from cabstand.models.factors import RateModel, Term
from cabstand.models.store import ModelStore
from cabstand.models.trips import CancellationModel, DurationModel, FareModel
from cabstand.operators.frames import create_literal_df
from cabstand.schemas import DOUBLE, LONG, PICKUP, build_schema
from cabstand.sources.dataset import read_trips
from tests.helpers import collect_sorted_rows, fetch_sql_rows, trip, make_trips_df

CUTOFF = queries.HOLDOUT_START_DATE
# SQL predicate selecting the trips each model is evaluated on.
CASES = {
    queries.trip_duration_model: f"""pulocationid IS NOT NULL AND dolocationid IS NOT NULL
        AND {TRIP_MICROS} BETWEEN 60e6 AND 10800e6""",
    queries.fare_estimate_model: f"""{is_finite("fare_amount")} AND {is_finite("trip_distance")}
        AND fare_amount > 0 AND fare_amount <= 500
        AND trip_distance > 0 AND trip_distance <= 100""",
    queries.cancellation_risk_model: is_finite("total_amount"),
}


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path))


@pytest.fixture
def sample(spark, sample_dir):
    return read_trips(spark, sample_dir)


def test_rate_model_shrinks_rare_levels_and_uses_base_rate_for_unseen_levels(spark):
    model = RateModel([Term(("zone",), prior=2)], default_rate=1.0)
    schema = build_schema(zone=LONG, exposure=DOUBLE, observed=DOUBLE)
    factors = model.fit(
        create_literal_df(spark, [(1, 9.0, 10.0), (None, 1.0, 10.0)], schema)
    )
    input_df = create_literal_df(
        spark, [(zone, 1.0, None) for zone in (None, 1, 2)], schema
    )
    predicted = dict(
        collect_sorted_rows(model.predict(factors, input_df), "zone", "expected")
    )
    assert predicted == pytest.approx({None: 2 * 12 / 4, 1: 2 * 12 / 20, 2: 2.0})


@pytest.mark.parametrize("query", CASES)
def test_every_holdout_row_has_finite_positive_prediction(result, data_dir, query):
    count_sql = f"SELECT count(*) FROM yellow_trips WHERE {PICKUP} >= '{CUTOFF}' AND {CASES[query]}"
    predicted = result.columns[-1].to_numpy()
    assert [(len(predicted),)] == fetch_sql_rows(count_sql, data_dir)
    assert (np.isfinite(predicted) & (predicted > 0)).all()


@pytest.mark.parametrize(("kind", "share"), [(DurationModel, 0.65), (FareModel, 0.25)])
def test_model_mae_is_well_below_median_baseline(store, sample, kind, share):
    model = kind(store)
    actual, predicted = np.array(
        [row[-2:] for row in model.backtest(sample, CUTOFF).collect()]
    ).T
    train_df = (
        sample.where(model.usable())
        .where(f"{PICKUP} < '{CUTOFF}'")
        .select(model.observed())
    )
    errors = [
        np.abs(actual - estimate).mean()
        for estimate in (predicted, np.median(train_df.collect()))
    ]
    assert errors[0] <= share * errors[1]
    assert store.evaluation.read().first()[1:] == pytest.approx(errors, rel=0.01)


def test_cancellation_model_meets_auc_and_calibration_thresholds(
    spark, store, large_dir
):
    predictions = (
        CancellationModel(store)
        .backtest(read_trips(spark, large_dir), CUTOFF)
        .toPandas()
    )
    num_positives = predictions.cancelled.sum()
    num_negatives = (~predictions.cancelled).sum()
    auc = (
        predictions.risk.rank()[predictions.cancelled].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert num_positives >= 200, "too few cancellations to tell a fault from chance"
    assert auc >= 0.68
    assert predictions.risk.mean() == pytest.approx(
        predictions.cancelled.mean(), rel=0.3
    )
    assert store.evaluation.read().first().area_under_roc == pytest.approx(
        auc, abs=0.001
    )


@pytest.mark.parametrize("kind", [DurationModel, FareModel, CancellationModel])
def test_stored_model_has_no_holdout_or_target_leakage(spark, store, awkward_dir, kind):
    trips = read_trips(spark, awkward_dir)
    feature_columns = [
        PICKUP,
        "vendorid",
        "pulocationid",
        "dolocationid",
        "ratecodeid",
        "trip_distance",
    ]

    def reload_and_predict():
        reloaded_model = kind(ModelStore(spark, store.path))
        return [
            row.expected
            for row in reloaded_model.predict(trips.select(feature_columns)).collect()
        ]

    kind(store).backtest(trips, CUTOFF)
    backtest_predictions = reload_and_predict()
    kind(store).train(trips.where(f"{PICKUP} < '{CUTOFF}'"))
    assert reload_and_predict() == pytest.approx(backtest_predictions)


def test_forecast_outperforms_zone_mean_baseline(store, sample, sample_dir):
    start = queries.FORECAST_HISTORY_START_DATE
    cutoff = queries.FORECAST_START_DATE
    forecast = demand.forecast_week(sample, store, start, cutoff).toPandas()
    baseline_sql = f"""SELECT pulocationid, count(*) / {(cutoff - start).days * 24} FROM yellow_trips
        WHERE pulocationid IS NOT NULL AND {PICKUP} >= '{start}' AND {PICKUP} < '{cutoff}'
        GROUP BY 1"""
    zone_means = dict(fetch_sql_rows(baseline_sql, sample_dir))
    actual = forecast.actual_trips
    hours_per_zone = forecast.groupby("pulocationid").hour_start.nunique()
    assert hours_per_zone.to_dict() == dict.fromkeys(zone_means, 168)
    poisson_deviances = [
        2
        * (actual * np.log(actual.clip(lower=1) / estimate) - actual + estimate).mean()
        for estimate in (
            forecast.predicted_trips,
            forecast.pulocationid.map(zone_means),
        )
    ]
    assert poisson_deviances[0] <= 0.97 * poisson_deviances[1]
    assert store.evaluation.read().first()[1:] == pytest.approx(poisson_deviances)


def test_forecast_learns_weekly_peak_from_training_period_only(spark, store):
    peak = datetime(2024, 3, 10, 2)
    history = [trip(peak - timedelta(weeks=weeks)) for weeks in range(1, 9)] * 50
    out_of_period = [trip(peak + timedelta(minutes=59))] * 3 + [
        trip(datetime(2024, 3, 14))
    ]
    out_of_period += [
        trip(peak, pulocationid=2),
        trip(datetime(2023, 1, 1)),
        trip(None),
    ]
    start = date(2024, 1, 10)
    cutoff = date(2024, 3, 7)
    history_forecast, full_data_forecast = (
        collect_sorted_rows(
            demand.forecast_week(make_trips_df(spark, *trips), store, start, cutoff)
        )
        for trips in (history, history + out_of_period)
    )
    assert [row[3] for row in full_data_forecast] == pytest.approx(
        [row[3] for row in history_forecast]
    )
    expected_hours = [
        datetime(2024, 3, 7) + timedelta(hours=hours) for hours in range(168)
    ]
    assert [row[1] for row in full_data_forecast] == expected_hours
    assert [row[1:] for row in full_data_forecast if row[2]] == [
        (peak, 3, pytest.approx(50, rel=0.1))
    ]


def test_clusters_explain_most_variance_and_are_deterministic(store, sample):
    assignments = collect_sorted_rows(clusters.cluster_zones(sample, store))
    profiles = np.array(
        [row[2] for row in collect_sorted_rows(clusters.build_daily_profiles(sample))]
    )
    labels = np.array([row[2] for row in assignments])
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles - centroids[labels], axis=1)
    assert [row[3] for row in assignments] == pytest.approx(distances)
    assert np.allclose(
        [row[2] for row in collect_sorted_rows(store.parameters.read())], centroids
    )
    assert (distances**2).sum() <= 0.45 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    rerun_assignments = collect_sorted_rows(
        clusters.cluster_zones(sample.repartition(5), store)
    )
    assert [row[:3] for row in rerun_assignments] == [row[:3] for row in assignments]


@pytest.mark.parametrize("shapes", [0, 1, 3, 4])
def test_distinct_profiles_get_separate_clusters_up_to_k(spark, store, shapes):
    hours = [0] * 20 * bool(shapes) + list(range(shapes))
    trips = [
        trip(datetime(2024, 1, 1, hour), pulocationid=zone)
        for zone, hour in enumerate(hours)
    ]
    low_volume_zone_trips = [trip(pulocationid=99)] * 29
    assignments = clusters.cluster_zones(
        make_trips_df(spark, *trips * 30, *low_volume_zone_trips), store
    )
    assert set(collect_sorted_rows(assignments, "cluster_id", "distance")) == {
        (n, 0.0) for n in range(shapes)
    }


def test_detects_multivariate_anomalies_with_individually_normal_values(spark, store):
    rng = random.Random(0)

    def make_noisy_trip(miles, fare=1.0, pace=1.0, ratecodeid=1, vendorid=1):
        fare *= 4 * miles * rng.lognormvariate(0, 0.05) if ratecodeid == 1 else 64
        seconds = pace * 240 * miles * rng.lognormvariate(0, 0.1)
        columns = {
            "trip_distance": miles,
            "ratecodeid": ratecodeid,
            "vendorid": vendorid,
        }
        return trip(seconds=seconds, fare_amount=fare, **columns)

    trips = [
        make_noisy_trip(rng.uniform(1, 20), ratecodeid=rng.choice([1, 1, 2]))
        for _ in range(2000)
    ]
    trips += [
        make_noisy_trip(5.0, fare=2, vendorid=2),
        make_noisy_trip(5.0, pace=3, vendorid=3),
    ]
    trips += [
        make_noisy_trip(5.0, fare=1e6, vendorid=4),
        make_noisy_trip(5.0, pace=0, vendorid=5),
    ]
    trips += [
        make_noisy_trip(20.0, vendorid=6) | {"trip_distance": 0.0},
        make_noisy_trip(5.0, fare=-1),
    ]
    trips += [
        make_noisy_trip(15.0, ratecodeid=5),
        make_noisy_trip(15.0, fare=1e3, ratecodeid=5, vendorid=7),
    ]
    anomalies.fit_anomaly_model(make_trips_df(spark, *trips), store)
    scored_df = anomalies.score_trips(make_trips_df(spark, *trips), store)
    assert scored_df.count() == len(trips)
    assert collect_sorted_rows(
        scored_df.where("anomalous IS NOT FALSE"), "vendorid", "odd_measure"
    ) == [
        (2, "fare_amount"),
        (3, "duration_seconds"),
        (4, "fare_amount"),
        (5, "duration_seconds"),
        (6, "trip_distance"),
        (7, "fare_amount"),
    ]


def test_every_trip_with_three_finite_measures_is_scored(spark, data_dir):
    rows = queries.trip_anomaly_scores(spark, data_dir).collect()
    assert len(rows) == read_trips(spark, data_dir).count()
    for row in rows:
        all_finite = np.isfinite(
            np.array([row[name] for name in anomalies.MEASURES], float)
        ).all()
        assert 0 <= row.score < np.inf if all_finite else row.score is None
