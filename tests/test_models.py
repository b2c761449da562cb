"""Model tests using NumPy references, held-out data and synthetic series with injected anomalies."""

from datetime import date

import numpy as np
import pytest

from landfall.models import anomalies, clusters, forecast, imputation
from landfall.plans import learning
from landfall.sources.raw_tables import load
from tests.helpers import make_code_list, make_monthly_overrides, records, rows, select

MONTHS = np.arange(120)


def make_seasonal_series(seed: int) -> np.ndarray:
    """Generate ten years of monthly visitor counts with trend, seasonality and 5% noise."""
    noise = np.random.default_rng(seed).normal(0, 0.05, len(MONTHS))
    return 5000 * np.exp(
        0.004 * MONTHS + 0.6 * np.sin(MONTHS * np.pi / 6 + seed) + noise
    )


def records_from_series(spark, series: dict[str, list]):
    overrides = [
        make_monthly_overrides(name, totals, first_year=2015)
        for name, totals in series.items()
    ]
    return records(spark, sum(overrides, []))


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - centroids, axis=2)


@pytest.mark.parametrize("data_dir", ["sample", "odd"], indirect=True)
def test_seasonal_clusters_match_reference_kmeans(spark, data_dir):
    month_exprs = ", ".join(
        f"sum(if(month_no = {n}, visitors, 0))::BIGINT" for n in range(1, 13)
    )
    sql = f"""SELECT nacionalidad, {month_exprs} FROM monthly_sums
        WHERE nacionalidad IN (SELECT nombre FROM country_codes) GROUP BY ALL"""
    monthly_sums = select(data_dir, sql)
    visitors = np.array([row[1:] for row in monthly_sums])
    profiles = visitors / visitors.sum(axis=1, keepdims=True)
    centroids = profiles[np.argsort(-visitors.sum(axis=1), kind="stable")[:5]]
    for _ in range(10):
        labels = distances(profiles, centroids).argmin(axis=1)
        for cluster_id in set(labels):
            centroids[cluster_id] = profiles[labels == cluster_id].mean(axis=0)
    assert rows(learning.seasonal_clusters(spark, data_dir)) == [
        (name, dists.argmin() + 1, pytest.approx(dists.min(), abs=1e-9))
        for (name, *_), dists in zip(monthly_sums, distances(profiles, centroids))
    ]


@pytest.mark.parametrize("data_dir", ["sample", "odd"], indirect=True)
def test_origin_clusters_have_converged(spark, data_dir):
    sql = """SELECT latitud, longitud, sum(total_n)::BIGINT FROM typed_arrivals
        WHERE on_map AND total_n > 0 GROUP BY ALL"""
    actual = rows(learning.origin_clusters(spark, data_dir))
    assert [row[:3] for row in actual] == select(data_dir, sql)

    assignments = np.array(actual)
    centroids = np.array(sorted({row[3:] for row in actual}))
    points = assignments[:, :2]
    weights = assignments[:, 2]
    labels = assignments[:, 3]
    assert list(centroids[:, 0]) == [1, 2, 3, 4, 5, 6]
    assert (distances(points, centroids[:, 1:]).argmin(axis=1) + 1 == labels).all()
    for cluster_id, *centroid in centroids:
        mean = np.average(points, axis=0, weights=weights * (labels == cluster_id))
        assert np.linalg.norm(mean - centroid) < 0.05


@pytest.mark.parametrize("n_places", [2, 9])
def test_points_in_one_grid_cell_populate_clusters_deterministically(spark, n_places):
    raw_df = records(spark, [{"latitud_longitud": f"1.{n},1"} for n in range(n_places)])
    actual = rows(clusters.cluster_origins(raw_df, k=3))
    assert {row[3] for row in actual} == set(range(1, min(n_places, 3) + 1))
    assert rows(clusters.cluster_origins(raw_df.repartition(5), k=3)) == actual


def test_forecast_beats_baseline_on_sample_data(spark, sample_dir):
    errors = forecast.compute_forecast_errors(
        learning.forecast_monthly_visitors(spark, sample_dir)
    ).first()
    assert errors.forecast_error < 0.8 * errors.baseline_error


@pytest.mark.parametrize("year", [2017, 2018, 2023])
def test_forecast_beats_baseline_in_backtests(spark, sample_dir, year):
    tables = [load(spark, sample_dir, name) for name in ("arrivals", "country_codes")]
    errors = forecast.compute_forecast_errors(
        forecast.forecast_year(*tables, year)
    ).first()
    assert errors.forecast_error < errors.baseline_error


def test_forecasts_twelve_months_for_every_country_with_history(spark, data_dir):
    sql = """SELECT nacionalidad, wanted::INT,
            sum(if(anio = 2024 AND month_no = wanted, visitors, 0))::BIGINT,
            sum(visitors) FILTER (anio < 2024)::BIGINT // (12 * max(n_years))
        FROM range(1, 13) months(wanted), (
            SELECT *, count(DISTINCT anio) FILTER (anio < 2024) OVER () AS n_years
            FROM monthly_sums WHERE nacionalidad IN (SELECT nombre FROM country_codes))
        GROUP BY nacionalidad, wanted HAVING min(anio) < 2024"""
    actual = rows(learning.forecast_monthly_visitors(spark, data_dir))
    assert [row[:-1] for row in actual] == select(data_dir, sql)
    assert all(0 <= row[-1] < np.inf for row in actual)


def test_forecast_ignores_past_collapse_and_target_year_data(spark):
    series = make_seasonal_series(1)
    series[84:92] *= 0.05
    raw_df = records_from_series(spark, {"seen": series, "unseen": series[:108]})
    forecasts = rows(
        forecast.forecast_year(raw_df, make_code_list(spark, ["seen", "unseen"]))
    )
    predicted = [row[-1] for row in forecasts]
    assert predicted[:12] == predicted[12:] == pytest.approx(series[108:], rel=0.2)


def test_imputed_female_counts_beat_baseline_on_sample_data(spark, sample_dir):
    errors = imputation.estimate_errors(
        learning.impute_female_counts(spark, sample_dir)
    ).first()
    assert errors.estimate_error < 0.6 * errors.baseline_error


def test_imputes_every_record_outside_training_set(spark, data_dir):
    sql = """SELECT row_id, if(known IS NULL, 'missing', 'test'), total_n, known
        FROM (SELECT *, if(femenino_n BETWEEN 0 AND total_n, femenino_n, NULL) AS known
            FROM typed_arrivals WHERE year_no BETWEEN 1900 AND 2100 AND total_n >= 0)
        WHERE known IS NULL OR year_no >= 2024"""
    actual = rows(learning.impute_female_counts(spark, data_dir))
    assert [row[:4] for row in actual] == select(data_dir, sql)
    assert all(0 <= estimate <= total for _, _, total, *_, estimate in actual)


def test_unseen_nationality_falls_back_to_country_code_share_then_global_share(spark):
    chile = {"nacionalidad": "Chile", "codigo_iso": "152", "femenino": "8"}
    unseen = {"nacionalidad": "Chlie", "femenino": None}
    overrides = [{}, chile] * 50 + [
        unseen | {"codigo_iso": code} for code in ("152", None)
    ]
    actual = rows(imputation.estimate_female_counts(records(spark, overrides)))
    assert [row[-2:] for row in actual] == [(6, pytest.approx(8, abs=0.1)), (6, 6)]


def test_detects_injected_anomalies_without_false_positives(spark):
    series = {name: make_seasonal_series(seed) for seed, name in enumerate("abcdefg")}
    series["a"][20] *= 3
    series["b"][90] *= 0.2
    series["c"][30:] *= 2.5
    series["d"][80:] *= 0.3
    for totals in series.values():
        totals[48:62] *= 0.1
    series["e"] = series["e"][:100]
    series["rare"] = [1000, None, None, 1] * 10

    events_df = anomalies.detect_monthly_anomalies(records_from_series(spark, series))
    country_specific_df = events_df.filter("not is_market_wide").select(
        "nacionalidad", "month_start", "kind", "ratio"
    )
    assert rows(country_specific_df) == [
        ("a", date(2016, 9, 1), "surge", pytest.approx(3, rel=0.2)),
        ("b", date(2022, 7, 1), "collapse", pytest.approx(0.2, rel=0.2)),
        ("c", date(2017, 7, 1), "shift_up", pytest.approx(2.5, rel=0.2)),
        ("d", date(2021, 9, 1), "shift_down", pytest.approx(0.3, rel=0.2)),
        ("e", date(2023, 5, 1), "shift_down", pytest.approx(0, abs=0.01)),
    ]
    market_wide_df = (
        events_df.filter("is_market_wide").groupBy("kind", "month_start").count()
    )
    assert rows(market_wide_df) == [
        ("collapse", date(2019 + n // 12, n % 12 + 1, 1), 7) for n in range(14)
    ]


def test_detects_anomaly_in_two_year_series(spark):
    series = {name: make_seasonal_series(44 * n) for n, name in enumerate("abcd")}
    series["d"][110] *= 4
    series["d"] = [*[None] * 96, *series["d"][96:]]
    events_df = anomalies.detect_monthly_anomalies(records_from_series(spark, series))
    assert rows(
        events_df.select("nacionalidad", "month_start", "kind", "n_months")
    ) == [
        ("d", date(2023, 1, 1), "shift_up", 24),
        ("d", date(2024, 3, 1), "surge", 24),
    ]


@pytest.mark.parametrize("data_dir", ["sample", "odd"], indirect=True)
def test_surges_are_above_expected_and_collapses_below(spark, data_dir):
    events = (
        learning.unusual_months(spark, data_dir)
        .filter("kind NOT LIKE 'shift%'")
        .collect()
    )
    assert events
    for event in events:
        assert (
            (event.kind == "surge")
            == (event.visitors > event.expected)
            == (event.ratio > 1)
        )


@pytest.mark.parametrize(
    "query",
    [learning.seasonal_clusters, learning.origin_clusters, learning.unusual_months],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
