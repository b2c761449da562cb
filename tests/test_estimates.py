"""Tests for named queries with approximate or non-unique results, checked against exact values."""

import json
import statistics
from bisect import bisect_left, bisect_right
import time
from collections import Counter, defaultdict
from datetime import date

import pytest

from landfall.analytics.distribution import stratified_sample
from landfall.analytics.revisions import summarize_late_filings
from landfall.plans import audits, conversions, profiles, streams
from landfall.schema import JSON_KEYS
from tests.helpers import records, rows, select


def assert_within_rank_error(
    value, sorted_values: list, quantile: float, tolerance: float
) -> None:
    """Assert that the value ranks within `tolerance * len(sorted_values) + 1` of the target rank."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    max_error = tolerance * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - max_error
        <= quantile * len(sorted_values)
        <= max_rank + max_error
    )


def test_summary_stats_are_exact_except_for_quartiles(spark, data_dir):
    summary = profiles.summary_stats(spark, data_dir).collect()
    assert [row.column_name for row in summary] == [
        "anio",
        "femenino",
        "masculino",
        "total",
    ]
    for name, n_values, *stats in summary:
        reference_rows = select(
            data_dir, f"SELECT {name} FROM complete_arrivals WHERE {name} IS NOT NULL"
        )
        values = [value for (value,) in reference_rows]
        assert n_values == len(values)
        if not values:
            assert set(stats) == {None}
            continue
        mean, stddev, min_value, *quartiles, max_value = stats
        assert (mean, stddev) == pytest.approx(
            (statistics.mean(values), statistics.stdev(values))
        )
        assert (min_value, max_value) == (values[0], values[-1])
        for value, quantile in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
            assert_within_rank_error(value, values, quantile, tolerance=0.001)


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    sql = """SELECT nacionalidad, list(total_n ORDER BY total_n) FROM typed_arrivals
        WHERE nacionalidad IS NOT NULL AND total_n >= 0 GROUP BY ALL"""
    estimates = rows(profiles.approx_total_quantiles(spark, data_dir))
    for actual, (name, totals) in zip(estimates, select(data_dir, sql), strict=True):
        assert (*actual[:2], actual[-1]) == (name, len(totals), totals[-1])
        for value, quantile in zip(actual[2:-1], (0.5, 0.9, 0.99), strict=True):
            assert_within_rank_error(value, totals, quantile, tolerance=0.002)


def test_approx_distinct_counts_are_within_three_percent(spark, data_dir):
    sql = """SELECT if(grouping(year_no) = 1, 'all', 'year'), year_no, count(*),
            count(DISTINCT (anio, mes, nacionalidad, codigo_iso, femenino, masculino, indefinido,
                total, latitud_longitud)), count(DISTINCT nacionalidad)
        FROM typed_arrivals GROUP BY ROLLUP (year_no)"""
    estimates = rows(profiles.approx_distinct_records(spark, data_dir))
    for actual, expected in zip(estimates, select(data_dir, sql), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.03)


def test_stratified_sample_draws_up_to_twenty_weighted_rows_per_nationality(
    spark, data_dir
):
    nationality_by_id = dict(
        select(data_dir, "SELECT row_id, nacionalidad FROM text_arrivals")
    )
    samples = defaultdict(list)
    for row in profiles.stratified_sample(spark, data_dir).collect():
        assert nationality_by_id[row.row_id] == row.nacionalidad
        samples[row.nacionalidad].append(row)
    for name, n_records in Counter(nationality_by_id.values()).items():
        size = min(n_records, 20)
        assert sorted(row.draw_no for row in samples[name]) == list(range(1, size + 1))
        assert len({row.row_id for row in samples[name]}) == size
        assert {row[-2:] for row in samples[name]} == {(n_records, n_records / size)}


def test_stratified_sample_depends_on_seed_but_not_row_order(spark):
    raw_df = records(spark, [{"nacionalidad": str(n // 10)} for n in range(2000)])
    sample = rows(stratified_sample(raw_df, size=5, seed=1))
    assert rows(stratified_sample(raw_df.repartition(7), size=5, seed=1)) == sample
    assert rows(stratified_sample(raw_df, size=5, seed=2)) != sample
    draws_per_position = Counter(row_id % 10 for _, _, row_id, *_ in sample)
    assert all(70 < draws_per_position[position] < 130 for position in range(10))


def test_late_filings_match_reference_using_exact_medians(spark, data_dir):
    sql = """SELECT month_start, count(*), sum(total_n)::BIGINT,
            count(*) FILTER (row_id > deadline), sum(if(row_id > deadline, total_n, 0))::BIGINT
        FROM typed_arrivals JOIN (
            SELECT month_start,
                min(quantile_disc(row_id, 0.5)) OVER (ORDER BY month_start
                    RANGE BETWEEN INTERVAL 1 MONTH FOLLOWING AND INTERVAL 1 MONTH FOLLOWING
                ) AS deadline
            FROM typed_arrivals WHERE month_start IS NOT NULL AND total_n >= 0 GROUP BY month_start
        ) USING (month_start) WHERE total_n >= 0 GROUP BY ALL"""
    result_df = audits.late_filings(spark, data_dir).drop("revision_pct")
    assert rows(result_df) == select(data_dir, sql)


def test_early_filing_does_not_mark_other_records_late(spark):
    filing_order = [
        "Febrero",
        "Enero",
        "Enero",
        "Febrero",
        "Febrero",
        "Enero",
        "Febrero",
    ]
    assert rows(
        summarize_late_filings(
            records(spark, [{"mes": month} for month in filing_order])
        )
    ) == [
        (date(2020, 1, 1), 3, 30, 1, 10, 50.0),
        (date(2020, 2, 1), 4, 40, 0, 0, 0.0),
    ]


def test_encoded_messages_decode_to_published_records(spark, data_dir):
    decoded = [
        json.loads(text) for (text,) in rows(conversions.json_encode(spark, data_dir))
    ]
    assert all(list(message) == list(JSON_KEYS.values()) for message in decoded)
    published = select(data_dir, "SELECT * FROM published_arrivals")
    assert Counter(tuple(message.values()) for message in decoded) == Counter(published)


def test_frequent_nationality_counts_are_within_error_bound(spark, data_dir):
    sql = "SELECT nacionalidad, count(*) FROM text_records WHERE nacionalidad > '' GROUP BY 1"
    exact_counts = Counter(dict(select(data_dir, sql)))
    actual = rows(streams.stream_frequent_nationalities(spark, data_dir))
    max_error = exact_counts.total() / 1000
    assert [row[0] for row in actual] == list(range(1, min(len(exact_counts), 20) + 1))
    for (_, name, count, n_total), (_, count_at_rank) in zip(
        actual, exact_counts.most_common()
    ):
        assert n_total == exact_counts.total()
        assert (
            abs(count - exact_counts[name]) <= max_error
            and abs(count - count_at_rank) <= max_error
        )


@pytest.mark.parametrize("data_dir", ["sample", "odd"], indirect=True)
def test_infers_exchange_rate_schema(spark, data_dir):
    assert rows(conversions.schema_report(spark, data_dir)) == [
        (1, "VALOR", "double", True),
        (2, "VIGENCIADESDE", "date", True),
        (3, "VIGENCIAHASTA", "date", True),
    ]
