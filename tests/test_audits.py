"""Test audits and sort order on small synthetic datasets with hand-computed expected results."""

from datetime import date

import pytest

from landfall.analytics import countries, exchange_rates, geography, quality, revisions
from landfall.plans import profiles, visitors
from landfall.sources.raw_tables import SCHEMAS
from tests.helpers import make_code_list, make_df, records, rows


@pytest.fixture(scope="module")
def resolved(spark):
    name_code_pairs = [
        ("Perú", "1"),
        ("PERU", "2"),
        ("Birú", "1"),
        ("Pery", ""),
        ("Ax", ""),
        ("Nadie", "9"),
    ]
    raw_df = records(
        spark,
        [{"nacionalidad": name, "codigo_iso": code} for name, code in name_code_pairs],
    )
    return countries.resolve_countries(raw_df, make_code_list(spark, ["Perú", "Ab"]))


def test_country_resolution_prefers_name_over_code_and_reports_match_quality(resolved):
    assert rows(
        resolved.select("nacionalidad", "country_name", "matched_by", "edit_share")
    ) == [
        ("Ax", "Ab", "near_name", 0.5),
        ("Birú", "Perú", "code", None),
        ("Nadie", None, "none", None),
        ("PERU", "Perú", "name", None),
        ("Pery", "Perú", "near_name", 0.25),
        ("Perú", "Perú", "name", None),
    ]


def test_visitors_with_low_confidence_matches_count_as_unresolved(resolved):
    totals = rows(countries.aggregate_visitors_by_country(resolved))
    assert totals == [("001", "Perú", 4, 4, 40, 30), (None, None, 2, 2, 20, 20)]


def test_country_rename_includes_supporting_record_counts(spark):
    year_name_pairs = [
        ("2015", "Zaire"),
        *[("2016", "ZAIRE")] * 2,
        ("2016", "Congo"),
        ("2018", "Congo"),
    ]
    raw_df = records(
        spark, [{"anio": year, "nacionalidad": name} for year, name in year_name_pairs]
    )
    assert rows(countries.detect_country_renames(raw_df)) == [
        ("604", "ZAIRE", 2016, "Congo", 2018, 2, 1)
    ]


def test_recovers_single_missing_count_from_other_counts(spark):
    missing_count_rows = [
        {"total": "n/d"},
        {"femenino": "", "indefinido": "1"},
        {"masculino": "", "total": "3"},
    ]
    raw_df = records(
        spark, [*missing_count_rows, {"femenino": "", "masculino": ""}, {}]
    )
    assert rows(quality.recover_counts(raw_df)) == [
        (1, "total", "n/d", 10),
        (2, "femenino", None, 3),
    ]


def test_detects_distant_and_swapped_coordinates(spark):
    coordinates = ["0,45", "0,45", "1,46", "45,0", "0,135"]
    raw_df = records(spark, [{"latitud_longitud": lat_lon} for lat_lon in coordinates])
    outliers_df = geography.find_coordinate_outliers(raw_df)
    sixth_circumference_km, quarter_circumference_km = (
        pytest.approx(40_030 / divisor, abs=5) for divisor in (6, 4)
    )
    expected = [(4, sixth_circumference_km, True), (5, quarter_circumference_km, False)]
    assert rows(outliers_df.select("row_id", "distance_km", "is_swapped")) == expected


def test_suspect_quotes_are_compared_to_monthly_median(spark):
    start_date = date(2020, 1, 1)
    end_date = date(2020, 1, 2)
    quotes = [
        (rate, start_date, end_date) for rate in (0.0, 400.0, 4000.0, 8000.0, 41_000.0)
    ]
    rates_df = make_df(
        spark, [*quotes, (3900.0, end_date, start_date)], SCHEMAS["rate_periods"]
    )
    assert rows(
        exchange_rates.find_suspect_quotes(rates_df).select(
            "valor", "usual_rate", "reason"
        )
    ) == [
        (0, 4000, "no_value"),
        (400, 4000, "too_low"),
        (3900, 4000, "bad_period"),
        (41_000, 4000, "too_high"),
    ]


def test_mistyped_year_does_not_mark_other_records_late(spark):
    raw_df = records(
        spark, [{"anio": "2090"}, *[{}] * 4, *[{"mes": "Febrero"}] * 10, {}]
    )
    assert rows(revisions.summarize_late_filings(raw_df)) == [
        (date(2020, 1, 1), 5, 50, 1, 10, 25),
        (date(2020, 2, 1), 10, 100, 0, 0, 0),
        (date(2090, 1, 1), 1, 10, 0, 0, 0),
    ]


def test_filing_delay_uses_earliest_valid_receipt_date(spark):
    february = date(2020, 2, 29)
    may = date(2020, 5, 1)
    sentinel_date = date(1970, 1, 1)
    receipts = [
        (1, february),
        (1, may),
        (2, sentinel_date),
        (2, may),
        (2, may),
        (3, sentinel_date),
        (9, may),
    ]
    raw_df = records(spark, [{"total": "30"}, {}, {}, {}])
    assert rows(
        revisions.compute_filing_delays(
            raw_df, make_df(spark, receipts, SCHEMAS["filing_receipts"])
        )
    ) == [
        (date(2020, 1, 1), 1, 1, 30, 75),
        (date(2020, 1, 1), 4, 1, 10, 100),
        (date(2020, 1, 1), None, 2, 20, None),
    ]


def test_records_sort_by_total_descending_with_nulls_last(spark, odd_dir):
    totals = [row.total for row in visitors.sort_descending(spark, odd_dir).collect()]
    assert totals == sorted(totals, key=lambda total: (total is None, -(total or 0)))
    assert totals[0] > 0 and totals[-1] is None


def test_years_sort_ascending_with_nulls_first(spark, odd_dir):
    null_year, *years = [
        row.anio for row in profiles.count_by_year(spark, odd_dir).collect()
    ]
    assert null_year is None and years == sorted(years) and len(years) > 5
