"""Tests for the efficiency and correctness of large backfills. All malformed input is synthetic."""

import re

import pytest

from landfall.analytics.cleaning import get_publishable_records, get_rejected_records
from landfall.jobs.publish import find_unpublished_records
from landfall.sources.csv_scan import scan_csv
from tests.helpers import make_message, messages, physical_plan, records, rows

REPORT = {"Año": 2020, "Mes": "Enero", "Femenino": 4, "Masculino": 6, "Total": 10}


def make_topic_messages(spark, nationalities: list):
    message_rows = [
        make_message(n, {**REPORT, "Nacionalidad": name})
        for n, name in enumerate(nationalities)
    ]
    return messages(spark, message_rows)


def test_records_with_few_duplicates_are_reconciled_in_one_shuffle(spark):
    raw_df = records(spark, [{"nacionalidad": name} for name in "abca"])
    unpublished_df = find_unpublished_records(
        raw_df, make_topic_messages(spark, ["a", "c", "c"])
    )
    assert physical_plan(unpublished_df).count("Exchange") == 1
    assert rows(unpublished_df.select("row_id")) == [(2,), (4,)]


def test_skewed_duplicates_are_matched_in_row_order(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr("landfall.operators.groups.ROWS_PER_TASK", 200)
    raw_df = records(
        spark, [{"nacionalidad": name} for name in [None] * 900 + ["a", "a", "b"]]
    )
    unpublished_df = find_unpublished_records(
        raw_df, make_topic_messages(spark, [None] * 500 + ["a"])
    )
    assert "_block" in physical_plan(unpublished_df)
    assert rows(unpublished_df.select("row_id")) == [
        (n,) for n in [*range(501, 901), 902, 903]
    ]


def test_only_json_strings_and_integers_match_string_columns(spark):
    values = ["true", "false", "1.5", "[]", "{}", "-7"]
    raw_df = records(spark, [{"nacionalidad": value} for value in values * 2])
    unpublished_df = find_unpublished_records(
        raw_df, make_topic_messages(spark, [*values, True, False, 1.5, [], {}, -7])
    )
    assert rows(unpublished_df.select("row_id")) == [(n,) for n in range(7, 12)]


def test_every_record_is_either_publishable_or_rejected(spark):
    valid_totals = [None, "", "999999999", "2147483647", "1,200", " -1"]
    invalid_totals = ["2147483648", "1;2", ";", ",", "1.0"]
    raw_df = records(
        spark,
        [{"femenino": None, "total": total} for total in valid_totals + invalid_totals],
    )
    assert get_publishable_records(raw_df).count() == len(valid_totals)
    assert [
        total
        for _, total in rows(get_rejected_records(raw_df).select("row_id", "total"))
    ] == invalid_totals


@pytest.mark.parametrize("width", [12, 15])
def test_wide_csv_scan_prunes_unused_columns(spark, tmp_path, width):
    names = [f"c{n}" for n in range(width)]
    lines = [names, names, names[:2], [*names, "surplus"], ['"two\nlines"', *names[1:]]]
    (tmp_path / "wide.csv").write_text("\n".join(map(",".join, lines)))
    scan = scan_csv(spark, f"{tmp_path}/wide.csv")
    assert [
        fields for _, fields in rows(scan.records.select("place", "fields"))
    ] == lines[1:]
    assert rows(scan.records.select(scan.column(names[-1]))) == [(names[-1],)] * 3 + [
        (None,)
    ]
    plan = physical_plan(scan.records.select(scan.column("c1")))
    assert set(re.findall(r"field_\d+", plan)) == {"field_1"}
