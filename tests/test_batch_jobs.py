"""Tests for batch job outputs and reports, using ten records that can be verified by hand."""

import json
from datetime import date

import pytest

from landfall.jobs import merge_deliveries, monthly_totals
from landfall.jobs.clean_export import EXPORT_SCHEMA, clean_export
from landfall.jobs.first_look import profile_csv
from landfall.jobs.publish import backfill, publish
from landfall.jobs.validate import validate
from landfall.sources.arrivals_csv import read_arrivals_csv
from landfall.sources.csv_files import read_export
from landfall.sources.raw_tables import SCHEMAS
from landfall.sources.store import Store
from landfall.sources.topics import FolderTopic
from tests.helpers import make_df, messages, records, rows


@pytest.fixture
def delivery(spark, arrivals_csv):
    return read_arrivals_csv(spark, arrivals_csv)


def column(df, name: str) -> list:
    """Return a column's values, ordered by the DataFrame's first column."""
    return [row[df.columns.index(name)] for row in rows(df)]


def test_profile_csv_infers_schema_and_ranks_rows(spark, tmp_path):
    lines = [
        "VALOR,DESDE",
        "4999.99,2022-11-01",
        "5000,2022-11-02",
        "5000.5,",
        ",2022-11-05",
    ]
    (tmp_path / "rates.csv").write_text("\n".join(lines))
    report = profile_csv(spark, str(tmp_path), k=4)
    assert rows(report["schema"]) == [
        (1, "VALOR", "double", True),
        (2, "DESDE", "date", True),
    ]
    assert rows(report["above"]) == [(5000.5, None)]
    assert column(report["top"], "VALOR") == [5000.5, 5000, 4999.99, None]
    assert rows(report["preview"])[0] == (4999.99, date(2022, 11, 1))
    assert column(report["summary"], "p50") == [None, 5000]


def test_profile_csv_ranks_numerically_despite_non_numeric_values(spark, tmp_path):
    (tmp_path / "rates.csv").write_text("VALOR\n9\nn/d\n10\n")
    assert column(profile_csv(spark, str(tmp_path))["top"], "VALOR") == [10, 9, None]


def test_clean_export_fills_missing_values_and_writes_three_outputs(
    spark, delivery, tmp_path
):
    report = clean_export(delivery, f"{tmp_path}/out")
    cleaned_df, outliers_df, sorted_df = (
        read_export(spark, f"{tmp_path}/out/{name}", EXPORT_SCHEMA)
        for name in ("cleaned", "outliers", "sorted")
    )
    assert column(cleaned_df, "total") == [
        60000,
        50000,
        5000,
        5001,
        120,
        0,
        4,
        0,
        120,
        None,
    ]
    assert column(cleaned_df, "porcentaje_femenino") == [
        50,
        40,
        50,
        0,
        25,
        None,
        25,
        None,
        50,
        None,
    ]
    assert column(cleaned_df, "indefinido")[:2] == ["2", "Desconocido"]
    assert column(outliers_df, "total") == [60000]
    assert rows(sorted_df) == rows(cleaned_df)
    assert column(report["largest_records"], "total")[:3] == [60000, 50000, 5001]
    assert column(report["records_per_nationality"], "n_records") == [
        1,
        1,
        1,
        2,
        2,
        2,
        1,
    ]
    assert report["preview"].count() == 5


def test_clean_export_writes_nothing_if_any_output_exists(delivery, tmp_path):
    (tmp_path / "out" / "sorted").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        clean_export(delivery, f"{tmp_path}/out")
    assert [folder.name for folder in (tmp_path / "out").iterdir()] == ["sorted"]


def test_publish_sends_parseable_records_and_rejects_the_rest(
    spark, delivery, tmp_path
):
    topic = FolderTopic(f"{tmp_path}/topic")
    publish(delivery, topic, f"{tmp_path}/rejects")
    published = [
        json.loads(payload) for payload in column(topic.read(spark), "payload")
    ]
    assert [message["Total"] for message in published] == [
        60000,
        50000,
        5000,
        5001,
        120,
        0,
        4,
        0,
        120,
    ]
    assert [message["Latitud"] for message in published] == [
        6.42,
        6.42,
        *[None] * 5,
        40.46,
        0,
    ]
    assert published[8] == {
        "Año": "2020",
        "Mes": "Julio",
        "Nacionalidad": None,
        "Codigo Iso 3166": "999",
        "Femenino": 60,
        "Masculino": 60,
        "Total": 120,
        "Latitud": 0,
        "Longitud": 0,
    }
    rejected_df = read_arrivals_csv(spark, f"{tmp_path}/rejects/records").records
    assert column(rejected_df, "total") == ["n/d"]

    with pytest.raises(FileExistsError, match="already exists"):
        publish(delivery, topic, f"{tmp_path}/rejects")
    assert topic.read(spark).count() == len(published)


def test_backfill_publishes_missing_records_and_is_idempotent(
    spark, delivery, tmp_path
):
    complete_topic = FolderTopic(f"{tmp_path}/complete")
    partial_topic = FolderTopic(f"{tmp_path}/broken")
    publish(delivery, complete_topic, f"{tmp_path}/rejects")
    published = rows(complete_topic.read(spark))
    partial_topic.append(messages(spark, published[:4] * 2))
    backfill_counts = [
        backfill(delivery, partial_topic, f"{tmp_path}/rejects-{n}").count()
        for n in range(2)
    ]
    assert backfill_counts == [5, 0]
    payloads = column(partial_topic.read(spark).distinct(), "payload")
    assert sorted(payloads) == sorted(row[-1] for row in published)


def test_validate_routes_each_record_unchanged_to_valid_or_quarantine(spark, tmp_path):
    raw_df = records(spark, [{}, {"total": "11", "mes": ""}, {"codigo_iso": "4"}])
    codes_df = make_df(spark, [("604", "Perú", None)], SCHEMAS["country_codes"])
    tables = validate(raw_df, codes_df, f"{tmp_path}/out")
    valid_row, sum_mismatch_row, unlisted_code_row = rows(raw_df)
    assert rows(tables["valid"]) == [valid_row]
    assert rows(tables["quarantine"]) == [
        (*sum_mismatch_row, ["bad_month", "sum_mismatch"]),
        (*unlisted_code_row, ["unlisted_code"]),
    ]
    assert rows(tables["rules"]) == [
        ("bad_month", 1),
        ("sum_mismatch", 1),
        ("unlisted_code", 1),
    ]


def test_reload_year_overwrites_only_the_target_partition(spark, store):
    table = monthly_totals.MONTHLY_TOTALS
    initial_df = records(
        spark, [{"anio": "2019"}, {}, {"mes": "Mayo"}, {"anio": "2021"}, {"mes": "?"}]
    )
    assert monthly_totals.load_all(initial_df, store) == 1
    original_files = store.read(table, [2019]).inputFiles()

    corrected_df = records(spark, [{"anio": "2019", "total": "99"}, {"total": "7"}])
    monthly_totals.reload_year(corrected_df, store, 2020)
    monthly_totals.reload_year(corrected_df, store, 2021)
    assert rows(store.read(table)) == [
        (2019, 1, "Perú", 1, 10, 10),
        (2020, 1, "Perú", 1, 7, 7),
    ]
    assert store.read(table, [2019]).inputFiles() == original_files
    loads_df = store.read(monthly_totals.LOADS)
    assert rows(loads_df) == [(0, None, 4, 1), (1, 2020, 1, 0), (2, 2021, 0, 0)]


def test_delivery_is_merged_exactly_once_after_failed_commit(spark, store, monkeypatch):
    def fail_commit(*_):
        raise OSError("stopped before the commit")

    header = "Año,Nacionalidad,Total"
    data = [(1, 0, header), (1, 1, "2020,Perú,5"), (1, 2, "2020,Perú")]
    data += [(2, 0, header), (2, 1, "2021,Chile,3"), (2, 2, "2021,Chile,-3")]
    lines_df = make_df(spark, data, SCHEMAS["csv_lines"])
    merge_deliveries.initialize_totals(records(spark, [{}, {"anio": "2019"}]), store)
    assert merge_deliveries.merge_files(lines_df.filter("file_id = 1"), store) == 1
    monkeypatch.setattr(store, "_publish", fail_commit)
    with pytest.raises(OSError):
        merge_deliveries.merge_files(lines_df, store)

    store = Store(spark, store.path)
    assert [merge_deliveries.merge_files(lines_df, store) for _ in range(2)] == [1, 0]
    assert rows(merge_deliveries.read_current_totals(store)) == [
        (2019, "Perú", 1, 10, "unchanged"),
        (2020, "Perú", 2, 15, "updated"),
        (2021, "Chile", 1, 3, "inserted"),
    ]
    assert rows(store.read(merge_deliveries.REJECTED_LINES)) == [
        ("1", "short", "2020,Perú"),
        ("2", "unusable", "2021,Chile,-3"),
    ]
