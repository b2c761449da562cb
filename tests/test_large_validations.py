"""Tests that validation writes records without sorting, regardless of the session config."""

from pyspark.sql import DataFrameWriter

from landfall.jobs.validate import validate
from landfall.session import temporary_settings
from tests.helpers import make_code_list, records, rows

MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def test_validate_uses_concurrent_writers_to_avoid_sort(spark, tmp_path, monkeypatch):
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def parquet_spy(writer, path):
        writer_limits.append(int(spark.conf.get(MAX_FILE_WRITERS_SETTING)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    raw_df = records(spark, [{"codigo_iso": code} for code in "1212"]).coalesce(1)
    with temporary_settings(spark, {MAX_FILE_WRITERS_SETTING: "0"}):
        tables = validate(raw_df, make_code_list(spark, ["Perú"]), f"{tmp_path}/out")
        assert spark.conf.get(MAX_FILE_WRITERS_SETTING) == "0"
    assert min(writer_limits) > 2
    assert rows(tables["valid"].select("row_id")) == [(1,), (3,)]
    assert rows(tables["quarantine"].select("row_id")) == [(2,), (4,)]
