"""Tests that large exports limit scratch space usage and sort partition size."""

import csv

from landfall.analytics.cleaning import clean_with_defaults
from landfall.jobs.clean_export import clean_export, export_sorted
from landfall.sources.replay import replay_arrivals_csv
from tests.helpers import records


def total_file_bytes(folder, pattern: str) -> int:
    return sum(file.stat().st_size for file in folder.rglob(pattern))


def test_total_scratch_size_is_smaller_than_one_export(
    spark, sample_dir, scratch, tmp_path
):
    clean_export(replay_arrivals_csv(spark, sample_dir), f"{tmp_path}/out")
    assert (
        0
        < total_file_bytes(scratch, "part-*")
        < total_file_bytes(tmp_path / "out" / "cleaned", "part-*.csv")
    )


def test_sort_partition_count_scales_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("landfall.operators.groups.ROWS_PER_TASK", 50)
    totals = [n % 7 + 1 for n in range(200 * spark.sparkContext.defaultParallelism)]
    overrides = [
        {"total": str(total), "nacionalidad": "ab"[n % 2]}
        for n, total in enumerate(totals)
    ]
    export_sorted(clean_with_defaults(records(spark, overrides)), f"{tmp_path}/out")

    lines_per_file = [
        file.read_text().splitlines()[1:]
        for file in sorted(tmp_path.glob("out/part-*"))
    ]
    actual = [
        (int(row[0]), float(row[-1]))
        for lines in lines_per_file
        for row in csv.reader(lines)
    ]
    ranked = sorted(enumerate(totals, start=1), key=lambda record: -record[1])
    assert actual == [(row_id, 4 / total * 100) for row_id, total in ranked]
    assert max(map(len, lines_per_file)) < 100
