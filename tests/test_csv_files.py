"""Tests for reading and writing CSV. The malformed files are synthetic."""

import csv
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from landfall.analytics.cleaning import empty_strings_to_null
from landfall.session import temporary_settings
from landfall.sources import csv_files
from landfall.sources.arrivals_csv import rename_to_published_headers, read_arrivals_csv
from landfall.sources.csv_scan import scan_csv
from landfall.streaming.landing_ingest import LOADED, start_landing_ingest
from tests.helpers import records, rows
from tests.odd_tables import BOM, HEADER, NAMES


@pytest.fixture
def small_splits(spark):
    """Lower the split size so that even a small file is read by multiple tasks."""
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        yield


def write(path: Path, *lines: str, ending: str = "\n") -> str:
    path.write_bytes("".join(line + ending for line in lines).encode())
    return str(path)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path, small_splits):
    names = [
        *NAMES,
        ",\n" * 600,
        *map("".join, product(["", *'a ,"\\\r\n\x00'], repeat=3)),
    ]
    original_df = records(
        spark, [{"nacionalidad": name, "latitud_longitud": name} for name in names]
    )
    csv_files.write_csv(
        rename_to_published_headers(original_df).coalesce(2), f"{tmp_path}/out"
    )
    result_df = read_arrivals_csv(spark, f"{tmp_path}/out").records
    assert rows(result_df) == rows(empty_strings_to_null(original_df))


def test_reads_directory_with_mixed_file_layouts(spark, tmp_path):
    write(tmp_path / "usual [1].csv", HEADER, '2020,Enero,Perú,604,1,2,0,3,"1,2"')
    accented_header = BOM + HEADER.replace("Codigo", "Código")
    write(
        tmp_path / "año 2021.csv",
        accented_header,
        "2021,Mayo,Chile,152,1,1,,2,",
        ending="\r\n",
    )
    partial_header = "Total,Radicado,Codigo_Iso,Nacionalidad,Mes,Año,Masculino,Femenino"
    write(tmp_path / "fewer.csv", partial_header, '9,x,410,"Co\nrea",Julio,2022,5,4')
    write(tmp_path / "header only.csv", HEADER)
    arrivals_df = read_arrivals_csv(spark, str(tmp_path)).records
    assert rows(arrivals_df.drop("row_id")) == [
        ("2020", "Enero", "Perú", "604", "1", "2", "0", "3", "1,2"),
        ("2021", "Mayo", "Chile", "152", "1", "1", None, "2", None),
        ("2022", "Julio", "Co\nrea", "410", "4", "5", None, "9", None),
    ]
    assert len({row[0] for row in rows(arrivals_df)}) == 3


def test_file_is_split_across_partitions(spark, tmp_path, small_splits):
    lines = [f"2020,Enero,Perú,604,1,2,0,{total}," for total in range(100)]
    arrivals_df = read_arrivals_csv(
        spark, write(tmp_path / "long.csv", HEADER, *lines)
    ).records
    actual = arrivals_df.select(
        "row_id", "total", F.spark_partition_id().alias("task")
    ).collect()
    assert [int(row.total) for row in sorted(actual)] == list(range(100))
    assert len({row.task for row in actual}) > 1


def test_reads_fully_quoted_crlf_file_across_splits(spark, tmp_path, small_splits):
    lines = [
        BOM + '"a","b"',
        *['"1","x"', '",","two\r\n\r\nlines"', "", '"a","b"'] * 50,
    ]
    result_df = scan_csv(
        spark, write(tmp_path / "all.csv", *lines, ending="\r\n")
    ).typed()
    assert rows(result_df) == sorted(
        [("1", "x"), (",", "two\r\n\r\nlines"), ("a", "b")] * 50
    )


def test_error_names_missing_required_column(spark, tmp_path):
    path = write(tmp_path / "wrong.csv", HEADER.replace("Total", "Suma"))
    with pytest.raises(ValueError, match="no 'Total' column"):
        read_arrivals_csv(spark, path)


@pytest.mark.parametrize("split_bytes", ["1500", "128m"])
def test_rejects_misquoted_lines_without_losing_valid_rows(
    spark, tmp_path, split_bytes
):
    malformed_lines = {
        3: '3,"open,x',
        400: '400,Cote d"Ivoire,x',
        700: '700,x,"open',
        900: '900,5",x',
    }
    lines = [malformed_lines.get(n, f"{n},plain,x") for n in range(2, 1000)]
    path = write(
        tmp_path / "open.csv", "a,b,c", *lines, '1000,"two', "1001,plain,x", 'lines",x'
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        scan = scan_csv(spark, path)
    valid_rows = [(n, "plain", "x") for n in range(2, 1000) if n not in malformed_lines]
    assert rows(scan.typed()) == [*valid_rows, (1000, "two\n1001,plain,x\nlines", "x")]
    assert rows(scan.set_aside.drop("file_id")) == list(malformed_lines.items())


def test_row_ids_follow_file_name_and_line_order_regardless_of_file_size(
    spark, tmp_path
):
    def make_line(total: int, name: str = "Perú") -> str:
        return f"2020,Enero,{name},604,1,2,0,{total},"

    write(
        tmp_path / "2019.csv",
        HEADER,
        make_line(0),
        make_line(1, '"Pe\nrú"'),
        make_line(2),
    )
    write(tmp_path / "2020.csv", "", HEADER, *map(make_line, range(3, 90)))
    arrivals_df = read_arrivals_csv(spark, str(tmp_path)).records
    assert [
        int(total) for _, total in rows(arrivals_df.select("row_id", "total"))
    ] == list(range(90))


def test_infers_narrowest_type_for_each_column(spark, tmp_path):
    lines = [
        "1,1,1,2020-01-01,2020-01-01,true,1,",
        "2,9999999999,NaN,,2020-01-01 10:00,FALSE,x,",
    ]
    df = scan_csv(
        spark, write(tmp_path / "types.csv", "a,b,c.d,e,f,g,h,i", *lines)
    ).typed()
    expected_types = "int bigint double date timestamp boolean string string".split()
    assert df.dtypes == list(zip("a b c.d e f g h i".split(), expected_types))


def test_write_csv_refuses_to_overwrite_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError, match="already exists"):
        csv_files.write_csv(spark.range(1), str(tmp_path))


def test_sorted_csv_keeps_global_order_and_splits_skewed_value_across_files(
    spark, tmp_path, many_partitions
):
    df = spark.range(400).select("id", F.greatest("id", F.lit(350)).alias("total"))
    output_dir = tmp_path / "sorted"
    csv_files.write_sorted_csv(df, [F.desc("total"), F.asc("id")], str(output_dir))

    lines_per_file = [
        file.read_text().splitlines()[1:] for file in sorted(output_dir.glob("part-*"))
    ]
    written_ids = [int(row[0]) for lines in lines_per_file for row in csv.reader(lines)]
    assert written_ids == [*range(399, 350, -1), *range(351)]
    assert max(map(len, lines_per_file)) < 200
    numbered_df = csv_files.read_csv_in_order(spark, str(output_dir), df.schema, ["id"])
    assert rows(numbered_df.select("place", "id")) == list(
        enumerate(written_ids, start=1)
    )
