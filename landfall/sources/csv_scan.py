"""Lossless, splittable reader for all incoming CSV files.

Spark's built-in reader either reads each file in a single task or breaks multiline values, and one
unclosed quote can consume the rest of a file. This reader scans the files once, as text lines:

- A line that opens a quoted value is merged with the following lines through the closing quote, if
  the result is a correctly quoted record with as many fields as the header.
- Any other correctly quoted line is a record. Missing fields are null and extra fields are ignored.
- The remaining lines are quarantined unchanged. Only headers and empty lines are in neither output.

The results do not depend on file size or split boundaries.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions import csv_fields
from landfall.functions.text import as_column
from landfall.operators.projection import with_columns_no_pushdown
from landfall.workspace import COMPACT_PARQUET_OPTIONS, materialize

# If a quote is not closed within this many lines, its opening line is quarantined as malformed.
MAX_RECORD_LINES = 10_000

_MAX_LAYOUTS = 1_000

# Store the leading fields in separate columns for better compression and column pruning.
# Any remaining fields are stored in a single array column.
_FIELD_COLUMNS = [f"field_{index}" for index in range(12)]


@dataclass(frozen=True)
class CsvScan:
    """The result of scanning a set of CSV files.

    `records` has each record's `file_id` (the path), header `names`, raw `fields` and `place`, a
    global line number ordered by file name and position in the file. The leading fields are also
    exposed as separate columns, which `column` reads.
    `set_aside` has the `file_id`, `line_no` and `line_text` of lines quarantined for invalid quoting.
    `headers` has the `file_id` and `names` of each file, and `layouts` lists the distinct headers.
    In `records` and `headers`, `header_place` also identifies the file and is cheaper to group by.
    """

    records: DataFrame
    set_aside: DataFrame
    headers: DataFrame
    layouts: list[list[str]]

    def column(self, *aliases: str) -> Column:
        """Return the leftmost column matching any alias as a string, or null if empty or absent."""
        default_index, *other_indices = [
            next((i for i, name in enumerate(layout) if name in aliases), -1)
            for layout in self.layouts
        ]
        field = _field_at(default_index)
        for layout, index in zip(self.layouts[1:], other_indices):
            if index != default_index:
                field = F.when(
                    F.col("names") == F.lit(layout), _field_at(index)
                ).otherwise(field)
        return csv_fields.field_value(field)

    def typed(self) -> DataFrame:
        """Infer the schema and cast each column to the narrowest type that fits its values."""
        names = list(dict.fromkeys(name for layout in self.layouts for name in layout))
        df = self.records.select(*[self.column(name).alias(name) for name in names])
        df = with_columns_no_pushdown(df, {name: as_column(name) for name in names})
        type_masks = df.agg(
            *[F.bit_or(csv_fields.value_kind(name)) for name in names]
        ).first()
        dtypes = map(csv_fields.common_type, type_masks)
        return df.select(
            *[as_column(name).try_cast(dtype) for name, dtype in zip(names, dtypes)]
        )


def scan_csv(
    spark: SparkSession, path: str, max_record_lines: int = MAX_RECORD_LINES
) -> CsvScan:
    """Scan the UTF-8 CSV files at `path`. Each file needs a header, but the headers may differ."""
    lines = materialize(_parse_lines(spark, path), COMPACT_PARQUET_OPTIONS)
    splits = materialize(_describe_splits(lines))
    headers = splits.filter(F.col("split") == 0).dropna(subset="header_place")
    layouts = [
        row.names for row in headers.select("names").distinct().take(_MAX_LAYOUTS + 1)
    ]
    if not layouts:
        raise ValueError(f"no CSV file with a header at {path}")
    if None in layouts:
        malformed_file = headers.filter(F.col("names").isNull()).first().file_id
        raise ValueError(f"{malformed_file} has a badly quoted header")
    if len(layouts) > _MAX_LAYOUTS:
        raise ValueError(
            f"{path} has over {_MAX_LAYOUTS} headers; are its files really headed?"
        )

    global_line_no = F.col("position") + F.col("shift")
    body = lines.join(splits, ["file_id", "split"]).withColumn("place", global_line_no)
    body = body.filter(F.col("place") > F.col("header_place"))
    body = body.join(
        materialize(_assemble_multiline_records(body, max_record_lines)),
        "place",
        "left",
    )
    is_single_line = F.col("first_place").isNull()
    multiline_fields = F.col("joined_fields")
    fields = (
        F.when(is_single_line, _stored_fields())
        .otherwise(multiline_fields)
        .alias("fields")
    )
    leading_fields = [
        F.when(is_single_line, F.col(name))
        .otherwise(F.get(multiline_fields, index))
        .alias(name)
        for index, name in enumerate(_FIELD_COLUMNS)
    ]
    is_record = (
        is_single_line & F.col("n_fields").isNotNull()
    ) | multiline_fields.isNotNull()
    line_no = (F.col("place") - F.col("lines_before")).alias("line_no")
    is_malformed = (
        is_single_line & F.col("n_fields").isNull() & ~F.col("line_text").isin("", "\r")
    )
    file_cols = ["file_id", "header_place", "names"]
    return CsvScan(
        records=body.filter(is_record).select(
            *file_cols, "place", fields, *leading_fields
        ),
        set_aside=body.filter(is_malformed).select("file_id", line_no, "line_text"),
        headers=headers.select(*file_cols),
        layouts=sorted(layouts),
    )


def _parse_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse lines into fields, keeping `line_text` for those that may not be complete records."""
    line = F.col("value")
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        (~line.isin("", "\r")).alias("is_filled"),
        line,
        # Inside a conditional or generator, Spark would re-evaluate the common subexpressions.
        csv_fields.split_fields(csv_fields.without_carriage_return(line)).alias(
            "fields"
        ),
    )
    lines = with_columns_no_pushdown(
        lines, {"fields": F.when(F.col("is_filled"), F.col("fields"))}
    )
    is_ambiguous = F.col("fields").isNull() | csv_fields.continues_quoted_value(line)
    n_fields = F.array_size("fields")
    width = len(_FIELD_COLUMNS)
    output_cols = {
        "line_text": F.when(is_ambiguous, line),
        "n_fields": n_fields,
        **{name: F.get("fields", index) for index, name in enumerate(_FIELD_COLUMNS)},
        "further_fields": F.when(
            n_fields > width, F.slice("fields", width + 1, n_fields - width)
        ),
    }
    return lines.withColumns(output_cols).drop("value", "fields")


def _stored_fields() -> Column:
    """Rebuild a line's field array from `_parse_lines` output; null if the line didn't parse."""
    fields = F.concat(F.array(*_FIELD_COLUMNS), F.coalesce("further_fields", F.array()))
    return F.slice(fields, 1, F.col("n_fields"))


def _field_at(index: int) -> Column:
    """Return the raw field at `index`, or null if the index is negative or out of range."""
    if index < 0:
        return F.lit(None).cast("string")
    if index < len(_FIELD_COLUMNS):
        return F.col(_FIELD_COLUMNS[index])
    return F.get("fields", index)


def _describe_splits(lines: DataFrame) -> DataFrame:
    """Return each input split's file header and its offset (`shift`) from `position` to `place`."""
    non_empty_position = F.when(F.col("is_filled"), F.col("position"))
    splits = materialize(
        lines.groupBy("file_id", "split").agg(
            F.count("*").alias("n_lines"),
            F.max("position").alias("last"),
            F.min(non_empty_position).alias("first_filled"),
        )
    )
    # Selecting these fields in the aggregation above would force a sort of all lines.
    first_lines = (
        lines.withColumnRenamed("position", "first_filled")
        .join(splits.select("first_filled"), "first_filled", "semi")
        .select("first_filled", _stored_fields().alias("first_fields"))
    )
    splits = splits.join(first_lines, "first_filled", "left")
    # These windows process one row per split, so their input is about the scan's task count.
    cumulative_lines = F.sum("n_lines").over(Window.orderBy("file_id", "split"))
    window = Window.partitionBy("file_id")
    first_line = F.col("first_filled") + F.col("shift")
    return splits.withColumn("shift", cumulative_lines - F.col("last")).select(
        "file_id",
        "split",
        "shift",
        F.min(F.col("shift") + F.col("last") - F.col("n_lines"))
        .over(window)
        .alias("lines_before"),
        F.min(first_line).over(window).alias("header_place"),
        csv_fields.header_names(
            F.min_by("first_fields", first_line).over(window)
        ).alias("names"),
    )


def _assemble_multiline_records(body: DataFrame, max_lines: int) -> DataFrame:
    """Tag each multiline record's lines with `first_place`, and its first with `joined_fields`."""
    ambiguous_lines = body.dropna(subset="line_text")
    start = F.col("first_place")
    end = F.col("last_place")
    spans = _find_quoted_spans(ambiguous_lines).filter(end - start < max_lines)
    span_lines = spans.withColumn("place", F.explode(F.sequence(start, end)))
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "line_text")))[
        "line_text"
    ]
    fields = csv_fields.split_fields(csv_fields.without_carriage_return("text"))
    return (
        ambiguous_lines.join(span_lines, "place")
        .groupBy(start, end, F.size("names").alias("width"))
        .agg(F.array_join(sorted_lines, "\n").alias("text"))
        .filter(F.array_size(fields) == F.col("width"))
        .withColumn("place", F.explode(F.sequence(start, end)))
        .select(
            "place",
            start,
            F.when(F.col("place") == start, fields).alias("joined_fields"),
        )
    )


def _find_quoted_spans(lines: DataFrame) -> DataFrame:
    """Pair each line with an unclosed quote with the next unbalanced line, if that can close it.

    Only lines with an odd number of quotes are shuffled, with two flags in place of their text.
    Consecutive lines that could either open or close a value alternate between the two.
    """
    unbalanced_lines = lines.filter(csv_fields.has_odd_quotes("line_text")).select(
        "file_id",
        "place",
        csv_fields.opens_quoted_value("line_text").alias("can_open"),
        csv_fields.continues_quoted_value("line_text").alias("can_close"),
    )
    window = Window.partitionBy("file_id").orderBy("place")
    row_number = F.col("number")
    can_open = F.col("can_open")
    can_close = F.col("can_close")
    run_start = F.max(
        F.when(~can_open, row_number + 1).when(~can_close, row_number).otherwise(1)
    )
    is_span_start = can_open & ((row_number - run_start.over(window)) % 2 == 0)
    span_end = F.when(
        is_span_start, F.lead(F.when(can_close, F.col("place"))).over(window)
    )
    return (
        unbalanced_lines.withColumn("number", F.count("*").over(window))
        .select(F.col("place").alias("first_place"), span_end.alias("last_place"))
        .dropna()
    )
