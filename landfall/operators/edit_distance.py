"""Fuzzy join on edit distance, without a cross join.

If a string is split into `max_edits + 1` segments, at least one segment is unchanged by the edits
and stays near its original position. An equi-join on segments therefore finds every candidate pair.
The bounds on a segment's shift follow Li et al., "Pass-Join" (2011).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.numbers import floor_div
from landfall.operators.lookup import join_lookup


def join_by_edit_distance(
    probe_df: DataFrame,
    probe_col: str,
    target_df: DataFrame,
    target_col: str,
    max_edits: int,
) -> DataFrame:
    """Return row pairs whose strings are at most `max_edits` apart, with their Levenshtein `distance`.

    The two DataFrames must not share column names. A pair appears once per matching segment.
    """
    target = F.col(target_col)
    target_segments_df = target_df.withColumn(
        "_piece", F.explode(F.lit(list(range(max_edits + 1))))
    )
    target_segments_df = target_segments_df.select(
        *target_df.columns,
        _segment_join_key(target, F.length(target), F.lit(0), max_edits).alias(
            "_shared"
        ),
    )

    probe = F.col(probe_col)
    target_length = F.length(probe) - F.col("_growth")
    probe_segments_df = probe_df.select(
        "*", F.inline(_segment_alignments(max_edits))
    ).filter(target_length >= 0)
    probe_segments_df = probe_segments_df.select(
        *probe_df.columns,
        _segment_join_key(probe, target_length, F.col("_shift"), max_edits).alias(
            "_shared"
        ),
    )

    candidates_df = join_lookup(
        probe_segments_df,
        target_segments_df,
        ["_shared"],
        spread_by=probe_col,
        how="inner",
    )
    scored_df = candidates_df.withColumn(
        "distance", F.levenshtein(probe, target, max_edits)
    )
    return scored_df.filter(F.col("distance") >= 0).drop("_shared")


def _segment_alignments(max_edits: int) -> Column:
    """Return every valid alignment of a target segment in a probe `_growth` characters longer."""
    offsets = range(-max_edits, max_edits + 1)
    alignments = [
        F.struct(F.lit(length_diff), F.lit(segment_index), F.lit(shift))
        for length_diff in offsets
        for segment_index in range(max_edits + 1)
        for shift in offsets
        if abs(shift) <= segment_index
        and abs(length_diff - shift) <= max_edits - segment_index
    ]
    return F.array(*alignments).cast(
        "array<struct<_growth int, _piece int, _shift int>>"
    )


def _segment_join_key(
    text: Column, target_length: Column, shift: Column, max_edits: int
) -> Column:
    """Hash the target length, segment index (`_piece`) and that segment of `text`, offset by `shift`."""
    segment_index = F.col("_piece")
    start = floor_div(target_length * segment_index, max_edits + 1).cast("int")
    end = floor_div(target_length * (segment_index + 1), max_edits + 1).cast("int")
    return F.xxhash64(
        target_length, segment_index, text.substr(start + shift + 1, end - start)
    )
