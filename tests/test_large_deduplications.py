"""Tests that deduplication keeps the number of rows per task bounded as the input grows."""

from pyspark.sql import functions as F

from landfall.analytics.quality import deduplicate_records
from landfall.operators import groups
from tests.helpers import physical_plan, records, rows


def test_distinct_records_are_not_aggregated_before_shuffle(spark):
    plan = physical_plan(
        deduplicate_records(records(spark, [{"total": str(n)} for n in range(20)]))
    )
    assert plan.rindex("HashAggregate") < plan.index("Exchange")


def test_partition_size_is_bounded_with_skewed_duplicates(spark, monkeypatch):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 200)
    duplicate_pairs = [{"total": str(n)} for n in range(2000)] * 2
    raw_df = records(spark, duplicate_pairs + [{"mes": None}, {"mes": ""}] * 1000)
    expected = [*[(row_id, 2) for row_id in range(1, 2001)], (4001, 2000)]
    assert rows(deduplicate_records(raw_df).select("row_id", "n_copies")) == expected

    unskewed_df, skewed_df = groups.split_skewed_groups(raw_df, ["mes", "total"])
    assert skewed_df.count() == 2000
    assert (
        max(n for _, n in rows(unskewed_df.groupBy(F.spark_partition_id()).count()))
        <= 200
    )
