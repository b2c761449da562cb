"""Tests for the physical plan properties that determine query cost at scale."""

import re

import pytest

from landfall.plans import audits, conversions, learning, profiles, visitors
from landfall.sources.messages import decode_json
from landfall.sources.raw_tables import load
from tests.helpers import physical_plan


@pytest.fixture
def plan(spark, sample_dir):
    return lambda query: physical_plan(query(spark, sample_dir))


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (conversions.json_encode, 0),
        (conversions.parse_delimited, 0),
        (audits.publish_rejects, 0),
        (audits.recover_counts, 0),
        (visitors.top_rows, 0),
        (visitors.top_nationalities, 1),
        (visitors.seasonal_profile, 1),
        (profiles.summary_stats, 1),
        (audits.compare_cleaning_recipes, 1),
        (audits.dedupe_arrivals, 1),
        (profiles.raw_text_profile, 2),
        (visitors.monthly_growth, 2),
        (learning.seasonal_adjustment, 2),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(
    plan, query, n_shuffles
):
    plan_text = plan(query)
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (1, n_shuffles)
    assert not re.search("Python|Arrow|Pandas", plan_text)


def test_top_nationalities_uses_column_pruning_filter_pushdown_and_partial_aggregation(
    plan,
):
    plan_text = plan(visitors.top_nationalities)
    assert (
        "ReadSchema: struct<nacionalidad:string,codigo_iso:string,total:string>"
        in plan_text
    )
    assert "PushedFilters: [IsNotNull(total), IsNotNull(codigo_iso)" in plan_text
    assert (
        plan_text.index("TakeOrderedAndProject")
        < plan_text.index("Exchange")
        < plan_text.index("partial_sum")
    )


def test_stratified_sample_applies_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* Partial", plan(profiles.stratified_sample))


def test_filters_on_decoded_fields_do_not_reparse_json(spark, sample_dir):
    decoded_df = decode_json(load(spark, sample_dir, "json_messages"))
    filtered_df = decoded_df.where("total > 0 AND nacionalidad <> ''")
    assert physical_plan(filtered_df).count("from_json") == physical_plan(
        decoded_df
    ).count("from_json")


@pytest.mark.parametrize(
    "query",
    [
        audits.match_unlisted_names,
        audits.resolve_nationalities,
        visitors.monthly_visitors_and_rate,
        visitors.nationality_correlations,
    ],
)
def test_matching_queries_avoid_cross_joins_and_python_udfs(plan, query):
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Arrow", plan(query))
