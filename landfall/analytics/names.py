"""Match spelling variants and codes that refer to the same country.

Every function first aggregates records to distinct names or (name, code) pairs, so expensive string
operations run once per spelling rather than once per record.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.numbers import parse_count
from landfall.functions.text import name_key, padded_code
from landfall.operators.components import find_connected_components
from landfall.operators.edit_distance import join_by_edit_distance
from landfall.operators.lookup import join_lookup
from landfall.operators.ranking import top_value_by_weight
from landfall.workspace import materialize


def filter_official_names(totals: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Keep rows whose `nacionalidad` exactly matches an official name. Apply after aggregating."""
    official_names = country_codes.select(
        F.col("nombre").alias("nacionalidad")
    ).distinct()
    return totals.join(official_names, "nacionalidad")


def merge_spellings(raw_df: DataFrame) -> DataFrame:
    """Aggregate records and visitors by `name_key`, labelled with its most frequent spelling."""
    spellings = raw_df.groupBy("nacionalidad").agg(
        F.count("*").alias("n_records"), F.sum(parse_count("total")).alias("visitors")
    )
    merged_df = spellings.groupBy(name_key("nacionalidad").alias("name_key")).agg(
        top_value_by_weight("nacionalidad", "n_records").alias("display_name"),
        F.count("*").alias("n_spellings"),
        F.sum("n_records").alias("n_records"),
        F.sum("visitors").alias("visitors"),
    )
    # A filter on the key itself would be pushed down to the scan and normalise every record's name.
    return merged_df.filter(name_key("display_name") != "")


def find_code_conflicts(raw_df: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Return each code's most frequent name, official name and count of conflicting records.

    A record conflicts if its name doesn't match the official name for its code.
    """
    pairs = _count_name_code_pairs(
        raw_df.withColumn("codigo_iso", padded_code("codigo_iso"))
    )
    official_names = country_codes.select(
        "codigo_iso", F.col("nombre").alias("listed_name")
    )
    is_official = F.col("nacionalidad") == F.col("listed_name")
    return (
        join_lookup(pairs, official_names, ["codigo_iso"], spread_by="nacionalidad")
        .groupBy("codigo_iso")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.count("*").alias("n_names"),
            top_value_by_weight("nacionalidad", "n_records").alias("usual_name"),
            F.max("listed_name").alias("listed_name"),
            F.sum(F.when(is_official, 0).otherwise(F.col("n_records"))).alias(
                "n_conflicts"
            ),
        )
    )


def fuzzy_match_unlisted_names(
    raw_df: DataFrame, country_codes: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match each unlisted spelling to the closest official name within `max_edits`, if any.

    Matching ignores case and leading or trailing spaces. Ties go to the lowest code.
    """
    spellings = materialize(
        raw_df.filter(F.col("nacionalidad") != "")
        .groupBy("nacionalidad")
        .agg(F.count("*").alias("n_records"))
    )
    unlisted_names = spellings.join(
        country_codes, F.col("nacionalidad") == F.col("nombre"), "left_anti"
    )
    candidates = join_by_edit_distance(
        unlisted_names.withColumn("_spelling", F.lower(F.trim("nacionalidad"))),
        "_spelling",
        country_codes.select(
            "codigo_iso", "nombre", F.lower(F.trim("nombre")).alias("_official")
        ),
        "_official",
        max_edits,
    )
    match = F.struct("distance", "codigo_iso", "nombre").alias("match")
    return (
        candidates.select("nacionalidad", "n_records", match)
        .unionByName(unlisted_names, allowMissingColumns=True)
        .groupBy("nacionalidad", "n_records")
        .agg(F.min("match").alias("match"))
        .select(
            "nacionalidad",
            "n_records",
            "match.codigo_iso",
            "match.nombre",
            "match.distance",
        )
    )


def group_linked_names(raw_df: DataFrame) -> DataFrame:
    """Assign each name to a connected component of names linked by shared codes.

    Each group is labelled with its most frequent name. The graph's nodes are codes only: each name
    links its codes to the lowest of them, so a code shared by a million names produces at most a
    million edges rather than one per pair of names.
    """
    pairs = materialize(_count_name_code_pairs(raw_df))
    names = materialize(
        pairs.groupBy("nacionalidad").agg(
            F.min("codigo_iso").alias("node"), F.sum("n_records").alias("name_records")
        )
    )
    edges = join_lookup(pairs, names, ["nacionalidad"], spread_by="codigo_iso")
    components = find_connected_components(edges, "codigo_iso", "node")
    members = join_lookup(names, components, ["node"], spread_by="nacionalidad").select(
        F.coalesce("root", "node").alias("root"), "nacionalidad", "name_records"
    )
    groups = materialize(
        members.unionByName(components, allowMissingColumns=True)
        .groupBy("root")
        .agg(
            top_value_by_weight("nacionalidad", "name_records").alias("group_name"),
            F.count("nacionalidad").alias("n_names"),
            (F.count("node") + 1).alias("n_codes"),
            F.sum("name_records").alias("group_records"),
        )
    )
    return join_lookup(members, groups, ["root"], spread_by="nacionalidad").select(
        "nacionalidad", "group_name", "n_names", "n_codes", "group_records"
    )


def _count_name_code_pairs(raw_df: DataFrame) -> DataFrame:
    return (
        raw_df.filter((F.col("nacionalidad") != "") & (F.col("codigo_iso") != ""))
        .groupBy("nacionalidad", "codigo_iso")
        .agg(F.count("*").alias("n_records"))
    )
