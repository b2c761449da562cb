"""Resolve inconsistent nationality names and codes to official countries.

Matching runs on distinct (name, code) pairs rather than on individual records.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.analytics.cleaning import aggregate_visitors
from landfall.functions.text import empty_to_null, name_key, padded_code
from landfall.operators.edit_distance import join_by_edit_distance
from landfall.operators.lookup import join_lookup
from landfall.operators.ranking import top_value_by_weight
from landfall.workspace import materialize

# Country match methods, from highest to lowest priority.
MATCH_METHODS = ("name", "code", "near_name", "none")


def resolve_countries(
    raw_df: DataFrame, country_codes: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Resolve each distinct (name, code) pair in the usable records to an official country.

    `matched_by` is the first method that applies: `name` (an official name, ignoring case, accents
    and spacing), `code` (a listed code, which also catches former names), `near_name` (within
    `max_edits` of an official name) or `none`. Ties go to the country matching the record's code,
    then to the lowest code. For a fuzzy match, `edit_share` is the edit distance divided by the
    official name's length. Short names match almost anything, so a high share means low confidence.
    """
    keys = {"name": empty_to_null("nacionalidad"), "code": padded_code("codigo_iso")}
    source_pairs = materialize(
        aggregate_visitors(raw_df.withColumns(keys), *keys).drop("max_total")
    )
    official_names = country_codes.select(
        "codigo_iso", "nombre", name_key("nombre").alias("_official")
    )

    def build_candidates(
        pairs: DataFrame, method: Column, distance: Column
    ) -> DataFrame:
        priority = F.array_position(F.lit(list(MATCH_METHODS)), method).alias(
            "strength"
        )
        code_mismatch = (~F.col("code").eqNullSafe(F.col("codigo_iso"))).alias(
            "other_code"
        )
        match = F.struct(
            priority, distance.alias("distance"), code_mismatch, "codigo_iso", "nombre"
        )
        return pairs.select(*source_pairs.columns, match.alias("match"))

    distance = F.col("distance")
    spellings = source_pairs.withColumn("_spelling", name_key("name"))
    name_matches = join_by_edit_distance(
        spellings, "_spelling", official_names, "_official", max_edits
    )
    code_lookup = official_names.withColumn("code", F.col("codigo_iso"))
    code_matches = join_lookup(
        source_pairs, code_lookup, ["code"], spread_by="name", how="inner"
    )
    best_matches = (
        build_candidates(
            name_matches, F.when(distance == 0, "name").otherwise("near_name"), distance
        )
        .unionByName(build_candidates(code_matches, F.lit("code"), F.lit(0)))
        .unionByName(source_pairs, allowMissingColumns=True)
        .groupBy(*source_pairs.columns)
        .agg(F.min("match").alias("match"))
    )
    priority = F.coalesce(
        F.col("match.strength").cast("int"), F.lit(len(MATCH_METHODS))
    )
    edits = F.nullif(F.col("match.distance"), F.lit(0))
    edit_share = edits / F.greatest(F.length(name_key(F.col("match.nombre"))), F.lit(1))
    return best_matches.select(
        F.col("name").alias("nacionalidad"),
        F.col("code").alias("codigo_iso"),
        "n_records",
        "visitors",
        F.col("match.codigo_iso").alias("country_code"),
        F.col("match.nombre").alias("country_name"),
        F.element_at(F.lit(list(MATCH_METHODS)), priority).alias("matched_by"),
        edit_share.alias("edit_share"),
    )


def aggregate_visitors_by_country(
    resolved_df: DataFrame, max_edit_share: float = 0.25
) -> DataFrame:
    """Aggregate `resolve_countries` output by country, with one null row for unresolved records.

    `misfiled_visitors` counts visitors that an exact-name ranking wouldn't attribute to the
    country. Fuzzy matches above `max_edit_share` are treated as unresolved.
    """
    is_trusted = F.coalesce("edit_share", F.lit(0)) <= max_edit_share
    country_cols = {
        name: F.when(is_trusted, F.col(name))
        for name in ("country_code", "country_name")
    }
    is_official = F.col("nacionalidad") == F.col("country_name")
    by_country = resolved_df.withColumns(country_cols).groupBy(*country_cols)
    return by_country.agg(
        F.count_distinct("nacionalidad").alias("n_spellings"),
        F.sum("n_records").alias("n_records"),
        F.sum("visitors").alias("visitors"),
        F.sum(F.when(is_official, 0).otherwise(F.col("visitors"))).alias(
            "misfiled_visitors"
        ),
    )


def detect_country_renames(raw_df: DataFrame) -> DataFrame:
    """Find codes whose majority name changed, with the old name's last year and the new one's first.

    In a time series keyed by name, a rename looks like one market disappearing and another
    appearing. The majority name has more than half of a code's records in a year. `former_records`
    and `new_records` are each name's record count in those two years; a count of one or two may be
    a data entry error. Changes only in case, accents or spacing are ignored.
    """
    n_records = F.col("n_records")
    name = F.col("nacionalidad")
    coded_df = raw_df.withColumn("codigo_iso", padded_code("codigo_iso")).dropna(
        subset="codigo_iso"
    )
    majority_names = (
        aggregate_visitors(coded_df, "codigo_iso", "anio", "nacionalidad")
        .groupBy("codigo_iso", "anio")
        .agg(
            top_value_by_weight(name, n_records).alias("nacionalidad"),
            F.max(n_records).alias("n_usual"),
            F.sum(n_records).alias("n_records"),
        )
        .filter(F.col("n_usual") * 2 > n_records)
    )
    code_window = Window.partitionBy("codigo_iso").orderBy("anio")
    return majority_names.select(
        "codigo_iso",
        F.lag(name).over(code_window).alias("former_name"),
        F.lag("anio").over(code_window).alias("last_year"),
        name.alias("new_name"),
        F.col("anio").alias("first_year"),
        F.lag("n_usual").over(code_window).alias("former_records"),
        F.col("n_usual").alias("new_records"),
    ).filter(name_key("former_name") != name_key("new_name"))
