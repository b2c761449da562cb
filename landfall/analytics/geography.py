"""Geospatial analysis of visitor origins, based on each record's coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.analytics.cleaning import filter_usable_records, with_coordinates
from landfall.functions.coordinates import distance_km
from landfall.functions.numbers import floor_div
from landfall.operators.lookup import join_lookup
from landfall.operators.ranking import top_value_by_weight
from landfall.workspace import materialize


def get_geolocated_records(raw_df: DataFrame) -> DataFrame:
    """Return usable records that have a valid location, adding `latitud` and `longitud`."""
    records = with_coordinates(filter_usable_records(raw_df), on_map_only=True)
    return records.filter(F.col("latitud").isNotNull())


def impute_coordinates(raw_df: DataFrame) -> DataFrame:
    """Impute missing or invalid coordinates with the nationality's most frequent location.

    `origin` is `own` if the record already has a valid location, `filled` if it was imputed, and
    `none` if no location is available.
    """
    has_location = F.col("latitud").isNotNull()
    has_modal_location = F.col("usual").isNotNull()
    return _with_modal_location(raw_df).select(
        "row_id",
        F.coalesce("latitud", "usual.latitud").alias("latitud"),
        F.coalesce("longitud", "usual.longitud").alias("longitud"),
        F.when(has_location, "own")
        .when(has_modal_location, "filled")
        .otherwise("none")
        .alias("origin"),
    )


def find_coordinate_outliers(raw_df: DataFrame, max_km: float = 2000) -> DataFrame:
    """Return records located more than `max_km` from their nationality's most frequent location.

    These pass format validation but put visitors in the wrong region. `is_swapped` indicates
    whether swapping latitude and longitude would bring the point within `max_km`.
    """
    latitude = F.col("latitud")
    longitude = F.col("longitud")
    modal_location = F.col("usual.latitud"), F.col("usual.longitud")
    is_swapped = longitude.between(-90, 90) & (
        distance_km((longitude, latitude), modal_location) <= max_km
    )
    return (
        _with_modal_location(raw_df)
        .withColumn("distance_km", distance_km((latitude, longitude), modal_location))
        .filter(F.col("distance_km") > max_km)
        .withColumn("is_swapped", is_swapped)
        .drop("usual")
    )


def aggregate_by_grid_cell(raw_df: DataFrame, cell_degrees: int = 5) -> DataFrame:
    """Count records, visitors and distinct nationalities per cell, keyed by south-west corner."""
    cell_keys = {
        name: (floor_div(F.floor(axis), cell_degrees) * cell_degrees).cast("int")
        for name, axis in (("cell_lat", "latitud"), ("cell_lon", "longitud"))
    }
    return (
        get_geolocated_records(raw_df)
        .withColumns(cell_keys)
        .groupBy(*cell_keys)
        .agg(
            F.count("*").alias("n_records"),
            F.sum("total").alias("visitors"),
            F.count_distinct(F.nullif("nacionalidad", F.lit(""))).alias(
                "n_nationalities"
            ),
        )
    )


def _with_modal_location(raw_df: DataFrame) -> DataFrame:
    """Return each record's location, if valid, and its nationality's mode as `usual`, if any."""
    columns = ["row_id", "nacionalidad", "latitud", "longitud"]
    records = with_coordinates(raw_df, on_map_only=True).select(*columns)
    modal_locations = materialize(
        records.filter(F.col("latitud").isNotNull() & (F.col("nacionalidad") != ""))
        .groupBy("nacionalidad", "latitud", "longitud")
        .count()
        .groupBy("nacionalidad")
        .agg(
            top_value_by_weight(F.struct("latitud", "longitud"), "count").alias("usual")
        )
    )
    joined_df = join_lookup(
        records, modal_locations, ["nacionalidad"], spread_by="row_id"
    )
    return joined_df.select(*columns, "usual")
