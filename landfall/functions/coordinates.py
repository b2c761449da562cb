"""Parsing, validation and distances for coordinates published as `lat,lon` strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.numbers import DECIMAL_PATTERN, is_finite
from landfall.functions.text import as_column

_EARTH_RADIUS_KM = 6371
_PAIR_PATTERN = rf"\A\s*+{DECIMAL_PATTERN}\s*+,\s*+{DECIMAL_PATTERN}\s*+\z"


def parse_point(text: Column | str) -> Column:
    """Parse text into a `latitud`, `longitud` struct; null unless it is exactly two numbers."""
    text = as_column(text)
    point = F.struct(
        F.substring_index(text, ",", 1).try_cast("double").alias("latitud"),
        F.substring_index(text, ",", -1).try_cast("double").alias("longitud"),
    )
    return F.when(text.rlike(_PAIR_PATTERN), point)


def is_finite_point(point: Column) -> Column:
    """Check whether both coordinates are finite, without validating their range."""
    return is_finite(point["latitud"]) & is_finite(point["longitud"])


def is_valid_location(point: Column) -> Column:
    """Check whether a point is in range and is not `0,0`, the sentinel for an unknown location."""
    latitude = point["latitud"]
    longitude = point["longitud"]
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def distance_km(origin: Sequence[Column], destination: Sequence[Column]) -> Column:
    """Compute the great-circle distance between two (latitude, longitude) pairs in degrees."""
    lat_1, lon_1, lat_2, lon_2 = map(F.radians, [*origin, *destination])
    sin_half_dlat = F.sin((lat_2 - lat_1) / 2)
    sin_half_dlon = F.sin((lon_2 - lon_1) / 2)
    haversine = sin_half_dlat**2 + F.cos(lat_1) * F.cos(lat_2) * sin_half_dlon**2
    return (
        2 * _EARTH_RADIUS_KM * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    )
