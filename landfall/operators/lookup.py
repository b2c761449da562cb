"""Join records to a lookup table whose size isn't known in advance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from landfall.session import shuffle_partitions
from landfall.workspace import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 48


def join_lookup(
    records_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join `records_df` to `lookup_df`, using a broadcast or salted join to handle key skew.

    The lookup's size is measured first, so it should be materialized or cached. A small lookup is
    broadcast to avoid a shuffle. Otherwise a shuffle join is used, with hot keys salted by
    `spread_by`, a column that varies within a key. `how` is `left` or `inner`.
    """
    if _measure_size_bytes(lookup_df) <= max_broadcast_bytes:
        return records_df.join(F.broadcast(lookup_df), list(join_keys), how)
    return _salted_join(records_df, lookup_df, join_keys, spread_by, how)


def _measure_size_bytes(df: DataFrame) -> int:
    row_bytes = _value_bytes(F.struct("*"), df.schema) + _ROW_OVERHEAD_BYTES
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in a row: an eight-byte slot plus any variable-length content."""
    slot_bytes = F.lit(8).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            slot_bytes,
            lambda acc, item: acc + _value_bytes(item, data_type.elementType),
        )
        return F.coalesce(array_bytes, slot_bytes)
    if isinstance(data_type, MapType):
        key_bytes = _value_bytes(F.map_keys(value), ArrayType(data_type.keyType))
        return key_bytes + _value_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    if isinstance(data_type, StringType | BinaryType):
        return F.coalesce(slot_bytes + F.octet_length(value), slot_bytes)
    return slot_bytes


def _salted_join(
    records_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str,
) -> DataFrame:
    num_partitions = shuffle_partitions(records_df.sparkSession)
    rows_per_partition = max(records_df.count() / num_partitions, 1)
    key_hash = F.xxhash64(*join_keys)
    hot_keys_df = materialize(
        records_df.groupBy(key_hash.alias("_key"))
        .agg(F.ceil(F.count("*") / rows_per_partition).alias("_ways"))
        .filter(F.col("_ways") > 1)
    )
    num_salts = F.coalesce("_ways", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Safe to broadcast: fewer than `num_partitions` keys can exceed `rows_per_partition`.
        joined_df = df.withColumn("_key", key_hash).join(
            F.broadcast(hot_keys_df), "_key", "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_key", "_ways")

    salted_records_df = add_salt(records_df, F.pmod(F.xxhash64(spread_by), num_salts))
    replicated_lookup_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_records_df.join(
        replicated_lookup_df.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")
