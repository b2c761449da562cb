"""Maintain a table of monthly totals per nationality, partitioned and reloaded by year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.analytics.cleaning import aggregate_visitors
from landfall.functions.numbers import parse_int
from landfall.operators.projection import create_literal_df
from landfall.reporting import log
from landfall.sources.store import Store, Table
from landfall.workspace import cached

MONTHLY_TOTALS = Table(
    "monthly_totals",
    "anio int, month_no int, nacionalidad string, n_records bigint, visitors bigint, max_total int",
    partition_by="anio",
)
# Audit table with one row per load. `anio` is the reloaded year, or null for a full refresh.
LOADS = Table(
    "loads", "load_no bigint, anio int, n_used bigint, n_unusable bigint", append=True
)


def load_all(raw_df: DataFrame, store: Store) -> int:
    """Rebuild the whole table from raw records and return the number of unusable records."""
    return _load(raw_df, store, None)


def reload_year(raw_df: DataFrame, store: Store, year: int) -> int:
    """Overwrite only the given year's partition and return its number of unusable records.

    Records are assigned to a year by `anio`, regardless of when they were filed.
    """
    return _load(raw_df.filter(parse_int("anio") == year), store, year)


def _load(raw_df: DataFrame, store: Store, year: int | None) -> int:
    with cached(
        aggregate_visitors(raw_df, "anio", "month_no", "nacionalidad")
    ) as totals_df:
        n_used = totals_df.agg(F.sum("n_records")).first()[0] or 0
        n_unusable = raw_df.count() - n_used
        metadata = {"load_no": store.last_commit() + 1, "anio": year}
        audit_df = create_literal_df(
            store.spark, [metadata | {"n_used": n_used, "n_unusable": n_unusable}]
        )
        partitions = store.partitions(MONTHLY_TOTALS) if year is None else [year]
        store.commit(
            {MONTHLY_TOTALS: totals_df, LOADS: audit_df},
            clear={MONTHLY_TOTALS: partitions},
        )
    log.info("monthly totals: %d records used, %d unusable", n_used, n_unusable)
    return n_unusable
