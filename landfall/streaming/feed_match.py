"""Match JSON messages against the delimited text feed.

A text message matches a JSON message if both have the same report key (month, nationality and
total) and were sent close together. A stream-stream join would produce every matching pair, which
is quadratic for a hot key, and would keep both topics in state. Instead, both topics are appended
to a table partitioned by send time and matches are counted with a running sum, so no pairs are
generated. Each batch reads only the affected partitions, recounts only its own report keys, and
writes only changed counts.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.numbers import floor_div
from landfall.operators.lookup import join_lookup
from landfall.operators.running import with_running_aggregates
from landfall.schema import MESSAGE_ID
from landfall.sources.messages import decode_delimited, decode_json
from landfall.sources.store import Store, Table
from landfall.streaming.runner import start_stream
from landfall.workspace import materialize

_REPORT_KEYS = ("mes", "nacionalidad", "total")
_HOUR_MICROS = 3600 * 10**6
_PERIOD_MICROS = 6 * _HOUR_MICROS

FEED_EVENTS = Table(
    "sightings",
    "is_json boolean, shard_id bigint, msg_offset bigint, mes string, nacionalidad string, "
    "total int, sent bigint",
    append=True,
    partition_by=f"(sent - pmod(sent, {_PERIOD_MICROS})) div {_PERIOD_MICROS}",
)

# A row is appended whenever a message gains a match, so its maximum count is the current one.
MATCH_COUNTS = Table(
    "twin_counts", "shard_id bigint, msg_offset bigint, n_twins bigint", append=True
)


def start_feed_match(
    json_messages: DataFrame,
    text_messages: DataFrame,
    store: Store,
    *,
    within: timedelta = timedelta(minutes=10),
    every: float | None = 60.0,
) -> StreamingQuery:
    """Count matches per JSON message. Redeliveries are deduplicated and late data is kept."""
    tolerance_micros = within // timedelta(microseconds=1)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = materialize(batch_df)
        # A new event affects counts within the tolerance, which depend on events twice as far away.
        counts = count_matches(
            new_events,
            tolerance_micros,
            earlier=_read_candidate_events(store, new_events, 2 * tolerance_micros),
        )
        store.commit({FEED_EVENTS: new_events, MATCH_COUNTS: counts}, batch_id)

    json_events = _to_feed_events(
        decode_json(json_messages, _REPORT_KEYS), is_json=True
    )
    text_events = _to_feed_events(
        decode_delimited(text_messages).dropna(subset=_REPORT_KEYS), is_json=False
    )
    return start_stream(
        json_events.unionByName(text_events), store, process_batch, every
    )


def read_match_counts(store: Store) -> DataFrame:
    """Return the current match count for every JSON message processed so far."""
    return (
        store.read(MATCH_COUNTS)
        .groupBy(*MESSAGE_ID)
        .agg(F.max("n_twins").alias("n_twins"))
    )


def count_matches(
    events: DataFrame, reach: int, earlier: DataFrame | None = None
) -> DataFrame:
    """For each JSON event, count text events with the same report key within `reach` microseconds.

    Events in `earlier` also count as matches, but are returned only if they gained a match.

    On each report key's timeline, a text message contributes +1 at the start of its match window
    and -1 just after the end. The running sum returns to 0 after every key, so all timelines can be
    concatenated and range-partitioned evenly, however many messages share a key or a timestamp.
    """

    def make_delta(delta: int, offset_micros: int) -> Column:
        return F.struct(
            F.lit(delta).alias("change"), (F.col("sent") + offset_micros).alias("at")
        )

    window_deltas = F.array(make_delta(1, -reach), make_delta(-1, reach + 1))
    deltas = F.when(F.col("is_json"), F.array(make_delta(0, 0))).otherwise(
        window_deltas
    )
    flagged = events.withColumn("is_new", F.lit(1))
    if earlier is not None:
        flagged = flagged.unionByName(earlier.withColumn("is_new", F.lit(0)))
    deduplicated = flagged.groupBy(*events.columns).agg(F.min("is_new").alias("is_new"))
    timeline = deduplicated.select(
        *_REPORT_KEYS, "is_json", "is_new", *MESSAGE_ID, F.inline(deltas)
    )
    # Sort by an integer hash first to make most comparisons cheap.
    sort_keys = [
        F.hash(*_REPORT_KEYS),
        *map(F.col, [*_REPORT_KEYS, "at", "is_json", *MESSAGE_ID]),
    ]
    sums = {"n_twins": F.col("change"), "n_gained": F.col("change") * F.col("is_new")}
    running_counts = with_running_aggregates(
        timeline, [], sort_keys, {name: (F.sum, sums[name]) for name in sums}
    )
    return running_counts.filter("is_json AND is_new + n_gained > 0").select(
        *MESSAGE_ID, "n_twins"
    )


def _to_feed_events(decoded: DataFrame, is_json: bool) -> DataFrame:
    sent_micros = F.unix_micros("sent_at").alias("sent")
    return decoded.select(
        F.lit(is_json).alias("is_json"), *MESSAGE_ID, *_REPORT_KEYS, sent_micros
    )


def _read_candidate_events(
    store: Store, new_events: DataFrame, margin_micros: int
) -> DataFrame:
    """Read stored events with a new event's report key, in hour buckets within `margin_micros`."""
    first_hour, last_hour = (
        floor_div(F.col("sent") + offset, _HOUR_MICROS)
        for offset in (-margin_micros, margin_micros)
    )
    hour = F.explode(F.sequence(first_hour, last_hour)).alias("hour")
    affected_keys = materialize(new_events.select(*_REPORT_KEYS, hour).distinct())
    partitions = FEED_EVENTS.partitions_of(
        affected_keys.withColumn("sent", F.col("hour") * _HOUR_MICROS)
    )
    stored_events = store.read(FEED_EVENTS, partitions).withColumn(
        "hour", floor_div("sent", _HOUR_MICROS)
    )
    candidates = join_lookup(
        stored_events,
        affected_keys,
        affected_keys.columns,
        spread_by="msg_offset",
        how="inner",
    )
    return candidates.drop("hour")
