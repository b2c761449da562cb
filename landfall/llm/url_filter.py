"""Point-in-time matching of web captures against URL blocklists and allowlists.

Each list is a change log with the columns `list_name`, `pattern`, `action`, `effective_at` and,
optionally, `expires_at`. A pattern is a domain with an optional path, and also matches subdomains
and subpaths. Matching ignores the scheme, user info, port, query and fragment, and hosts are
case-insensitive. The action is `block`, `allow`, or `remove` to end an earlier entry.

Captures and list changes are unioned into one timeline per pattern instead of joined pairwise.
Timelines are range-partitioned, so neither a hot host nor a long history ends up in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.lookup import join_lookup
from landfall.operators.running import with_running_aggregates
from landfall.workspace import materialize, materialize_result

# In ascending precedence, to break ties between entries with the same list, pattern and timestamp.
ACTIONS = ["block", "allow", "remove"]

_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)(?::\d*)?(/[^?#]*)?"
)
_RULE_KEYS = ["pattern", "list_name"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build a half-open `[valid_from, valid_to)` interval for each `block` or `allow` entry.

    An entry is valid until it expires or is superseded by one for the same list and pattern;
    `valid_to` is null for open-ended intervals. Entries are deduplicated, keeping the latest expiry
    when nothing else differs. Entries without a host, a timestamp or a known action are ignored.
    """
    expiry = F.col("expires_at") if "expires_at" in entries.columns else F.lit(None)
    expiry = expiry.try_cast("timestamp")
    ranked_rule = F.struct(
        F.array_position(F.lit(ACTIONS), F.lower("action")).alias("precedence"),
        expiry.isNull().alias("lasts"),
        expiry.alias("expires_at"),
        F.lower("action").alias("action"),
    )
    labels = _host_labels(F.col("pattern"))
    segments = _path_segments(F.col("pattern"))
    changes = materialize(
        entries.select(
            _build_pattern(labels, segments).alias("pattern"),
            "list_name",
            F.size(labels).alias("n_labels"),
            F.size(segments).alias("n_segments"),
            F.col("effective_at").try_cast("timestamp").alias("valid_from"),
            ranked_rule.alias("ruling"),
        )
        .filter("n_labels > 0 AND valid_from IS NOT NULL AND ruling.precedence > 0")
        .groupBy(*_RULE_KEYS, "n_labels", "n_segments", "valid_from")
        .agg(F.max("ruling").alias("ruling"))
    )

    # In descending time order, each change opens its own interval, then closes the previous one.
    events = changes.withColumn("closes", F.explode(F.lit([False, True])))
    next_change = {"next_change": (F.min, F.when(F.col("closes"), F.col("valid_from")))}
    return (
        with_running_aggregates(
            events, _RULE_KEYS, [F.desc("valid_from"), F.asc("closes")], next_change
        )
        .filter(~F.col("closes") & (F.col("ruling.action") != "remove"))
        .select(
            *_RULE_KEYS,
            "n_labels",
            "n_segments",
            "ruling.action",
            "valid_from",
            F.least("next_change", "ruling.expires_at").alias("valid_to"),
        )
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a `blocked` flag and the matching rule for each capture's `url` as of `fetched_at`.

    Among the rules valid at that time, the most specific (most host labels and path segments) wins.
    Ties go to `allow`, then the latest rule, then the list name and pattern that sort last. If no
    rule matches, as with a null or hostless URL or a null timestamp, the capture is not blocked and
    `matched_list`, `matched_pattern` and `matched_since` are null. All rows and other columns are
    preserved, including duplicates and URLs of any length. Either input may be empty.
    """
    fetched_at = F.col("fetched_at").try_cast("timestamp").alias("fetched_at")
    rows = captures.select(
        F.struct("*").alias("row"), F.col("url").cast("string"), fetched_at
    )

    def match_rules() -> DataFrame:
        fetches = rows.select("url", "fetched_at").dropna().distinct()
        return _resolve_matching_rules(
            fetches, materialize(build_validity_intervals(entries))
        )

    matched_rules = materialize_result(captures.sparkSession, match_rules)
    flagged_row = (
        F.col("row")
        .withField("blocked", F.coalesce(~F.col("ruling.allows"), F.lit(False)))
        .withField("matched_list", F.col("ruling.list_name"))
        .withField("matched_pattern", F.col("ruling.pattern"))
        .withField("matched_since", F.col("ruling.valid_from"))
    )
    rows = rows.withColumn("spread", F.col("row").cast("string"))
    joined = join_lookup(rows, matched_rules, ["url", "fetched_at"], spread_by="spread")
    return joined.select(flagged_row.alias("row")).select("row.*")


def _resolve_matching_rules(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the highest-precedence rule, as `ruling`, for each matched `url` and `fetched_at`."""
    rules = materialize(intervals.select(*_RULE_KEYS).distinct())
    max_depths = intervals.agg(F.max("n_labels"), F.max("n_segments")).first()
    patterns = _generate_candidate_patterns(
        fetches, max_depths[0] or 1, max_depths[1] or 0
    )
    candidates = materialize(
        join_lookup(patterns, rules, ["pattern"], spread_by="fetch", how="inner")
    )

    interval = F.struct("valid_from", "valid_to", "action").alias("interval")
    timeline = intervals.select(
        *_RULE_KEYS, F.col("valid_from").alias("at"), interval
    ).unionByName(
        candidates.withColumn("at", F.col("fetch.fetched_at")), allowMissingColumns=True
    )
    sort_keys = [F.asc("at"), F.asc_nulls_first("fetch")]
    latest = with_running_aggregates(
        timeline, _RULE_KEYS, sort_keys, {"latest": (F.max, F.col("interval"))}
    )
    is_expired = F.coalesce(F.col("latest.valid_to") <= F.col("at"), F.lit(False))
    is_allowed = (F.col("latest.action") == "allow").alias("allows")
    ranked_rule = F.struct(
        "depth", is_allowed, "latest.valid_from", "list_name", "pattern"
    )
    return (
        latest.filter(
            F.col("fetch").isNotNull() & F.col("latest").isNotNull() & ~is_expired
        )
        .groupBy("fetch.url", "fetch.fetched_at")
        .agg(F.max(ranked_rule).alias("ruling"))
    )


def _generate_candidate_patterns(
    fetches: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each URL into its host-suffix and path-prefix patterns, up to the given depths."""
    parsed_urls = fetches.select(
        F.struct("url", "fetched_at").alias("fetch"),
        _host_labels(F.col("url")).alias("labels"),
        _path_segments(F.col("url")).alias("segments"),
    ).filter(F.size("labels") > 0)

    def explode_depths(column: str, min_depth: int, max_depth: int) -> Column:
        return F.explode(
            F.sequence(F.lit(min_depth), F.least(F.size(column), F.lit(max_depth)))
        )

    n_labels = F.col("n_labels")
    n_segments = F.col("n_segments")
    pattern = _build_pattern(
        F.slice("labels", -n_labels, n_labels), F.slice("segments", 1, n_segments)
    )
    return (
        parsed_urls.withColumn("n_labels", explode_depths("labels", 1, max_labels))
        .withColumn("n_segments", explode_depths("segments", 0, max_segments))
        .select(
            "fetch", pattern.alias("pattern"), (n_labels + n_segments).alias("depth")
        )
    )


def _host_labels(url: Column) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url: Column) -> Column:
    return F.array_remove(
        F.split(F.rtrim(F.regexp_extract(url, _URL_PATTERN, 2)), "/"), ""
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)
