"""Detect months that deviate from a nationality's seasonality and trend.

The model is additive in log monthly visitors: a trend, a month-of-year effect, a piecewise-constant
level, and a monthly market effect shared by all nationalities. Every component is estimated with a
median, so the anomalies being detected don't distort the baseline.

All series are scored by the same model. Short series rely on pooled estimates: the pooled
seasonality counts as one extra year of observations, and noise is shrunk towards the pooled noise.
Pooled estimates weight each series by its number of months with records.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from landfall.analytics.cleaning import aggregate_visitors
from landfall.functions.months import month_index_to_date, month_index
from landfall.functions.numbers import array_median
from landfall.workspace import materialize

# Number of zero-residual pseudo-series that shrink the market effect towards 0, so that an anomaly
# in a single series isn't attributed to the market.
STABLE_SERIES_COUNT = 2

# A level shift is measured over two windows of this length per side, or one at the series' ends.
SHIFT_WINDOW_MONTHS = 12

# The median absolute deviation (MAD) of a normal distribution, in standard deviations.
_MAD_PER_SIGMA = 0.6745
_MIN_NOISE = 0.02


def detect_monthly_anomalies(
    raw_df: DataFrame, min_score: float = 4.0, min_ratio: float = 1.5
) -> DataFrame:
    """Return one row per anomaly, with `kind` `surge`, `collapse`, `shift_up` or `shift_down`.

    `expected` is the visitor count of a normal month or, for a shift, the count at the previous
    level. `ratio` is the anomaly's size as a factor, and `score` its size in standard deviations of
    the nationality's noise. Both must reach their threshold, in either direction, and a surge always
    has more visitors than expected. `is_market_wide` flags an anomaly explained by the market
    effect, such as a border closure. `n_months` is the sample size: the nationality's number of
    months with records. A month without records inside a series counts as 0 visitors.
    """

    def is_significant(change: Column, noise: Column) -> Column:
        return F.abs(change) >= F.greatest(
            min_score * noise, F.lit(math.log(min_ratio))
        )

    step, step_noise, series_residual, noise = map(
        F.col, ("step", "step_noise", "own", "noise")
    )
    monthly_df = _remove_market_effect(
        _remove_seasonality(_with_detrended_deviations(_densify_series(raw_df)))
    )
    monthly_df = _with_segments(
        _with_level_shifts(monthly_df), is_large=is_significant(step, step_noise)
    )
    segment_window = Window.partitionBy("nacionalidad", "stretch", "is_padding")
    monthly_df = monthly_df.withColumn(
        "own", F.col("residual") - F.median("residual").over(segment_window)
    )
    monthly_df = monthly_df.withColumn(
        "normal", _expected_visitors(series_residual + F.col("market"))
    )
    # Counts have at least Poisson noise (their square root), which is relatively large when small.
    poisson_noise = 1 / F.sqrt(F.greatest("normal", "visitors") + 1)
    monthly_df = monthly_df.withColumn(
        "noise",
        F.greatest(_robust_stddev(series_residual, segment_window), poisson_noise),
    )

    expected = F.col("normal")
    pseudocount = F.col("cushion")
    visitors = F.col("visitors")
    log_deviation = F.log((visitors + pseudocount) / (expected + pseudocount))
    is_market_wide = ~is_significant(series_residual, noise) & (
        F.abs("market") > F.abs(series_residual)
    )
    ratio = (visitors + 1) / (expected + 1)
    outlier_event = _build_event(
        ("surge", "collapse"), expected, ratio, log_deviation / noise, is_market_wide
    )
    previous_level = _expected_visitors(log_deviation + step)
    step_score = step / step_noise
    shift_event = _build_event(
        ("shift_up", "shift_down"),
        previous_level,
        F.exp(step),
        step_score,
        F.lit(False),
    )
    is_outlier = is_significant(log_deviation, noise) & ~F.col("is_padding")
    events = F.array_compact(
        F.array(
            F.when(is_outlier, outlier_event), F.when(F.col("is_shift"), shift_event)
        )
    )
    month_start = month_index_to_date("month").alias("month_start")
    return monthly_df.select(
        "nacionalidad", month_start, "visitors", F.inline(events), "n_months"
    )


def _build_event(
    kinds: tuple[str, str],
    expected: Column,
    ratio: Column,
    score: Column,
    is_market_wide: Column,
) -> Column:
    return F.struct(
        F.when(score > 0, kinds[0]).otherwise(kinds[1]).alias("kind"),
        expected.alias("expected"),
        ratio.alias("ratio"),
        score.alias("score"),
        is_market_wide.alias("is_market_wide"),
    )


def _expected_visitors(log_deviation: Column) -> Column:
    """Return monthly visitors with `log_deviation` subtracted in log space, floored at 0."""
    pseudocount = F.col("cushion")
    return F.greatest(
        (F.col("visitors") + pseudocount) * F.exp(-log_deviation) - pseudocount,
        F.lit(0.0),
    )


def _densify_series(raw_df: DataFrame) -> DataFrame:
    """Return a row for every month from each nationality's first to its last.

    A series that starts much later or ends much earlier than most is padded with one window of
    empty months on that side, so that a new or discontinued market is detected as a level shift.
    Empty months are normal in a sparse series, so a pseudocount (`cushion`) that grows with its
    `gap_share` is added before the log transform.
    """
    first = F.col("first")
    last = F.col("last")
    month = month_index("anio", "month_no")
    gap_share = 1 - F.count("*") / (F.max(month) - F.min(month) + 1)
    series_df = materialize(
        aggregate_visitors(raw_df, "nacionalidad", "anio", "month_no")
        .groupBy("nacionalidad")
        .agg(
            F.min(month).alias("first"),
            F.max(month).alias("last"),
            F.count("*").alias("n_months"),
            F.avg("n_records").alias("records_a_month"),
            gap_share.alias("gap_share"),
            (1 + gap_share * F.avg("visitors")).alias("cushion"),
            F.map_from_entries(F.collect_list(F.struct(month, "visitors"))).alias(
                "visitors"
            ),
        )
    )
    median_first, median_last = series_df.agg(
        _pooled_median(first), _pooled_median(last)
    ).first()
    start = F.when(
        first - SHIFT_WINDOW_MONTHS >= median_first, first - SHIFT_WINDOW_MONTHS
    ).otherwise(first)
    end = F.when(
        last + SHIFT_WINDOW_MONTHS <= median_last, last + SHIFT_WINDOW_MONTHS
    ).otherwise(last)
    return (
        series_df.withColumn("month", F.explode(F.sequence(start, end)))
        .withColumn(
            "visitors", F.coalesce(F.try_element_at("visitors", "month"), F.lit(0))
        )
        .withColumn("is_padding", ~F.col("month").between(first, last))
        .withColumn("season", F.pmod("month", F.lit(12)))
        .drop("first", "last")
    )


def _with_detrended_deviations(monthly_df: DataFrame) -> DataFrame:
    """Add detrended log visitors and their deviation (`swing`) from a 12-month moving average.

    Measuring seasonality against the moving average keeps level shifts from distorting it. Near the
    ends of a series, the nearest complete window is used.
    """
    nationality_window = Window.partitionBy("nacionalidad")
    log_visitors = F.log(F.col("visitors") + F.col("cushion"))
    yearly_change = _mask_padding(log_visitors) - F.lag(
        _mask_padding(log_visitors), 12
    ).over(_series_window())
    n_changes = F.count("yearly_change").over(nationality_window)
    trend = (
        F.median("yearly_change").over(nationality_window) * n_changes / (n_changes + 1)
    )
    detrended = _mask_padding(F.col("detrended"))
    moving_window = _series_window().rowsBetween(-6, 5)
    moving_avg = F.when(
        F.count(detrended).over(moving_window) == 12,
        F.avg(detrended).over(moving_window),
    )
    unbounded_window = _series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    nearest_moving_avg = F.coalesce(
        F.last("year", ignorenulls=True).over(_series_window()),
        F.first("year", ignorenulls=True).over(unbounded_window),
    )
    return (
        monthly_df.withColumn("yearly_change", yearly_change)
        .withColumn(
            "detrended",
            log_visitors - F.coalesce(trend, F.lit(0)) * F.col("month") / 12,
        )
        .withColumn("year", moving_avg)
        .withColumn("swing", detrended - nearest_moving_avg)
        .drop("yearly_change", "year")
    )


def _remove_seasonality(monthly_df: DataFrame) -> DataFrame:
    """Add the `residual` net of level, trend and seasonality, and its scaled monthly change (`jitter`)."""
    monthly_df = materialize(monthly_df)
    pooled_df = monthly_df.groupBy("season").agg(
        F.ifnull(_pooled_median("swing"), F.lit(0.0)).alias("pooled")
    )
    seasonal_deviations = F.collect_list("swing").over(
        Window.partitionBy("nacionalidad", "season")
    )
    residual = F.col("residual")
    level = F.median(_mask_padding(residual)).over(Window.partitionBy("nacionalidad"))
    residual_diff = (
        _mask_padding(residual) - F.lag(_mask_padding(residual)).over(_series_window())
    ) / math.sqrt(2)
    return (
        monthly_df.join(F.broadcast(pooled_df), "season")
        .withColumn("swings", F.array_append(seasonal_deviations, F.col("pooled")))
        .withColumn("residual", F.col("detrended") - array_median("swings"))
        .withColumn("residual", residual - level)
        .withColumn("jitter", residual_diff)
        .drop("season", "detrended", "swing", "swings", "pooled")
    )


def _remove_market_effect(monthly_df: DataFrame) -> DataFrame:
    """Move the monthly component of `residual` shared by all nationalities into `market`.

    Otherwise a long market-wide collapse would be detected as two level shifts in every series.
    Also adds `usual_noise`, the pooled noise for a series with the same number of records per month.
    """
    monthly_df = materialize(monthly_df)
    residuals_df = monthly_df.filter(~F.col("is_padding")).select(
        "month", "residual", "n_months"
    )
    prior_df = residuals_df.groupBy("month").agg(
        F.lit(0.0), STABLE_SERIES_COUNT * F.max("n_months")
    )
    market_df = (
        residuals_df.union(prior_df)
        .groupBy("month")
        .agg(_pooled_median("residual").alias("market"))
    )
    precision = F.sqrt("records_a_month")
    record_noise = (
        monthly_df.agg(_pooled_median(F.abs("jitter") * precision)).first()[0] or 0
    )
    # Safe to broadcast: the range of plausible years limits this table to 2,412 rows.
    joined_df = monthly_df.join(F.broadcast(market_df), "month", "left").fillna(
        0, "market"
    )
    pooled_noise = F.greatest(
        record_noise / _MAD_PER_SIGMA / precision, F.lit(_MIN_NOISE)
    )
    # A sparse series' pseudocount damps the market effect along with the series' own variation.
    damped_market = F.col("market") * (1 - F.col("gap_share"))
    columns = {
        "market": damped_market,
        "residual": F.col("residual") - damped_market,
        "usual_noise": pooled_noise,
    }
    return joined_df.withColumns(columns)


def _with_level_shifts(monthly_df: DataFrame) -> DataFrame:
    """Add each month's sustained level shift (`step`), if any, and its standard error (`step_noise`).

    A shift is sustained if both following windows are above, or both below, both preceding windows.
    """
    residual = F.col("residual")
    window_residuals = F.collect_list(residual).over(
        _series_window().rowsBetween(0, SHIFT_WINDOW_MONTHS - 1)
    )
    levels = [
        F.lead("level", n * SHIFT_WINDOW_MONTHS).over(_series_window())
        for n in (-2, -1, 0, 1)
    ]
    before, after = levels[:2], levels[2:]
    step_up = F.least(*after) - F.greatest(*before)
    step_down = F.greatest(*after) - F.least(*before)
    has_both_sides = before[-1].isNotNull() & after[0].isNotNull()
    noise = _robust_stddev(F.col("jitter"), Window.partitionBy("nacionalidad"))
    return (
        monthly_df.withColumn("span", window_residuals)
        .withColumn(
            "level", F.when(F.size("span") == SHIFT_WINDOW_MONTHS, array_median("span"))
        )
        .withColumn(
            "step",
            F.when(
                has_both_sides,
                F.when(step_up > 0, step_up).when(step_down < 0, step_down),
            ),
        )
        .withColumn("step_noise", noise * math.sqrt(math.pi / SHIFT_WINDOW_MONTHS))
    )


def _with_segments(monthly_df: DataFrame, is_large: Column) -> DataFrame:
    """Flag the strongest of nearby large steps as `is_shift` and number the segments in `stretch`."""
    # The difference of means peaks exactly at a change point, while that of medians plateaus.
    mean_after = F.avg("residual").over(
        _series_window().rowsBetween(0, SHIFT_WINDOW_MONTHS - 1)
    )
    mean_before = F.avg("residual").over(
        _series_window().rowsBetween(-SHIFT_WINDOW_MONTHS, -1)
    )
    strength = F.when(
        is_large, F.struct(F.signum("step") * F.col("contrast"), -F.col("month"))
    )
    max_strength = F.max(strength).over(
        _series_window().rowsBetween(-SHIFT_WINDOW_MONTHS, SHIFT_WINDOW_MONTHS)
    )
    return (
        monthly_df.withColumn("contrast", mean_after - mean_before)
        .withColumn("is_shift", F.coalesce(strength == max_strength, F.lit(False)))
        .withColumn("stretch", F.count_if("is_shift").over(_series_window()))
    )


def _series_window() -> WindowSpec:
    return Window.partitionBy("nacionalidad").orderBy("month")


def _mask_padding(value: Column) -> Column:
    return F.when(~F.col("is_padding"), value)


def _pooled_median(value: Column | str) -> Column:
    """Return the median across series, weighted by `n_months`. Rounding bounds the memory used."""
    return F.percentile(F.round(value, 3), 0.5, F.col("n_months"))


def _robust_stddev(deviation: Column, window: WindowSpec) -> Column:
    """Return a MAD-based standard deviation, adjusted so short or sparse series don't understate it."""
    series_stddev = F.greatest(
        F.median(F.abs(deviation)).over(window) / _MAD_PER_SIGMA, F.lit(_MIN_NOISE)
    )
    # Fitting seasonality uses up a series' first year, which leaves no information about noise.
    weight = F.greatest(1 - 12 / F.col("n_months"), F.lit(0.0))
    shrunk_stddev = F.pow(series_stddev, weight) * F.pow("usual_noise", 1 - weight)
    return F.greatest(shrunk_stddev, F.sqrt("gap_share"))
