"""Statistics per user: correlations, trend lines, histograms, box plots, periods, decomposition.

Correlations and least-squares fits use the ``regr_*`` aggregates, which skip
rows where either side is NULL and combine map-side.  Distribution statistics
that need a second pass (histogram bins, box-plot whiskers) first reduce the
values to (key, value, count) so a hot user contributes one row per distinct
value, then join to small per-key bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearspark.functions import day_name, guarded_corr, round_half_even, weekday

SLEEP_METRICS = [
    "steps", "very_active_minutes", "fairly_active_minutes", "lightly_active_minutes",
    "sedentary_minutes", "calories",
]
SLEEP_MEASURES = ["total_minutes_asleep", "sleep_efficiency"]


def _pairs_long(df: DataFrame, keys: list[str], pairs: list[tuple[str, str, str, str]]) -> DataFrame:
    """(keys..., label_a, label_b, y, x) rows for every (label_a, label_b, y_col, x_col) pair."""
    return df.select(
        *keys,
        F.explode(F.array(*[
            F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(y).cast("double").alias("y"),
                     F.col(x).cast("double").alias("x"))
            for a, b, y, x in pairs
        ])).alias("p"),
    ).select(*keys, "p.a", "p.b", "p.y", "p.x")


def correlation_by_user(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson r of two columns per user over rows where both are present; n = rows used."""
    return df.groupBy("id").agg(
        guarded_corr(F.col(y).cast("double"), F.col(x).cast("double")).alias("r"),
        F.regr_count(F.col(y).cast("double"), F.col(x).cast("double")).alias("n"),
    ).select("id", F.lit(x).alias("x_metric"), F.lit(y).alias("y_metric"), "r", "n")


def weight_activity_correlation(asof: DataFrame) -> DataFrame:
    """Per user and metric (steps, calories, mvpa): r of weight against the nearest day's metric."""
    long = _pairs_long(asof, ["id"], [(m, "", "weight_kg", m) for m in ["steps", "calories", "mvpa"]])
    return long.groupBy("id", "a").agg(
        guarded_corr("y", "x").alias("r"), F.regr_count("y", "x").alias("n")
    ).select("id", F.col("a").alias("metric"), "r", "n")


def sleep_activity_correlation(merged: DataFrame) -> DataFrame:
    """Per user, metric and sleep measure: r (3 decimals) over days with sleep > 0."""
    d = merged.where(F.col("total_minutes_asleep") > 0)
    pairs = [(m, s, s, m) for m in SLEEP_METRICS for s in SLEEP_MEASURES]
    long = _pairs_long(d, ["id"], pairs)
    return long.groupBy("id", "a", "b").agg(
        round_half_even(guarded_corr("y", "x"), 3).alias("r"), F.regr_count("y", "x").alias("n")
    ).select("id", F.col("a").alias("metric"), F.col("b").alias("sleep_measure"), "r", "n")


def lagged_sleep_correlation(merged: DataFrame) -> DataFrame:
    """As the same-day correlation, with each metric taken from the user's previous row after the filter."""
    d = merged.where(F.col("total_minutes_asleep") > 0)
    w = Window.partitionBy("id").orderBy("date")
    lagged = d.select(
        "id", "date", *SLEEP_MEASURES,
        *[F.lag(m).over(w).alias(f"prev_{m}") for m in SLEEP_METRICS],
        F.row_number().over(w).alias("pos"),
    ).where(F.col("pos") > 1)
    pairs = [(m, s, s, f"prev_{m}") for m in SLEEP_METRICS for s in SLEEP_MEASURES]
    long = _pairs_long(lagged, ["id"], pairs)
    return long.groupBy("id", "a", "b").agg(
        round_half_even(guarded_corr("y", "x"), 3).alias("r"), F.regr_count("y", "x").alias("n")
    ).select("id", F.col("a").alias("metric"), F.col("b").alias("sleep_measure"), "r", "n")


def ranked_sleep_drivers(same_day: DataFrame, lagged: DataFrame) -> DataFrame:
    """Same-day (lag 0) and previous-row (lag 1) metrics ranked by |r| with sleep duration."""
    both = (
        same_day.where(F.col("sleep_measure") == "total_minutes_asleep").select("id", "metric", F.lit(0).alias("lag"), "r")
        .unionByName(
            lagged.where(F.col("sleep_measure") == "total_minutes_asleep").select("id", "metric", F.lit(1).alias("lag"), "r")
        )
    )
    w = Window.partitionBy("id", "lag").orderBy(F.abs("r").desc_nulls_last(), F.col("metric").asc())
    return both.withColumn("rank", F.row_number().over(w))


def weekday_extremes(days: DataFrame, nights: DataFrame, nights_by_weekday: DataFrame) -> DataFrame:
    """Per user, weekday names with the most and fewest mean steps and most and least mean sleep.

    Ties go to the lowest weekday number: the maximum is taken over
    (mean, -weekday) and the minimum over (mean, weekday).
    """
    steps = (
        days.where(F.col("steps").isNotNull())
        .groupBy("id", weekday("date").alias("wd"))
        .agg(F.avg("steps").alias("m"))
        .groupBy("id")
        .agg(F.max(F.struct("m", (-F.col("wd")).alias("k"))).alias("hi"), F.min(F.struct("m", "wd")).alias("lo"))
        .select("id", day_name(-F.col("hi.k")).alias("most_steps_day"), day_name("lo.wd").alias("fewest_steps_day"))
    )
    sleep = (
        nights_by_weekday.groupBy("id")
        .agg(F.max(F.struct(F.col("avg_hours_asleep").alias("m"), (-F.col("weekday")).alias("k"))).alias("hi"),
             F.min(F.struct(F.col("avg_hours_asleep").alias("m"), F.col("weekday").alias("wd"))).alias("lo"))
        .select("id", day_name(-F.col("hi.k")).alias("most_sleep_day"), day_name("lo.wd").alias("least_sleep_day"))
    )
    users = days.select("id").unionByName(nights.select("id")).distinct()
    return (
        users.join(steps, "id", "left").join(sleep, "id", "left")
        .select("id", "most_steps_day", "fewest_steps_day", "most_sleep_day", "least_sleep_day")
    )


def metric_histogram(values: DataFrame, bins: dict[str, int]) -> DataFrame:
    """Equal-width histograms per user and metric from (id, metric, value) rows.

    All k bins appear, empty ones with 0; the maximum falls in bin k; a
    metric whose values are all equal gets one bin holding them all.
    """
    counted = values.where(F.col("value").isNotNull()).groupBy("id", "metric", "value").agg(
        F.count(F.lit(1)).alias("c")
    )
    k_expr = F.lit(None).cast("int")
    for m, k in bins.items():
        k_expr = F.when(F.col("metric") == m, F.lit(k)).otherwise(k_expr)
    bounds = counted.groupBy("id", "metric").agg(F.min("value").alias("lo"), F.max("value").alias("hi")).select(
        "id", "metric", "lo", "hi", F.when(F.col("lo") == F.col("hi"), F.lit(1)).otherwise(k_expr).alias("k")
    )
    width = (F.col("hi") - F.col("lo")) / F.col("k")
    raw_bin = F.floor((F.col("value") - F.col("lo")) / width).cast("int") + 1
    binned = (
        counted.join(bounds, ["id", "metric"])
        .select("id", "metric", F.when(F.col("lo") == F.col("hi"), F.lit(1))
                .otherwise(F.least(raw_bin, F.col("k"))).alias("bin"), "c")
        .groupBy("id", "metric", "bin").agg(F.sum("c").alias("count"))
    )
    grid = bounds.select("id", "metric", "lo", "hi", "k", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("bin"))
    return (
        grid.join(binned, ["id", "metric", "bin"], "left")
        .select(
            "id", "metric", F.col("bin").cast("int").alias("bin"),
            (F.col("lo") + (F.col("bin") - 1) * ((F.col("hi") - F.col("lo")) / F.col("k"))).alias("lower"),
            F.when(F.col("lo") == F.col("hi"), F.col("lo"))
            .otherwise(F.col("lo") + F.col("bin") * ((F.col("hi") - F.col("lo")) / F.col("k"))).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )


def box_stats(values: DataFrame) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per (id, metric, weekday) from value rows.

    Quartiles come from one exact ``percentile`` pass; the whiskers need the
    values again, joined to the per-group quartiles with a NULL-safe key.
    """
    v = values.where(F.col("value").isNotNull())
    keys = ["id", "metric", "weekday"]
    q = v.groupBy(*keys).agg(
        F.percentile("value", [0.25, 0.5, 0.75]).alias("q"), F.count("value").alias("n")
    ).select(*keys, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "n")
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    cond = (
        (v["id"] == q["id"]) & (v["metric"] == q["metric"]) & v["weekday"].eqNullSafe(q["weekday"])
    )
    j = v.alias("v").join(q.alias("q"), cond)
    val = F.col("v.value")
    return j.groupBy("q.id", "q.metric", "q.weekday", "q.q1", "q.median", "q.q3", "q.iqr", "q.n").agg(
        F.min(F.when(val >= lo_fence, val)).alias("lower_whisker"),
        F.max(F.when(val <= hi_fence, val)).alias("upper_whisker"),
        F.count_if((val < lo_fence) | (val > hi_fence)).alias("outliers"),
    ).select("id", "metric", F.col("weekday").cast("int").alias("weekday"), "q1", "median", "q3", "iqr",
             "lower_whisker", "upper_whisker", "outliers", "n")


def ols_by_user(long: DataFrame) -> DataFrame:
    """Least-squares line of y on x per (id, y_metric, x_metric) from long rows; r2 NULL if either side is constant."""
    return long.groupBy("id", "y_metric", "x_metric").agg(
        F.regr_count("y", "x").alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.try_divide(F.regr_sxy("y", "x") * F.regr_sxy("y", "x"), F.regr_sxx("y", "x") * F.regr_syy("y", "x")).alias("r2"),
    ).where(F.col("n") >= 1).select("id", "y_metric", "x_metric", "slope", "intercept", "r2", "n")


def period_comparison(days: DataFrame, metric: str, periods: list[tuple[str, str, str]]) -> DataFrame:
    """Statistics of one metric per user within labelled, possibly overlapping inclusive date ranges.

    The periods travel as a literal array in the plan; each day keeps only the
    periods containing it, so there is no join and no broadcast.
    """
    ps = F.array(*[
        F.struct(F.lit(label).alias("label"), F.to_date(F.lit(str(s))).alias("s"), F.to_date(F.lit(str(e))).alias("e"))
        for label, s, e in periods
    ])
    hits = days.select(
        "id", F.col(metric).cast("double").alias("v"),
        F.explode(F.filter(ps, lambda p: (F.col("date") >= p["s"]) & (F.col("date") <= p["e"]))).alias("p"),
    ).where(F.col("v").isNotNull())
    return hits.groupBy("id", F.col("p.label").alias("label")).agg(
        F.avg("v").alias("mean"), F.median("v").alias("median"), F.min("v").alias("min"), F.max("v").alias("max"),
        F.stddev_samp("v").alias("std"), F.sum("v").alias("total"), F.count("v").alias("days"),
    )


def seasonal_decomposition(days: DataFrame, metric: str = "steps", period: int = 7) -> DataFrame:
    """Additive decomposition of a user's daily metric into trend, seasonal and residual parts.

    Trend is the centred moving average (p + 1 rows with half-weight ends for
    even p), extended at both ends by least-squares lines fitted on the first
    and last p trend positions; seasonal is the mean detrended value per
    phase, centred; residual is the rest.  Users with fewer than 2p rows or a
    missing value are skipped.
    """
    p = period
    h = p // 2
    user = Window.partitionBy("id")
    ordered = user.orderBy("date")
    series = days.select("id", "date", F.col(metric).cast("double").alias("observed")).select(
        "*",
        (F.row_number().over(ordered) - 1).alias("position"),
        F.count(F.lit(1)).over(user).alias("n"),
        F.count("observed").over(user).alias("n_values"),
    ).where((F.col("n") >= 2 * p) & (F.col("n_values") == F.col("n")))
    frame = ordered.rowsBetween(-h, h)
    if p % 2 == 1:
        centred = F.avg("observed").over(frame)
    else:
        ends = F.lag("observed", h).over(ordered) + F.lead("observed", h).over(ordered)
        centred = (F.sum("observed").over(frame) - 0.5 * ends) / p
    has_trend = (F.col("position") >= h) & (F.col("position") <= F.col("n") - 1 - h)
    t = series.withColumn("ma", F.when(has_trend, centred))
    f_pos = F.lit(h)
    b_pos = F.col("n") - 1 - h
    pos = F.col("position").cast("double")
    head_sel = (F.col("position") >= f_pos) & (F.col("position") < F.least(f_pos + p, b_pos))
    tail_sel = (F.col("position") >= F.greatest(f_pos, b_pos - p)) & (F.col("position") < b_pos)
    fitted = t.select(
        "*",
        F.regr_slope(F.when(head_sel, F.col("ma")), pos).over(user).alias("hs"),
        F.regr_intercept(F.when(head_sel, F.col("ma")), pos).over(user).alias("hi"),
        F.regr_slope(F.when(tail_sel, F.col("ma")), pos).over(user).alias("ts"),
        F.regr_intercept(F.when(tail_sel, F.col("ma")), pos).over(user).alias("ti"),
    )
    trend = (
        F.when(F.col("position") < f_pos, F.col("hi") + F.col("hs") * pos)
        .when(F.col("position") > b_pos, F.col("ti") + F.col("ts") * pos)
        .otherwise(F.col("ma"))
    )
    with_trend = fitted.select("id", "date", "position", "observed", trend.alias("trend"))
    phase = Window.partitionBy("id", F.col("position") % p)
    detr = with_trend.withColumn("phase_mean", F.avg(F.col("observed") - F.col("trend")).over(phase))
    phase_means = (
        detr.groupBy("id", F.col("position") % p).agg(F.first("phase_mean").alias("pm"))
        .groupBy("id").agg(F.avg("pm").alias("centre"))
    )
    out = detr.join(phase_means, "id").select(
        "id", "date", F.col("position").cast("int").alias("position"), "observed", "trend",
        (F.col("phase_mean") - F.col("centre")).alias("seasonal"),
    )
    return out.withColumn("residual", F.col("observed") - F.col("trend") - F.col("seasonal"))


STANDARD_FEATURES = [
    "steps", "total_distance", "very_active_minutes", "fairly_active_minutes",
    "lightly_active_minutes", "sedentary_minutes", "calories",
]


def standardize_features(days: DataFrame) -> DataFrame:
    """Per-user means of the seven activity metrics, z-scored across users with the population std.

    The across-user mean and std of each metric are one aggregate row (14
    numbers, whatever the population); like a fitted scaler they are taken to
    the driver and applied as constants, so scoring users needs no join.
    """
    means = days.groupBy("id").agg(*[F.avg(m).alias(m) for m in STANDARD_FEATURES])
    fitted = means.agg(
        *[F.avg(m).alias(f"mu_{m}") for m in STANDARD_FEATURES],
        *[F.stddev_pop(m).alias(f"sd_{m}") for m in STANDARD_FEATURES],
    ).first()

    def z(m: str) -> F.Column:
        mu, sd = fitted[f"mu_{m}"], fitted[f"sd_{m}"]
        if mu is None:
            return F.lit(None).cast("double")
        if not sd:
            return F.when(F.col(m).isNotNull(), F.lit(0.0))
        return (F.col(m) - F.lit(float(mu))) / F.lit(float(sd))

    return means.select("id", *[z(m).alias(f"z_{m}") for m in STANDARD_FEATURES])
