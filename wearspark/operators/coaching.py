"""Rule-based coaching: daily insight messages, goal progress, score components, display text, presets.

Insights are built per row as an array of candidate messages, filtered and
exploded, so no shuffle is needed beyond attaching each user's mean calories.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearspark.sources.goals import DEFAULT_GOALS

GOAL_NAMES = list(DEFAULT_GOALS)

KINDS = ["summary", "achievement", "suggestion"]


def _msg(topic: str, kind: str, code: str, text: F.Column, cond: F.Column) -> F.Column:
    """A message struct when ``cond`` holds, else NULL (removed before exploding)."""
    return F.when(cond, F.struct(F.lit(topic).alias("topic"), F.lit(kind).alias("kind"), F.lit(code).alias("code"),
                                 text.alias("message")))


def daily_insights(merged_scored: DataFrame, days: DataFrame) -> DataFrame:
    """Summary, achievement and suggestion messages for each scored user-day.

    ``seq`` numbers the messages of one (id, date, kind) in topic order.  The
    calorie rule compares with the user's mean over all canonical activity days.
    """
    mean_cal = days.groupBy("id").agg(F.avg("calories").alias("_mean_cal"))
    d = merged_scored.join(mean_cal, "id", "left")
    steps = F.coalesce(F.col("steps"), F.lit(0))
    mvpa = F.coalesce(F.col("very_active_minutes"), F.lit(0)) + F.coalesce(F.col("fairly_active_minutes"), F.lit(0))
    hours = F.col("total_minutes_asleep") / 60.0
    eff = F.col("sleep_efficiency") * 100.0
    score = F.col("health_score")
    cal = F.col("calories")
    has_hours = hours.isNotNull()
    has_eff = eff.isNotNull()
    steps_txt = F.format_string("You took %,d steps.", steps)
    mvpa_txt = F.format_string("You had %d minutes of moderate-to-vigorous activity.", mvpa)
    sleep_txt = F.format_string("You slept %.1f hours.", hours)
    eff_txt = F.format_string("Your sleep efficiency was %.1f%%.", eff)
    hr_txt = F.format_string("Your average heart rate was %.1f bpm.", F.col("avg_heart_rate"))
    score_txt = F.format_string("Your health score is %.1f.", score)
    candidates = [
        _msg("steps", "summary", "steps", steps_txt, F.lit(True)),
        _msg("steps", "achievement", "steps_goal", F.lit("You reached 10,000 steps."), steps >= 10000),
        _msg("steps", "suggestion", "steps_short_walk", F.lit("A short walk would take you to 10,000 steps."),
             (steps < 10000) & (steps >= 7500)),
        _msg("steps", "suggestion", "steps_walk_more", F.lit("Try to walk more through the day."), steps < 7500),
        _msg("mvpa", "summary", "mvpa", mvpa_txt, F.lit(True)),
        _msg("mvpa", "achievement", "mvpa_goal", F.lit("You met the 30-minute activity goal."), mvpa >= 30),
        _msg("mvpa", "suggestion", "mvpa_more", F.lit("Aim for at least 30 active minutes."), mvpa < 30),
        _msg("sleep", "summary", "sleep", sleep_txt, has_hours),
        _msg("sleep", "achievement", "sleep_range", F.lit("Your sleep was in the 7-9 hour range."),
             has_hours & (hours >= 7) & (hours <= 9)),
        _msg("sleep", "suggestion", "sleep_more", F.lit("Try to sleep at least 7 hours."), has_hours & (hours < 7)),
        _msg("efficiency", "summary", "efficiency", eff_txt, has_eff),
        _msg("efficiency", "achievement", "efficiency_high", F.lit("Your sleep was very efficient."), has_eff & (eff >= 85)),
        _msg("efficiency", "suggestion", "efficiency_improve", F.lit("A steady bedtime can improve sleep efficiency."),
             has_eff & (eff < 75)),
        _msg("heart_rate", "summary", "heart_rate", hr_txt, F.col("avg_heart_rate").isNotNull()),
        _msg("heart_rate", "summary", "low_heart_rate",
             F.format_string("Your lowest heart rate was %d bpm.", F.col("min_heart_rate")),
             F.col("avg_heart_rate").isNotNull() & (F.col("min_heart_rate") < 60)),
        _msg("heart_rate", "achievement", "low_heart_rate", F.lit("A low resting heart rate suggests good fitness."),
             F.col("avg_heart_rate").isNotNull() & (F.col("min_heart_rate") < 60)),
        _msg("calories", "summary", "calories", F.format_string("You burned %,d calories.", cal), cal.isNotNull()),
        _msg("calories", "summary", "calories_high", F.lit("You burned well above your usual calories."),
             cal.isNotNull() & (cal > 1.2 * F.col("_mean_cal"))),
        _msg("calories", "achievement", "calories_high", F.lit("High-burn day."),
             cal.isNotNull() & (cal > 1.2 * F.col("_mean_cal"))),
        _msg("score", "summary", "score", score_txt, F.lit(True)),
        _msg("score", "achievement", "score_high", F.lit("Excellent overall health score."), score >= 80),
        _msg("score", "suggestion", "score_fair", F.lit("A little more activity or sleep would lift your score."),
             (score < 70) & (score >= 60)),
        _msg("score", "suggestion", "score_low", F.lit("Focus on steps, activity and sleep to raise your score."), score < 60),
    ]
    msgs = F.filter(F.array(*candidates), lambda m: m.isNotNull())
    def of_kind(kind: str):
        return lambda m: m["kind"] == F.lit(kind)

    def numbered_struct(m, i):
        return F.struct(m["topic"].alias("topic"), m["kind"].alias("kind"), m["code"].alias("code"),
                        m["message"].alias("message"), (i + 1).alias("seq"))

    numbered = F.flatten(F.array(*[
        F.transform(F.filter(msgs, of_kind(k)), numbered_struct) for k in KINDS
    ]))
    return d.select("id", "date", F.explode(numbered).alias("m")).select(
        "id", "date", "m.kind", F.col("m.seq").cast("int").alias("seq"), "m.topic",
        "m.code", "m.message",
    )


def goal_values() -> dict[str, F.Column]:
    """What a user-day achieved toward each goal."""
    return {
        "steps": F.col("steps").cast("double"),
        "active_minutes": (F.col("very_active_minutes") + F.col("fairly_active_minutes")).cast("double"),
        "sleep_hours": F.col("total_minutes_asleep") / 60.0,
        "sleep_efficiency": F.col("sleep_efficiency"),
        "calories": F.col("calories").cast("double"),
        "health_score": F.col("health_score"),
    }


def goal_progress(merged_scored: DataFrame, goals: DataFrame) -> DataFrame:
    """Each user-day's progress toward the user's six goals, clamped to 0..100.

    0 when the value or the target is missing or the target is not positive.
    """
    targets = goals.select("id", *[F.col(g).cast("double").alias(f"target_{g}") for g in GOAL_NAMES])
    d = merged_scored.join(targets, "id", "inner")
    values = goal_values()
    rows = F.explode(F.array(*[
        F.struct(F.lit(g).alias("goal"), values[g].alias("value"), F.col(f"target_{g}").alias("target"))
        for g in GOAL_NAMES
    ]))
    out = d.select("id", "date", rows.alias("r")).select("id", "date", "r.goal", "r.value", "r.target")
    progress = (
        F.when(F.col("value").isNull() | F.col("target").isNull() | (F.col("target") <= 0), F.lit(0.0))
        .otherwise(F.least(F.greatest(F.col("value") / F.col("target") * 100.0, F.lit(0.0)), F.lit(100.0)))
    )
    return out.withColumn("progress", progress)


def weekly_digest(scored: DataFrame, goals: DataFrame) -> DataFrame:
    """Each user's week: day count, averages, change of steps since the week before, and goals met.

    ``goals`` holds the goals of a user by the day they came into force
    (``goals_over_time``); every day is held against those valid on it, and days before
    the first of them against the defaults.  ``goals_met`` counts pairs of day and goal.
    ``steps_change`` is NULL unless both calendar weeks have an average.
    """
    # days and changes of goals form one time line a user, which is as long as the calendar at most
    changes = goals.select("id", F.coalesce("valid_from", F.lit("0001-01-01").cast("date")).alias("date"),
                           F.struct(*[F.col(g).cast("double").alias(g) for g in GOAL_NAMES]).alias("goals"))
    values = F.struct(*[v.alias(g) for g, v in goal_values().items()])
    line = scored.select("id", "date", values.alias("values")).unionByName(changes, allowMissingColumns=True)
    so_far = Window.partitionBy("id").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    defaults = F.struct(*[F.lit(float(DEFAULT_GOALS[g])).alias(g) for g in GOAL_NAMES])
    days = line.withColumn("goals", F.coalesce(F.last("goals", ignorenulls=True).over(so_far), defaults)).where("values IS NOT NULL")
    met = sum(F.when((F.col(f"values.{g}") >= F.col(f"goals.{g}")) & (F.col(f"goals.{g}") > 0), 1).otherwise(0) for g in GOAL_NAMES)
    weeks = days.groupBy("id", F.trunc("date", "week").alias("week_start")).agg(
        F.count("*").alias("days"), F.avg("values.steps").alias("avg_steps"), F.avg("values.sleep_hours").alias("avg_hours_asleep"),
        F.avg("values.health_score").alias("avg_health_score"), F.sum(met).alias("goals_met"))
    in_order = Window.partitionBy("id").orderBy("week_start")
    follows = F.lag("week_start").over(in_order) == F.date_sub("week_start", 7)
    return weeks.select("id", "week_start", "days", "avg_steps", "avg_hours_asleep", "avg_health_score",
                        F.when(follows, F.col("avg_steps") - F.lag("avg_steps").over(in_order)).alias("steps_change"), "goals_met")


def health_components(scores: DataFrame, date=None) -> DataFrame:
    """The four component scores and the total as five rows for each user's chosen day (default latest)."""
    comps = ["steps_score", "activity_score", "sleep_score", "heart_rate_score", "health_score"]
    if date is not None:
        chosen = scores.where(F.col("date") == F.to_date(F.lit(str(date)))).select("id", "date", *comps)
    else:
        chosen = scores.groupBy("id").agg(F.max(F.struct("date", *comps)).alias("s")).select("id", "s.*")
    names = ["steps", "activity", "sleep", "heart_rate", "total"]
    rows = F.explode(F.array(*[
        F.struct(F.lit(n).alias("component"), F.lit(i).alias("component_order"), F.col(c).alias("score"))
        for i, (n, c) in enumerate(zip(names, comps), start=1)
    ]))
    return chosen.select("id", "date", rows.alias("r")).select("id", "date", "r.component", "r.component_order",
                                                              "r.score")


def format_report(merged: DataFrame) -> DataFrame:
    """Display text: ISO date, minutes asleep as HH:MM, steps and calories with thousands separators."""
    m = F.col("total_minutes_asleep").cast("double")
    whole = F.floor(m).cast("bigint")
    asleep = (
        F.when(m.isNull() | (m < 0), F.lit("00:00"))
        .otherwise(F.format_string("%02d:%02d", F.floor(whole / 60).cast("bigint"), whole % 60))
    )

    def count_text(c: str) -> F.Column:
        v = F.col(c).cast("double")
        return F.when(v.isNull(), F.lit("N/A")).otherwise(F.format_string("%,d", v.cast("bigint")))

    return merged.select(
        "id", "date", F.date_format("date", "yyyy-MM-dd").alias("date_text"), asleep.alias("asleep_text"),
        count_text("steps").alias("steps_text"), count_text("calories").alias("calories_text"),
    )


PRESET_NAMES = ["last_7_days", "last_30_days", "last_90_days", "this_week", "this_month", "all_time"]


def date_range_presets(bounds: DataFrame, as_of=_dt.date(2025, 5, 4)) -> DataFrame:
    """Standard report ranges per user, clamped to the user's first and last date; inverted ranges dropped."""
    a = F.to_date(F.lit(str(as_of)))
    starts = {
        "last_7_days": F.date_sub(a, 7),
        "last_30_days": F.date_sub(a, 30),
        "last_90_days": F.date_sub(a, 90),
        "this_week": F.date_sub(a, F.weekday(a)),
        "this_month": F.trunc(a, "month"),
        "all_time": F.date_sub(a, 3650),
    }
    rows = F.explode(F.array(*[
        F.struct(F.lit(p).alias("preset"), F.greatest(starts[p], F.col("first_date")).alias("start_date"),
                 F.least(a, F.col("last_date")).alias("end_date"))
        for p in PRESET_NAMES
    ]))
    return (
        bounds.select("id", rows.alias("r"))
        .select("id", "r.preset", "r.start_date", "r.end_date")
        .where(F.col("start_date") <= F.col("end_date"))
    )
