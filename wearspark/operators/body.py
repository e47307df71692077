"""Weight and body metrics over canonical weigh-ins and user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearspark.functions import bmi_category_left_closed, round_half_even

# BMI classes for the distribution, right-closed: (0,18.5] Underweight,
# (18.5,25] Normal, (25,30] Overweight, above 30 Obese.
BMI_DISTRIBUTION_CLASSES = [("Underweight", 0.0, 18.5), ("Normal", 18.5, 25.0), ("Overweight", 25.0, 30.0),
                            ("Obese", 30.0, None)]

# Activity multipliers of daily energy need by activity level; any other level uses 1.2.
ACTIVITY_MULTIPLIERS = {
    "sedentary": 1.2,
    "lightly_active": 1.375,
    "moderately_active": 1.55,
    "very_active": 1.725,
    "extra_active": 1.9,
}
DEFAULT_MULTIPLIER = 1.2
CALORIE_TARGET_STEP = 500


def _ordered(value_col: str) -> F.Column:
    return F.struct("time", value_col)


def weight_summary(weights: DataFrame) -> DataFrame:
    """Per user: first and latest kg (by time, then weight), change, mean, min, max and count."""
    return weights.groupBy("id").agg(
        F.min_by("weight_kg", _ordered("weight_kg")).alias("first_kg"),
        F.max_by("weight_kg", _ordered("weight_kg")).alias("latest_kg"),
        F.avg("weight_kg").alias("mean_kg"),
        F.min("weight_kg").alias("min_kg"),
        F.max("weight_kg").alias("max_kg"),
        F.count(F.lit(1)).alias("weigh_ins"),
    ).select("id", "first_kg", "latest_kg", (F.col("latest_kg") - F.col("first_kg")).alias("change_kg"),
             "mean_kg", "min_kg", "max_kg", "weigh_ins")


def weight_change_rate(weights: DataFrame) -> DataFrame:
    """kg per week between first and latest weigh-in over whole elapsed days, with a pace label."""
    per_user = weights.groupBy("id").agg(
        F.min(_ordered("weight_kg")).alias("first"),
        F.max(_ordered("weight_kg")).alias("last"),
        F.count(F.lit(1)).alias("n"),
    )
    days = F.expr("timestampdiff(DAY, first.time, last.time)")
    change = F.col("last.weight_kg") - F.col("first.weight_kg")
    rate = F.col("change_kg") / (F.col("days") / 7.0)
    return (
        per_user.where(F.col("n") >= 2)
        .select("id", days.alias("days"), change.alias("change_kg"))
        .where(F.col("days") > 0)
        .withColumn("kg_per_week", rate)
        .withColumn("pace", F.when(F.abs("kg_per_week") > 1, "fast").when(F.abs("kg_per_week") > 0, "moderate")
                    .otherwise("none"))
    )


def bmi_summary(weigh_ins: DataFrame) -> DataFrame:
    """Per user: first, latest, change and mean of stored BMI, and the category of the latest (left-closed)."""
    b = weigh_ins.where(F.col("bmi").isNotNull())
    return b.groupBy("id").agg(
        F.min_by("bmi", _ordered("bmi")).alias("first_bmi"),
        F.max_by("bmi", _ordered("bmi")).alias("latest_bmi"),
        F.avg("bmi").alias("mean_bmi"),
    ).select("id", "first_bmi", "latest_bmi", (F.col("latest_bmi") - F.col("first_bmi")).alias("change_bmi"),
             "mean_bmi", bmi_category_left_closed("latest_bmi").alias("category"))


def bmi_distribution(weigh_ins: DataFrame) -> DataFrame:
    """Per user and right-closed BMI class: weigh-ins and share of the user's classified weigh-ins."""
    b = F.col("bmi")
    conds = []
    for _, lo, hi in BMI_DISTRIBUTION_CLASSES:
        conds.append((b > lo) & (b <= hi) if hi is not None else (b > lo))
    counts = weigh_ins.where(b > 0).groupBy("id").agg(
        *[F.count_if(c).alias(f"c{i}") for i, c in enumerate(conds)]
    )
    classified = sum((F.col(f"c{i}") for i in range(len(conds))), F.lit(0))
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("category"), F.lit(i + 1).alias("class_order"), F.col(f"c{i}").alias("weigh_ins"))
        for i, (name, _, _) in enumerate(BMI_DISTRIBUTION_CLASSES)
    ]))
    return (
        counts.select("id", classified.alias("classified"), rows.alias("r"))
        .select("id", "r.category", "r.class_order", "r.weigh_ins",
                round_half_even(100.0 * F.col("r.weigh_ins") / F.col("classified"), 1).alias("share"))
    )


def profile_bmi(weight_kg, height_cm) -> F.Column:
    """BMI from weight and height, half-even to 1 decimal; NULL for a missing input or height <= 0."""
    h = F.col(height_cm) if isinstance(height_cm, str) else height_cm
    w = F.col(weight_kg) if isinstance(weight_kg, str) else weight_kg
    return F.when(h > 0, round_half_even(w / F.pow(h / 100.0, 2), 1))


def bmi_classification(weigh_ins: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every weigh-in with BMI from the profile height and its category (Unknown without a BMI)."""
    j = weigh_ins.join(profiles.select("id", "height_cm"), "id", "left")
    bmi = profile_bmi("weight_kg", "height_cm")
    return j.select(
        "id", "log_id", "time", "weight_kg", "height_cm", bmi.alias("bmi"),
        F.coalesce(bmi_category_left_closed(bmi, "Normal weight"), F.lit("Unknown")).alias("category"),
    )


def metabolic_plan(weights: DataFrame, profiles: DataFrame) -> DataFrame:
    """BMI, basal metabolic rate (Mifflin-St Jeor), daily energy need and calorie targets per user."""
    latest = weights.groupBy("id").agg(F.max(_ordered("weight_kg")).alias("w")).select("id", "w.weight_kg")
    j = latest.join(profiles, "id", "inner")
    gender = F.lower(F.trim(F.col("gender")))
    level = F.lower(F.trim(F.col("activity_level")))
    base = 10 * F.col("weight_kg") + 6.25 * F.col("height_cm") - 5 * F.col("age")
    bmr = F.when(gender == "male", base + 5).when(gender == "female", base - 161)
    mult = F.lit(DEFAULT_MULTIPLIER)
    for name, m in reversed(list(ACTIVITY_MULTIPLIERS.items())):
        mult = F.when(level == name, F.lit(m)).otherwise(mult)
    tdee = F.rint(F.col("bmr") * mult).cast("bigint")
    return (
        j.select("id", "weight_kg", profile_bmi("weight_kg", "height_cm").alias("bmi"), bmr.alias("bmr"),
                 "activity_level")
        .withColumn("tdee", tdee)
        .select("id", "weight_kg", "bmi", "bmr", "tdee",
                (F.col("tdee") - CALORIE_TARGET_STEP).alias("lose_calories"),
                F.col("tdee").alias("maintain_calories"),
                (F.col("tdee") + CALORIE_TARGET_STEP).alias("gain_calories"))
    )


def weight_trend(weights: DataFrame, n: int = 7) -> DataFrame:
    """Each weigh-in with a trailing n-row mean of kg; users with fewer than n weigh-ins keep raw weights."""
    w = Window.partitionBy("id").orderBy("time", "weight_kg")
    per_user = Window.partitionBy("id")
    rolling = F.avg("weight_kg").over(w.rowsBetween(-(n - 1), 0))
    return weights.select(
        "id", "time", "weight_kg", "bmi",
        F.when(F.count(F.lit(1)).over(per_user) < n, F.col("weight_kg")).otherwise(rolling).alias("rolling_kg"),
    )


def asof_weight_activity(weights: DataFrame, days: DataFrame) -> DataFrame:
    """Each weigh-in with the same user's activity day nearest in time (day taken at 00:00).

    Weigh-ins and activity days are unioned into one time line per user; a
    running ``last(..., ignorenulls)`` in each direction finds the previous and
    next activity day in one sort, with no join and no pairing of rows.
    Equal distances go to the earlier day.
    """
    act = days.select(
        "id", F.col("date").cast("timestamp_ntz").alias("t"), F.lit(0).alias("kind"),
        F.struct(F.col("date").alias("activity_date"), "steps", "calories",
                 (F.col("very_active_minutes") + F.col("fairly_active_minutes")).alias("mvpa")).alias("a"),
        F.lit(None).cast("double").alias("weight_kg"),
    )
    wts = weights.select(
        "id", F.col("time").alias("t"), F.lit(1).alias("kind"),
        F.lit(None).cast("struct<activity_date:date,steps:bigint,calories:bigint,mvpa:bigint>").alias("a"),
        "weight_kg",
    )
    line = act.unionByName(wts)
    fwd = Window.partitionBy("id").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy("id").orderBy(F.col("t").desc(), "kind").rowsBetween(Window.unboundedPreceding, 0)
    found = line.select(
        "id", "t", "kind", "weight_kg",
        F.last("a", ignorenulls=True).over(fwd).alias("prev"),
        F.last("a", ignorenulls=True).over(bwd).alias("next"),
    ).where(F.col("kind") == 1)
    prev_gap = F.expr("timestampdiff(SECOND, cast(prev.activity_date as timestamp_ntz), t)")
    next_gap = F.expr("timestampdiff(SECOND, t, cast(next.activity_date as timestamp_ntz))")
    pick = (
        F.when(F.col("prev").isNull(), F.col("next"))
        .when(F.col("next").isNull(), F.col("prev"))
        .when(prev_gap <= next_gap, F.col("prev"))
        .otherwise(F.col("next"))
    )
    return found.select("id", F.col("t").alias("time"), "weight_kg", pick.alias("m")).select(
        "id", "time", "weight_kg", "m.activity_date", "m.steps", "m.calories", "m.mvpa"
    )
