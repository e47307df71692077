"""Column expressions shared by every job.

Everything here returns a ``Column`` built from Spark built-ins, so the
expressions stay inside whole-stage code generation.  Rules that other
jobs rely on (rounding, clipping, time parsing, weekday and zone rules)
live here once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first (weekday 0 = Monday).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Heart-rate zones: name and upper bound of a right-closed bin, lower bound 0.
# (0,60] Rest, (60,70] Fat Burn, (70,85] Cardio, (85,100] Peak, (100,300] Abnormal.
HEART_RATE_ZONES = [("Rest", 60), ("Fat Burn", 70), ("Cardio", 85), ("Peak", 100), ("Abnormal", 300)]

# Zones whose samples are counted in the daily summary (Abnormal is not).
COUNTED_ZONES = ["Rest", "Fat Burn", "Cardio", "Peak"]


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int = 0) -> Column:
    """Scale, round half to even, unscale: 0.25 -> 0.2, 0.35 -> 0.4 at one digit.

    Spark's ``round`` is half-up and ``bround`` rounds the exact decimal value,
    so neither matches the scale-then-round rule used throughout.
    """
    scale = float(10 ** digits)
    if digits == 0:
        return F.rint(col_(c))
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def clip(c, lo: float = 0.0, hi: float = 100.0) -> Column:
    """Limit to [lo, hi]; NULL stays NULL (``least``/``greatest`` alone skip NULLs)."""
    c = col_(c)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def safe_div(num, den) -> Column:
    """Division that gives NULL for a NULL or zero denominator instead of raising."""
    return F.try_divide(col_(num), col_(den))


def guarded_corr(y, x) -> Column:
    """Pearson correlation aggregate over rows where both sides are non-NULL.

    NULL for fewer than two rows or a constant side, never an error.
    """
    y, x = col_(y), col_(x)
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def weekday(date_col) -> Column:
    """0 for Monday .. 6 for Sunday."""
    return F.weekday(col_(date_col))


def day_name(weekday_col) -> Column:
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), col_(weekday_col) + 1)


def month_name(date_col) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(col_(date_col)))


# Raw time formats accepted, each matched against the whole trimmed value:
#   yyyy-MM-dd HH:mm:ss, yyyy-MM-ddTHH:mm:ss and yyyy-MM-dd (read with Spark's cast)
#   M/d/yyyy h:mm:ss a   (month, day and 12-hour hour with or without a leading
#                         zero; AM/PM in any case; 12 AM is midnight)
#   M/d/yyyy
ISO_TIME = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?$"
US_TIME_FORMATS = [
    (r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AaPp][Mm]$", "M/d/yyyy h:mm:ss a"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
]
_WHITESPACE = " \t\r\n"


def parse_raw_time(raw) -> Column:
    """Parse one raw export time string into ``timestamp_ntz``; NULL if it matches no format.

    Each value is judged on its own: a regular expression picks the format,
    then Spark's string cast (ISO forms) or its strict datetime parser (US
    forms) reads it and rejects impossible dates and times, so one instant
    written in two styles parses to the same timestamp.  The expression is
    deliberately small: the optimizer may copy it into pushed-down filters,
    and a large tree would make every copy expensive to compile.  Needs a UTC
    session time zone (the US parser goes through a zoned timestamp).
    """
    s = F.trim(col_(raw), F.lit(_WHITESPACE))
    expr = F.when(s.rlike(ISO_TIME), s.try_cast("timestamp_ntz"))
    for pattern, fmt in US_TIME_FORMATS:
        expr = expr.when(s.rlike(pattern), F.try_to_timestamp(s, F.lit(fmt)).cast("timestamp_ntz"))
    return expr


def parsed_name(raw: str) -> str:
    """The column in which a table carries the parsed form of its raw time column ``raw``, if it has one already."""
    return f"_parsed_{raw}"


def with_parsed_time(df, raw: str, out: str):
    """``df`` with column ``out`` holding the parsed form of the raw time column ``raw``."""
    known = parsed_name(raw)
    return df.withColumnRenamed(known, out) if known in df.columns else df.withColumn(out, parse_raw_time(raw))


def heart_rate_zone(value) -> Column:
    """Zone name of a bpm value by right-closed bins; NULL outside (0, 300]."""
    v = col_(value)
    expr = None
    lower = 0
    for name, upper in HEART_RATE_ZONES:
        cond = (v > lower) & (v <= upper)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
        lower = upper
    return expr


def heart_rate_zone_order(value) -> Column:
    v = col_(value)
    expr = None
    lower = 0
    for i, (_, upper) in enumerate(HEART_RATE_ZONES, start=1):
        cond = (v > lower) & (v <= upper)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
        lower = upper
    return expr


def bmi_category_left_closed(bmi, normal_label: str = "Normal") -> Column:
    """Below 18.5 Underweight, below 25 Normal, below 30 Overweight, else Obese; NULL stays NULL."""
    b = col_(bmi)
    return (
        F.when(b.isNull(), F.lit(None))
        .when(b < 18.5, F.lit("Underweight"))
        .when(b < 25, F.lit(normal_label))
        .when(b < 30, F.lit("Overweight"))
        .otherwise(F.lit("Obese"))
    )


def latest_struct(order_cols: list, payload_cols: list) -> Column:
    """Aggregate picking the row greatest by ``order_cols`` (NULL lowest), carrying ``payload_cols``.

    ``max`` over a struct is a map-side combinable aggregate, so a key holding
    a third of all rows is reduced on every executor before the shuffle.
    """
    fields = list(order_cols) + [c for c in payload_cols if c not in order_cols]
    return F.max(F.struct(*[F.col(c) for c in fields]))
