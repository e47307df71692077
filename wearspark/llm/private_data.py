"""Personal data in texts, found by weak supervision with SQL functions only.

Patterns propose candidate spans.  Three labelers vote on each: one on its form,
one on lists of known prefixes and endings, one on the words before it.
Expectation-maximisation over the counted vote patterns estimates how reliable
each labeler is, and its posteriors train a logistic regression that judges the
candidates.  Spans of the four base kinds always stay; the classifier adds others.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Base kinds and their patterns.  Possessive quantifiers and the conditions in front give the
#: same matches as the plain patterns, without retries at every character of a long run.
BASE_KINDS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Kinds that only the classifier can add: values like access keys, and long numbers.
ADDED_KINDS = {
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+(?!@|\.[A-Za-z0-9])",
    "number": r"(?<![0-9.-])[0-9]{9,19}+(?![0-9]|[.-][A-Za-z0-9])",
}
KINDS = {**BASE_KINDS, **ADDED_KINDS}
#: A text without this character has no match of the kind.
NEEDS = {"email": "@", "phone": "+"}
#: Words that announce a value of the kind.
CUES = r"(?i)(?:token|secret|passwor[dt]|passwd|api.?key|key|card|account|iban|phone|tel|mobile|call|e-?mail|mail|contact|address|ip|host|ssn|passport)\W{0,6}$"
#: Beginnings of card numbers by issuer, of access keys by service, and endings of common mail domains.
ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5))"
KEY_FORMS = r"^(?:AKIA|ghp_|gho_|sk_|pk_|xox[abp]-|[0-9a-f]{32}$|[0-9a-f]{40}$|[0-9a-f]{64}$)"
MAIL_ENDINGS = r"\.(?:com|org|net|edu|gov|io|info|de|fr|es|uk|eu)$"
CONTEXT_CHARS = 32


def running_starts(lengths: Column, block: int = 256) -> Column:
    """For an array of lengths, the sum of those before each; summed in blocks, as arrays are copied when they grow."""
    def starts(values: Column, first: Column) -> Column:
        return F.aggregate(values, F.array(first), lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)))

    blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(lengths), F.lit(1)), F.lit(block)), lambda at: F.slice(lengths, at, block))
    zero = F.lit(0)
    totals = F.transform(blocks, lambda values: F.aggregate(values, zero, lambda acc, x: acc + x))
    return F.flatten(F.zip_with(blocks, F.slice(starts(totals, zero), 1, F.size(totals)),
                                lambda values, first: F.slice(starts(values, first), 1, F.size(values))))


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit checks the others: every second digit from the right counts twice."""
    def value(char: Column, i: Column) -> Column:
        doubled = char.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda acc, x: acc + x)
    return total % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})$"))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def candidates(docs: DataFrame, text: str = "text", out: str = "found") -> DataFrame:
    """Add the column ``out``: the candidate spans of each text with kind, start, end, value and the text before it.

    Offsets count code points from 0, the end exclusive.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    nothing = F.array().cast("array<string>")

    def where_possible(kind: str, parts: Column) -> Column:
        return F.when(body.contains(NEEDS[kind]), parts).otherwise(nothing) if kind in NEEDS else parts

    # a generator, so that each pattern runs once however often its result is used; most texts have no match of any kind
    matched = docs.select("*", F.inline(F.array(F.when(body.rlike("[@0-9]"), F.struct(*[
        x for kind, pattern in KINDS.items() for x in (
            where_possible(kind, F.regexp_extract_all(body, F.lit(pattern), F.lit(0))).alias(f"_{kind}_values"),
            where_possible(kind, F.when(body.rlike(pattern), F.split(body, pattern, -1)).otherwise(nothing)).alias(f"_{kind}_gaps"))])))))

    def spans(kind: str) -> Column:
        values, gaps = F.col(f"_{kind}_values"), F.col(f"_{kind}_gaps")
        starts = running_starts(F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.coalesce(F.length(value), F.lit(0))))
        found = F.transform(F.arrays_zip(values.alias("value"), F.slice(gaps, 1, F.size(values)).alias("gap"),
                                         F.slice(starts, 1, F.size(values)).alias("at")), lambda x: F.struct(
            F.lit(kind).alias("kind"), (x["at"] + F.length(x["gap"])).alias("start"),
            (x["at"] + F.length(x["gap"]) + F.length(x["value"])).alias("end"), x["value"].alias("value"),
            F.substring(x["gap"], -CONTEXT_CHARS, CONTEXT_CHARS).alias("context")))
        return F.when(F.size(values) > 0, F.filter(found, lambda x: _is_valid(kind, x["value"])))

    empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,context:string>>")
    all_spans = F.concat(*[F.coalesce(spans(kind), empty) for kind in KINDS])
    return matched.select(*[F.col(c) for c in docs.columns], all_spans.alias(out))


def votes(kind: Column, value: Column, context: Column) -> dict[str, Column]:
    """Each labeler's vote on a span: 1 for personal data, -1 against, 0 for no opinion."""
    form = (F.when(kind.isin(*BASE_KINDS), 1).when(value.rlike("^(?:[0-9a-f]{32,}|(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]).{20,})$"), 1)
            .when((kind == "number") & (F.length(value) == 16), 1).otherwise(-1))
    known = (F.when(kind.isin("card", "number"), F.when(value.rlike(ISSUERS), 1).otherwise(-1))
             .when(kind == "secret", F.when(value.rlike(KEY_FORMS), 1).otherwise(-1))
             .when(kind == "email", F.when(value.rlike(MAIL_ENDINGS), 1).otherwise(0))
             .when(kind == "ip", F.when(value.rlike(r"^(?:0|127|255)\."), -1).otherwise(1)).otherwise(0))
    said = F.when(context.rlike(CUES), 1).when(context.rlike("[0-9=/#-]\\s?$"), -1).otherwise(0)
    return {"form": form, "known": known, "said": said}


def estimate_reliability(counts: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Posterior of each vote pattern by expectation-maximisation; ``counts`` has one entry for each pattern.

    Each labeler has one distribution of votes for personal data and one for the rest.
    """
    belief = {votes: min(0.95, max(0.05, 0.5 + 0.3 * sum(votes))) for votes, _ in counts}
    for _ in range(rounds if counts else 0):
        weight = [sum(n * abs(1 - side - belief[v]) for v, n in counts) for side in (0, 1)]  # for, against
        chance = [[{vote: (1 + sum(n * abs(1 - side - belief[v]) for v, n in counts if v[i] == vote)) / (3 + weight[side])
                    for vote in (-1, 0, 1)} for i in range(len(counts[0][0]))] for side in (0, 1)]
        for v, _ in counts:
            of = [math.log(1 + weight[side]) + sum(math.log(chance[side][i][vote]) for i, vote in enumerate(v)) for side in (0, 1)]
            belief[v] = 1 / (1 + math.exp(max(-50.0, min(50.0, of[1] - of[0]))))
    return belief


def _features(x: Column) -> dict[str, Column]:
    """What the classifier sees of a span; few values each, so that spans can be counted by them."""
    digits = F.length(F.regexp_replace(x["value"], "[^0-9]", ""))
    return {
        **{f"is_{kind}": (x["kind"] == kind).cast("double") for kind in KINDS},
        "announced": x["context"].rlike(CUES).cast("double"),
        "after_sign": x["context"].rlike("[=:\"'+]\\s?$").cast("double"),
        "digits": F.round(digits / F.length(x["value"]) * 4) / 4,
        "length": F.least(F.floor(F.length(x["value"]) / 8), F.lit(8)).cast("double"),
    }


def train(spans: DataFrame) -> dict[str, float]:
    """Weights of the span classifier from a table of candidate spans in a column ``x``; empty without candidates.

    The corpus is counted by vote pattern and features, a table of bounded size.
    """
    ballot = votes(F.col("x.kind"), F.col("x.value"), F.col("x.context"))
    features = _features(F.col("x"))
    counted = spans.select(*[c.alias(n) for n, c in {**ballot, **features}.items()]).groupBy(*ballot, *features).count().cache()
    try:
        patterns = [(tuple(r)[:-1], r["n"]) for r in counted.groupBy(*ballot).agg(F.sum("count").alias("n")).collect()]
        belief = estimate_reliability(patterns)
        if not patterns:
            return {}
        spark = spans.sparkSession
        posterior = spark.createDataFrame([(*v, p) for v, p in belief.items()], [*ballot, "p"])
        both = counted.join(posterior, list(ballot)).select(*features, F.explode(F.array(
            F.struct(F.lit(1.0).alias("label"), (F.col("count") * F.col("p")).alias("weight")),
            F.struct(F.lit(0.0).alias("label"), (F.col("count") * (1 - F.col("p"))).alias("weight")))).alias("y")).select(*features, "y.*")
        rows = VectorAssembler(inputCols=list(features), outputCol="features").transform(both)
        model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=30, standardization=False).fit(rows)
        return {"": float(model.intercept), **dict(zip(features, map(float, model.coefficients), strict=True))}
    finally:
        counted.unpersist()


def find_private_data(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add ``spans``: the personal data of each text, by start and then by kind.

    A span has start, rank (place of its kind in KINDS), end and kind.  Base kinds
    always count; the classifier adds spans of the other kinds that don't overlap them.
    Null and empty texts have no spans.  A column already named ``spans`` is
    replaced.
    """
    found = candidates(docs.drop("spans"), text, out="_found")
    weights = train(found.select(F.explode("_found").alias("x")))

    def keep(x: Column) -> Column:
        score = reduce(lambda a, b: a + b, [F.lit(weights.get("", 0.0)), *[F.lit(weights.get(n, 0.0)) * c for n, c in _features(x).items()]])
        return score >= math.log(threshold / (1 - threshold))

    def as_span(x: Column) -> Column:
        rank = F.array_position(F.array(*map(F.lit, KINDS)), x["kind"]).cast("int")
        return F.struct(x["start"].alias("start"), rank.alias("rank"), x["end"].alias("end"), x["kind"].alias("kind"))

    base = F.filter("_found", lambda x: x["kind"].isin(*BASE_KINDS))
    added = F.filter("_found", lambda x: ~x["kind"].isin(*BASE_KINDS) & keep(x) & ~F.exists(
        base, lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])))
    spans = F.array_sort(F.transform(F.concat(base, added), as_span))
    return found.withColumn("spans", F.when(F.size("_found") > 0, spans).otherwise(
        F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>"))).drop("_found")


def mask(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Replace the spans of each text by their kind in brackets; overlapping spans become one."""
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")

    def join_overlap(acc: Column, x: Column) -> Column:
        last = F.element_at(acc, -1)
        wider = F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"), last["kind"].alias("kind"))
        new = F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))
        return F.when((F.size(acc) > 0) & (F.try_element_at(acc, F.lit(-1))["end"] > x["start"]),
                      F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(wider))).otherwise(F.concat(acc, F.array(new)))

    whole, merged = F.col(text), F.aggregate(spans, none, join_overlap)
    ends = F.concat(F.array(F.lit(0)), F.transform(merged, lambda x: x["end"]))
    parts = F.zip_with(merged, F.slice(ends, 1, F.size(merged)), lambda x, before: F.concat(
        F.substr(whole, before + 1, x["start"] - before), F.lit("["), F.upper(x["kind"]), F.lit("]")))
    rest = F.substr(whole, F.element_at(ends, -1) + 1)
    return docs.withColumn(text, F.when(F.size(spans) > 0, F.concat(F.array_join(parts, ""), rest)).otherwise(whole))
