"""Seven threshold rules, a score, a risk band, reasons and a context tag."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracksift import schemas
from tracksift.config import RiskBands, Thresholds
from tracksift.sources.storage import store

RISK_BANDS = ("high", "medium", "low", "benign")
CONTEXT_TAGS = ("known_bot_candidate", "unresolved_host", "no_context_signal")


@dataclass(frozen=True)
class Rule:
    """A rule fires when `feature op threshold`; a NULL feature never fires."""

    reason: str
    feature: str
    op: str  # ">=" or "<="
    threshold: float

    def fires(self) -> Column:
        c = F.col(self.feature)
        cond = c >= F.lit(self.threshold) if self.op == ">=" else c <= F.lit(self.threshold)
        return F.coalesce(cond, F.lit(False))


def default_rules(t: Thresholds = Thresholds()) -> list[Rule]:
    """The seven rules, in reason order."""
    return [
        Rule("high_requests_per_minute", "requests_per_minute", ">=", t.requests_per_minute),
        Rule("high_unique_paths", "unique_paths", ">=", t.unique_paths),
        Rule("high_unique_path_templates", "unique_path_templates", ">=", t.unique_path_templates),
        Rule("high_missing_referer_ratio", "missing_referer_ratio", ">=", t.missing_referer_ratio),
        Rule("high_html_to_asset_ratio", "html_to_asset_ratio", ">=", t.html_to_asset_ratio),
        Rule("high_4xx_ratio", "status_4xx_ratio", ">=", t.status_4xx_ratio),
        Rule("low_mean_inter_request_gap", "mean_inter_request_gap", "<=", t.mean_inter_request_gap),
    ]


def rule_score(rules: list[Rule]) -> Column:
    total = F.lit(0)
    for r in rules:
        total = total + r.fires().cast("int")
    return total.cast("int")


def top_reasons(rules: list[Rule]) -> Column:
    """Names of the fired rules in rule order; an empty array when none fire."""
    return F.array_compact(F.array(*[F.when(r.fires(), F.lit(r.reason)) for r in rules]))


def risk_band(score: Column, bands: RiskBands = RiskBands()) -> Column:
    return (
        F.when(score >= bands.high, F.lit("high"))
        .when(score >= bands.medium, F.lit("medium"))
        .when(score >= bands.low, F.lit("low"))
        .otherwise(F.lit("benign"))
    )


def context_tag() -> Column:
    """Known-bot context first, then an unresolved host; never affects the score."""
    return (
        F.when(F.col("is_known_bot_domain") | F.col("is_known_bot_ua"), F.lit("known_bot_candidate"))
        .when(F.col("hostname").isNull(), F.lit("unresolved_host"))
        .otherwise(F.lit("no_context_signal"))
    )


def score_sessions(
    enriched: DataFrame,
    thresholds: Thresholds = Thresholds(),
    bands: RiskBands = RiskBands(),
    extra_keys: tuple[str, ...] = (),
) -> DataFrame:
    """Score every session, benign ones included: one projection, no shuffle."""
    rules = default_rules(thresholds)
    score = rule_score(rules)
    base = [c for c in schemas.names(schemas.SCORED_SESSIONS)[:17]]
    return enriched.select(
        *extra_keys,
        *base,
        context_tag().alias("context_tag"),
        score.alias("rule_score"),
        risk_band(score, bands).alias("risk_band"),
        top_reasons(rules).alias("top_reasons"),
    )


def flagged(scored: DataFrame) -> DataFrame:
    """Sessions that are not benign."""
    return scored.where(F.col("risk_band") != "benign")


def fit_thresholds(features: DataFrame, one_in: int = 20, parts: int = 200) -> Thresholds:
    """Thresholds at which each rule fires for as many sessions as it can, but at most one in `one_in`.

    A threshold is one of the values that its feature takes; where even the most
    extreme value is too common, the rule never fires.  Values are counted, then
    cut into ranges with about equally many values each.  Only the range in which
    a rule reaches its limit is looked at value by value.
    """
    rules = default_rules()
    limit = features.count() // one_in
    # Turned so that larger always means more suspicious.
    turned = [F.col(r.feature).cast("double") * (1 if r.op == ">=" else -1) for r in rules]
    values = store(
        features.select(F.posexplode(F.array(*turned)).alias("rule", "value")).where("value is not null")
        .groupBy("rule", "value").agg(F.count(F.lit(1)).alias("n")), "feature-values",
    )
    edges = values.groupBy("rule").agg(F.percentile_approx("value", [i / parts for i in range(parts + 1)], 100 * parts).alias("edges"))
    values = values.join(F.broadcast(edges), "rule").select(
        "rule", "value", "n", F.size(F.filter("edges", lambda e: e <= F.col("value"))).alias("part")
    )
    above = Window.partitionBy("rule").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = values.groupBy("rule", "part").agg(F.sum("n").alias("all"), F.min("value").alias("least")).withColumn(
        "above", F.coalesce(F.sum("all").over(above), F.lit(0))
    )
    whole = ranges.where(F.col("above") + F.col("all") <= limit).select("rule", F.col("least").alias("value"))
    cut = ranges.where((F.col("above") <= limit) & (F.col("above") + F.col("all") > limit)).select("rule", "part", "above")
    from_top = Window.partitionBy("rule").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, 0)
    within = (
        values.join(F.broadcast(cut), ["rule", "part"]).withColumn("fires", F.col("above") + F.sum("n").over(from_top))
        .where(F.col("fires") <= limit).select("rule", "value")
    )
    found = dict(whole.unionByName(within).groupBy("rule").agg(F.min("value")).collect())  # one row for each rule
    fitted = [found.get(i, float("inf")) * (1 if r.op == ">=" else -1) for i, r in enumerate(rules)]
    return Thresholds(**{f.name: value for f, value in zip(fields(Thresholds), fitted)})
