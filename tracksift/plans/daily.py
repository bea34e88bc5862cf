"""Daily, multi-date and replayed runs over date-partitioned datasets.

A run processes a set of process dates in one plan per stage.  Each stage
reads what the previous stage wrote for those dates and replaces exactly
those dates of its own dataset, so a run never touches other dates and
running it twice leaves what one clean run leaves.  Results match separate
daily runs: sessions restart in every run, each date looks back only into
the last `timeout` seconds of the day before, and a session is kept by the
run of the date it starts on.

After the stages, an audit computes the run metrics from the written
datasets, applies the checks and writes one JSON manifest per date.  The
verdict never blocks or alters published data; a failing stage stops the
later stages, marks the run failed, and the manifest is still written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksift.config import Settings
from tracksift.functions.parsing import packed, parse_log_time, time_token
from tracksift.operators import enrich, features, parse, quality, routing, rules, sessions, summaries
from tracksift.sources import datasets as D
from tracksift.sources.datasets import Layout, read, replace_all, replace_dates
from tracksift.sources.storage import materialize
from tracksift.sources.tables import read_log_text, read_lookup_csv, spread

STAGES = (
    "parse",
    "sessionize",
    "features",
    "enrich",
    "detect",
    "abuse_summary",
    "parse_failure_summary",
)


def date_range(start: str, end: str) -> list[str]:
    """Every date from start to end inclusive, as ISO strings."""
    a, b = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    if b < a:
        raise ValueError("end date is before start date")
    return [(a + dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


def _in(col: str, dates: list[str]) -> Column:
    return F.col(col).isin([F.lit(d).cast("date") for d in dates])


def prepare_raw_partitions(
    spark: SparkSession, lines: DataFrame, layout: Layout, dates: list[str] | None = None
) -> None:
    """Route every log line to its UTC date and rebuild the raw datasets:
    routed lines partitioned by dt, rejected lines unpartitioned.  Routing
    is one light regex per line, so each write scans and routes the lines
    itself; checkpointing the tags would write every line once more.  With
    `dates`, only those routed partitions are written (every line is still
    routed, since its date is known only after)."""
    tagged = routing.route_lines(spread(lines))
    routed = routing.routed(tagged)
    if dates is not None:
        routed = routed.where(_in("dt", dates))
    replace_all(routed, layout, D.RAW_LOGS)
    replace_all(routing.rejected(tagged).hint("rebalance"), layout, D.QUARANTINED_RAW_LINES)


@dataclass
class RunOutcome:
    dates: list[str]
    status: str = "success"
    error_message: str | None = None
    failed_stage: str | None = None
    started_at: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc))
    completed_at: dt.datetime | None = None

    @property
    def completed(self) -> bool:
        return self.status == "success"

    def require_success(self) -> None:
        """Raise with the failed stage's message; the manifest is written by then."""
        if self.status != "success":
            raise RuntimeError(self.error_message)


def require_all(outcomes: list[RunOutcome]) -> None:
    """Raise if any run failed, naming its dates; all manifests are written by then."""
    failed = [o for o in outcomes if not o.completed]
    if failed:
        dates = ", ".join(d for o in failed for d in o.dates)
        raise RuntimeError(f"failed dates: {dates} ({failed[0].error_message})")


class DailyRunner:
    """Runs the daily stages for a set of dates over one dataset layout."""

    def __init__(
        self,
        spark: SparkSession,
        layout: Layout,
        host_lookup: DataFrame,
        bot_signatures: DataFrame,
        settings: Settings = Settings(),
    ) -> None:
        self.spark = spark
        self.layout = layout
        self.host_lookup = host_lookup
        self.bot_signatures = bot_signatures
        self.settings = settings
        self.failed_dates: set[str] = set()

    # -- stages ---------------------------------------------------------

    def parse(self, dates: list[str]) -> None:
        """Write the events and the rejects of `dates`.

        Each write checks the routed lines itself: they are a fraction of the
        size of checked fields, which would have to be stored for both.
        """
        tagged = parse.tag_lines(spread(read(self.spark, self.layout, D.RAW_LOGS, dates)))
        events = parse.events(tagged, self.settings.template_families)
        replace_dates(self.spark, events, self.layout, D.NORMALIZED_EVENTS, dates, gather=False)
        rejects = parse.rejects(tagged, keep=("dt",)).withColumnRenamed("dt", "process_date")
        replace_dates(self.spark, rejects, self.layout, D.QUARANTINED_RAW_EVENTS, dates)

    def _events_with_lookback(self, dates: list[str]) -> DataFrame:
        """Written events of `dates` and of the last `timeout` seconds before each of them.

        Only that stretch of a look-back day is read.  A day that was never
        written is parsed from its routed lines instead, again only the lines
        of that stretch, so a date run alone still sees the evening before;
        one whose own run failed before it published events has none.
        """
        timeout = self.settings.session_timeout_seconds
        before = sorted({_shift(d, -1) for d in dates} - set(dates))
        events = read(self.spark, self.layout, D.NORMALIZED_EVENTS, dates)
        if not before:
            return events
        earlier = read(self.spark, self.layout, D.NORMALIZED_EVENTS, before)
        present = {str(r[0]) for r in earlier.select("event_date").distinct().collect()}
        # Plain comparisons with the time, which reach the scan.
        ends = [_midnight(_shift(day, 1)) for day in before]
        at = lambda second: F.timestamp_seconds(F.lit(second))
        evenings = [(F.col("event_time") >= at(end - timeout)) & (F.col("event_time") < at(end)) for end in ends]
        events = events.unionByName(earlier.where(reduce(Column.__or__, evenings)))
        missing = [d for d in before if d not in present and d not in self.failed_dates]
        if not missing:
            return events
        second = F.unix_seconds(parse_log_time(time_token(F.col("raw_line")))) % 86400
        evening = read(self.spark, self.layout, D.RAW_LOGS, missing).where(second >= 86400 - timeout)
        fresh = parse.events(parse.tag_lines(spread(evening)), self.settings.template_families)
        return events.unionByName(materialize(fresh.where(_in("event_date", missing))))

    def sessionize(self, dates: list[str]) -> None:
        replace_dates(
            self.spark, self.sessionized_for(dates), self.layout, D.SESSIONIZED_EVENTS, dates, gather=False
        )

    def sessionized_for(self, dates: list[str]) -> DataFrame:
        """Sessionized events of each date as its own run would produce them.

        Every event belongs to the run of its own date and, when it falls in
        the last `timeout` seconds of its day, also to the next day's run;
        the run date joins the actor key, so all runs share one plan.
        """
        timeout = self.settings.session_timeout_seconds
        ev = self._events_with_lookback(dates)
        next_day = F.date_add("event_date", 1)
        next_start = F.unix_date(next_day).cast("bigint") * 86400
        in_run = F.col("event_date").isin([F.lit(d).cast("date") for d in dates])
        next_in_run = next_day.isin([F.lit(d).cast("date") for d in dates])
        carried = next_in_run & (F.unix_seconds("event_time") >= next_start - timeout)
        runs = ev.withColumn(
            "run_date",
            F.explode(
                F.array_compact(
                    F.array(F.when(in_run, F.col("event_date")), F.when(carried, next_day))
                )
            ),
        )
        if self.settings.events_per_date is not None:  # the look-back stays whole
            own = F.col("run_date") == F.col("event_date")
            runs = sessions.first_events(runs.where(own), self.settings.events_per_date).unionByName(runs.where(~own))
        moved = parse.without_derived(runs)
        return parse.with_derived(
            sessions.sessionize(moved, self.settings, extra_keys=("run_date",), start_key="run_date").drop("run_date")
        )

    def features(self, dates: list[str]) -> None:
        ev = read(self.spark, self.layout, D.SESSIONIZED_EVENTS, dates)
        out = features.session_features(ev, self.settings)
        replace_dates(self.spark, out, self.layout, D.SESSION_FEATURES, dates, gather=False)

    def enrich(self, dates: list[str]) -> None:
        feats = read(self.spark, self.layout, D.SESSION_FEATURES, dates)
        out = enrich.enrich_sessions(
            feats,
            enrich.clean_hostname_lookup(self.host_lookup),
            enrich.signature_patterns(self.bot_signatures, "domain"),
            enrich.signature_patterns(self.bot_signatures, "agent"),
        )
        replace_dates(self.spark, out, self.layout, D.SESSION_FEATURES_ENRICHED, dates, gather=False)

    def detect(self, dates: list[str]) -> None:
        enriched = read(self.spark, self.layout, D.SESSION_FEATURES_ENRICHED, dates)
        out = rules.score_sessions(enriched, self.settings.thresholds, self.settings.risk_bands)
        replace_dates(self.spark, out, self.layout, D.SUSPICIOUS_SESSIONS, dates, gather=False)

    def abuse_summary(self, dates: list[str]) -> None:
        scored = read(self.spark, self.layout, D.SUSPICIOUS_SESSIONS, dates)
        out = summaries.abuse_summary(rules.flagged(scored))
        replace_dates(self.spark, out, self.layout, D.DAILY_ABUSE_SUMMARY, dates)

    def parse_failure_summary(self, dates: list[str]) -> None:
        rej = read(self.spark, self.layout, D.QUARANTINED_RAW_EVENTS, dates)
        out = summaries.parse_failure_summary(rej)
        replace_dates(self.spark, out, self.layout, D.PARSE_FAILURE_SUMMARY, dates)

    # -- audit ----------------------------------------------------------

    def metrics(self, dates: list[str]) -> DataFrame:
        """One row per date with the 33 run metrics, from the written data."""
        return run_metrics(self.spark, self.layout, dates)

    def manifest(self, outcome: RunOutcome, verdicts: DataFrame | None) -> DataFrame:
        """One manifest row per date: run identity, status, timing, verdict, metrics."""
        started = outcome.started_at
        completed = outcome.completed_at or started
        dates = self.spark.createDataFrame(
            [(d,) for d in outcome.dates], "process_date string"
        ).select(F.col("process_date").cast("date"))
        if verdicts is None:
            base = dates.select(
                "process_date",
                F.lit(False).alias("dq_passed"),
                F.array().cast("array<string>").alias("validation_errors"),
                F.array().cast("array<string>").alias("validation_warnings"),
            )
        else:
            base = dates.join(verdicts, "process_date", "left")
        failed_dq = ~F.coalesce(F.col("dq_passed"), F.lit(False))
        status = F.when(
            F.lit(outcome.status == "failed") | failed_dq, F.lit("failed")
        ).otherwise(F.lit("success"))
        message = F.lit(outcome.error_message) if outcome.error_message else F.when(
            failed_dq, F.lit("run-level validation failed")
        )
        out = base.select(
            F.concat(F.col("process_date").cast("string"), F.lit("__"), F.lit(started.isoformat())).alias("run_id"),
            "process_date",
            status.alias("status"),
            F.lit(started).cast("timestamp").alias("started_at"),
            F.lit(completed).cast("timestamp").alias("completed_at"),
            F.lit(int((completed - started).total_seconds())).cast("bigint").alias("duration_sec"),
            F.coalesce(F.col("dq_passed"), F.lit(False)).alias("dq_passed"),
            F.array_join(F.coalesce("validation_errors", F.array()), ",").alias("validation_errors"),
            F.array_join(F.coalesce("validation_warnings", F.array()), ",").alias("validation_warnings"),
            F.coalesce(message, F.lit("")).alias("error_message"),
            *[
                (F.col(m) if m in base.columns else F.lit(None)).cast(
                    D.MANIFEST_SCHEMA[m].dataType
                ).alias(m)
                for m in quality.RUN_METRICS
            ],
        )
        return out

    def audit(self, outcome: RunOutcome) -> DataFrame:
        """Collect metrics, apply the checks and write the manifests."""
        verdicts = None
        try:
            verdicts = quality.validate(self.metrics(outcome.dates))
            verdicts = materialize(verdicts)
        except Exception as exc:
            if outcome.status == "success":
                outcome.status = "failed"
                outcome.error_message = f"metrics/validation failed: {exc}"
            verdicts = None
        manifest = self.manifest(outcome, verdicts)
        replace_dates(self.spark, manifest, self.layout, D.MANIFESTS, outcome.dates)
        return manifest

    # -- runs -----------------------------------------------------------

    def publish(self, dates: list[str]) -> RunOutcome:
        """Run every stage for `dates`; the audit is left to the caller."""
        outcome = RunOutcome(dates=sorted(dates))
        for stage in STAGES:
            try:
                getattr(self, stage)(outcome.dates)
            except Exception as exc:
                outcome.status = "failed"
                outcome.failed_stage = stage
                outcome.error_message = f"{stage} failed: {exc}"
                break
        outcome.completed_at = dt.datetime.now(dt.timezone.utc)
        return outcome

    def run(self, dates: list[str]) -> RunOutcome:
        """Run every stage for `dates`, then the audit."""
        outcome = self.publish(dates)
        self.audit(outcome)
        return outcome

    def _readable(self, dates: list[str]) -> bool:
        """Whether the files with the routed lines of `dates` can be opened; a count reads no line."""
        try:
            read(self.spark, self.layout, D.RAW_LOGS, dates).count()
        except Exception:  # the run of these dates reports it
            return False
        return True

    def run_range(self, dates: list[str]) -> list[RunOutcome]:
        """Run all dates in one plan per stage; a date that fails doesn't stop the others.

        Dates whose files can't be read run by themselves, before the others, which
        may look back on them.  A range that fails for another reason is run again
        as two halves, the earlier first, so that only the dates at fault stay
        unpublished after few more runs.
        """
        if len(dates) > 1 and not self._readable(dates):
            damaged = [d for d in sorted(dates) if not self._readable([d])]
            others = [d for d in sorted(dates) if d not in damaged]
            if damaged and others:
                outcomes = [self.run_range([d])[0] for d in damaged] + self.run_range(others)
                return sorted(outcomes, key=lambda outcome: outcome.dates)
        outcome = self.run(dates)
        if outcome.completed:
            return [outcome]
        if len(dates) == 1:
            self.failed_dates.update(dates)
            return [outcome]
        dates, middle = sorted(dates), len(dates) // 2
        return self.run_range(dates[:middle]) + self.run_range(dates[middle:])

    def replay(self, date: str) -> DataFrame:
        """Run one date again over whatever earlier runs left; returns its scored sessions.

        Every dataset then holds for the date what one clean run writes.
        """
        self.run([date]).require_success()
        return self.scored([date])

    def scored(self, dates: list[str]) -> DataFrame:
        return read(self.spark, self.layout, D.SUSPICIOUS_SESSIONS, dates)


def publish_log_files(
    spark: SparkSession,
    log_path: str,
    lookup_csv: str,
    bot_signatures: DataFrame,
    layout: Layout,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish every dataset for every date that a folder of log text files holds.

    The hostname lookup is a CSV file with a header.  Returns the scored
    sessions of all dates.
    """
    prepare_raw_partitions(spark, read_log_text(spark, log_path), layout)
    days = read(spark, layout, D.RAW_LOGS).select("dt").distinct().collect()
    dates = sorted(str(day) for (day,) in days)
    runner = DailyRunner(spark, layout, read_lookup_csv(spark, lookup_csv), bot_signatures, settings)
    if dates:
        require_all(runner.run_range(dates))
    return runner.scored(dates)


def _midnight(day: str) -> int:
    """Epoch second at which a date starts in UTC."""
    return (dt.date.fromisoformat(day) - dt.date(1970, 1, 1)).days * 86400


def _shift(day: str, days: int) -> str:
    return (dt.date.fromisoformat(day) + dt.timedelta(days=days)).isoformat()


def _per_date(df: DataFrame, date_col: str, *aggs: Column) -> DataFrame:
    return df.groupBy(F.col(date_col).alias("process_date")).agg(*aggs)


def _dups(key: str) -> Column:
    return F.count(F.lit(1)) - F.count_distinct(packed(F.col(key)))


def run_metrics(spark: SparkSession, layout: Layout, dates: list[str]) -> DataFrame:
    """The 33 run metrics per date, one aggregate per dataset.

    Volumes, duplicates, NULLs, out-of-range values and invalid values are
    counted on what the stages wrote.  quarantined_raw_lines counts every
    routing reject, which carries no date.  A missing dataset counts 0.
    """
    cnt = F.count(F.lit(1))
    parts = [
        _per_date(read(spark, layout, D.RAW_LOGS, dates), "dt", cnt.alias("raw_partition_rows")),
        _per_date(
            read(spark, layout, D.NORMALIZED_EVENTS, dates),
            "event_date",
            cnt.alias("normalized_rows"),
            # Equal lines have equal times, so within a second 64 bits of a fingerprint tell lines apart.
            (cnt - F.count_distinct(F.struct("event_time", F.xxhash64("line_hash")))).alias("normalized_duplicate_rows"),
            *[
                F.count_if(F.col(c).isNull()).alias(f"normalized_null_{c}_rows")
                for c in ("event_time", "src_ip", "method", "path")
            ],
        ),
        _per_date(
            read(spark, layout, D.QUARANTINED_RAW_EVENTS, dates),
            "process_date",
            cnt.alias("parse_error_raw_events"),
        ),
        _per_date(
            read(spark, layout, D.PARSE_FAILURE_SUMMARY, dates),
            "process_date",
            F.count_distinct("error_type").alias("parse_error_type_count"),
        ),
        _per_date(
            read(spark, layout, D.SESSIONIZED_EVENTS, dates),
            "session_date",
            cnt.alias("sessionized_rows"),
            F.count_if(F.col("session_id").isNull()).alias("sessionized_null_session_id_rows"),
        ),
        _per_date(
            read(spark, layout, D.SESSION_FEATURES, dates),
            "session_date",
            cnt.alias("session_feature_rows"),
            _dups("session_id").alias("session_feature_duplicate_rows"),
            *[
                F.count_if(quality.out_of_range(c, lo, hi)).alias(m)
                for m, c, lo, hi in quality.RANGE_METRICS
            ],
        ),
        _per_date(
            read(spark, layout, D.SESSION_FEATURES_ENRICHED, dates),
            "session_date",
            cnt.alias("session_feature_enriched_rows"),
            _dups("session_id").alias("session_feature_enriched_duplicate_rows"),
        ),
        _per_date(
            read(spark, layout, D.SUSPICIOUS_SESSIONS, dates),
            "session_date",
            cnt.alias("suspicious_session_rows"),
            _dups("session_id").alias("suspicious_duplicate_rows"),
            F.count_if(F.col("risk_band") != "benign").alias("flagged_session_rows"),
            F.bround(
                F.lit(100.0)
                * F.count_if(F.col("risk_band") != "benign")
                / F.greatest(cnt, F.lit(1)),
                2,
            ).alias("non_benign_ratio_pct"),
            *[F.count_if(F.col("risk_band") == b).alias(f"{b}_risk_rows") for b in ("high", "medium", "low")],
            F.count_if(F.col("risk_band") == "benign").alias("benign_rows"),
            F.count_if(~F.col("risk_band").isin(*rules.RISK_BANDS)).alias("invalid_risk_band_rows"),
            F.count_if(~F.col("context_tag").isin(*rules.CONTEXT_TAGS)).alias("invalid_context_tag_rows"),
        ),
        _per_date(
            read(spark, layout, D.DAILY_ABUSE_SUMMARY, dates),
            "event_date",
            cnt.alias("summary_rows"),
        ),
    ]
    quarantined = read(spark, layout, D.QUARANTINED_RAW_LINES).agg(cnt.alias("n")).scalar()
    out = spark.createDataFrame([(d,) for d in dates], "process_date string").select(
        F.col("process_date").cast("date"), quarantined.alias("quarantined_raw_lines")
    )
    for part in parts:
        out = out.join(part, "process_date", "left")
    return out.select(
        "process_date",
        *[
            F.coalesce(F.col(m), F.lit(0)).cast(D.MANIFEST_SCHEMA[m].dataType).alias(m)
            if m != "non_benign_ratio_pct"
            else F.coalesce(F.col(m), F.lit(0.0)).alias(m)
            for m in quality.RUN_METRICS
        ],
    )


__all__ = ["DailyRunner", "date_range", "prepare_raw_partitions", "run_metrics"]
