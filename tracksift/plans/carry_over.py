"""Sessionize day by day, carrying open sessions from one step to the next.

Each step sees only its own dates' events and the state the previous step
left, yet the sessions it emits equal those of sessionizing the whole log
at once.  The state, written to shared storage after every step, is

- actors: every actor seen so far with its last session number and last
  event time, so numbering and the gap before a session continue exactly;
- open: partial aggregates of each actor's last session when it ended
  within `timeout` seconds of the step's end, so it may still continue;
- open_paths, open_templates: the distinct paths and templates of those
  open sessions, kept as rows so no session has to fit in one task.

A session is emitted once it can no longer grow: a later session of its
actor exists, or it ended more than `timeout` seconds before the step's
end.  After the last step every remaining open session is emitted too.
A restart resumes after the last step whose state was written completely.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksift.config import Settings
from tracksift.functions.parsing import utc_date
from tracksift.operators import sessions
from tracksift.operators.features import requests_per_minute
from tracksift.sources.storage import materialize, read_if_written

PARTIALS = ("n", "nref", "n4xx", "nhtml", "nasset", "gap_sum", "gap_cnt")


def _partials(sessionized: DataFrame) -> DataFrame:
    """Per (actor, local session): counts, extent and gap sums."""
    gap = F.col("gap_from_prev_request_sec")
    return sessionized.groupBy(sessions.actor_key().alias("_actor"), F.col("session_sequence").alias("lseq")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.unix_seconds("event_time")).alias("start_t"),
        F.max(F.unix_seconds("event_time")).alias("end_t"),
        F.count_if(F.col("referer").isNull()).alias("nref"),
        F.count_if(F.col("status_code").between(400, 499)).alias("n4xx"),
        F.count_if(~F.col("is_asset")).alias("nhtml"),
        F.count_if(F.col("is_asset")).alias("nasset"),
        F.coalesce(F.sum(gap), F.lit(0)).cast("double").alias("gap_sum"),
        F.count(gap).alias("gap_cnt"),
    )


@dataclass
class CarryState:
    actors: DataFrame
    open: DataFrame
    open_paths: DataFrame
    open_templates: DataFrame


def empty_state(spark: SparkSession) -> CarryState:
    actor = "struct<src_ip:string,user_agent:string>"
    return CarryState(
        actors=spark.createDataFrame([], f"_actor {actor}, last_seq bigint, last_t bigint"),
        open=spark.createDataFrame(
            [],
            f"_actor {actor}, seq bigint, n bigint, start_t bigint, end_t bigint, nref bigint, "
            "n4xx bigint, nhtml bigint, nasset bigint, gap_sum double, gap_cnt bigint",
        ),
        open_paths=spark.createDataFrame([], f"_actor {actor}, seq bigint, path string"),
        open_templates=spark.createDataFrame([], f"_actor {actor}, seq bigint, path_template string"),
    )


def features_from_partials(done: DataFrame, paths: DataFrame, templates: DataFrame) -> DataFrame:
    """Session feature rows from merged partial aggregates and distinct pairs."""
    up = paths.groupBy("_actor", "seq").agg(F.count(F.lit(1)).alias("unique_paths"))
    ut = templates.groupBy("_actor", "seq").agg(F.count(F.lit(1)).alias("unique_path_templates"))
    j = done.join(up, ["_actor", "seq"], "left").join(ut, ["_actor", "seq"], "left")
    ip, ua = F.col("_actor.src_ip"), F.col("_actor.user_agent")
    duration = F.col("end_t") - F.col("start_t")
    start_ts = F.timestamp_seconds("start_t")
    return j.select(
        sessions.session_id(ip, ua, F.col("seq")).alias("session_id"),
        utc_date(start_ts).alias("session_date"),
        ip.alias("src_ip"),
        ua.alias("user_agent"),
        start_ts.alias("session_start_ts"),
        F.col("n").cast("bigint").alias("request_count"),
        requests_per_minute(F.col("n"), duration).alias("requests_per_minute"),
        duration.cast("bigint").alias("session_duration_sec"),
        F.coalesce("unique_paths", F.lit(0)).cast("bigint").alias("unique_paths"),
        F.coalesce("unique_path_templates", F.lit(0)).cast("bigint").alias("unique_path_templates"),
        (F.col("nref") / F.col("n")).alias("missing_referer_ratio"),
        F.try_divide(F.col("nhtml").cast("double"), F.col("nasset")).alias("html_to_asset_ratio"),
        (F.col("n4xx") / F.col("n")).alias("status_4xx_ratio"),
        F.when(F.col("gap_cnt") > 0, F.col("gap_sum") / F.col("gap_cnt")).alias("mean_inter_request_gap"),
    )


def step(
    events: DataFrame, state: CarryState, step_end_t: int, settings: Settings = Settings()
) -> tuple[DataFrame, CarryState]:
    """Sessionize one step's events on top of the carried state.

    Returns the sessions that closed in this step (as feature rows) and the
    state for the next step.  `step_end_t` is the first second after the
    step's dates, in epoch seconds.
    """
    timeout = settings.session_timeout_seconds
    # The sessions and the state are written one by one, so what they share is stored.
    local = materialize(
        sessions.sessionize(events, settings).select(
            "src_ip", "user_agent", "session_sequence", "event_time", "referer", "status_code", "is_asset",
            "gap_from_prev_request_sec", "is_new_session", "path", "path_template",
        )
    )
    lp = materialize(_partials(local))
    firsts = lp.where(F.col("lseq") == 1).select("_actor", F.col("start_t").alias("first_t"))
    adj = firsts.join(state.actors, "_actor", "left").select(
        "_actor",
        (F.col("last_t").isNotNull() & (F.col("first_t") - F.col("last_t") <= timeout)).alias("cont"),
        F.coalesce("last_seq", F.lit(0)).alias("base"),
        (F.col("first_t") - F.col("last_t")).alias("first_gap"),
    )
    lp = lp.join(adj, "_actor")
    seq = (F.col("lseq") + F.col("base") - F.col("cont").cast("bigint")).alias("seq")
    add_gap = (F.col("lseq") == 1) & F.col("first_gap").isNotNull()
    new_parts = lp.select(
        "_actor",
        seq,
        "n",
        "start_t",
        "end_t",
        "nref",
        "n4xx",
        "nhtml",
        "nasset",
        (F.col("gap_sum") + F.when(add_gap, F.col("first_gap")).otherwise(0)).cast("double").alias("gap_sum"),
        (F.col("gap_cnt") + F.when(add_gap, 1).otherwise(0)).alias("gap_cnt"),
    )
    merged = materialize(new_parts.unionByName(state.open).groupBy("_actor", "seq").agg(
        *[F.sum(c).alias(c) for c in PARTIALS if c != "gap_sum"],
        F.sum("gap_sum").alias("gap_sum"),
        F.min("start_t").alias("start_t"),
        F.max("end_t").alias("end_t"),
    ))
    mapping = lp.select("_actor", "lseq", seq)
    ev = local.select(
        sessions.actor_key().alias("_actor"),
        F.col("session_sequence").alias("lseq"),
        "path",
        "path_template",
    ).join(mapping, ["_actor", "lseq"])
    paths = materialize(ev.select("_actor", "seq", "path").unionByName(state.open_paths).distinct())
    templates = materialize(ev.select("_actor", "seq", "path_template").unionByName(state.open_templates).distinct())

    actors = (
        merged.groupBy("_actor")
        .agg(F.max("seq").alias("last_seq"), F.max("end_t").alias("last_t"))
        .unionByName(state.actors)
        .groupBy("_actor")
        .agg(F.max("last_seq").alias("last_seq"), F.max("last_t").alias("last_t"))
    )
    last = actors.select("_actor", F.col("last_seq").alias("_last_seq"))
    tagged = merged.join(last, "_actor").withColumn(
        "_open", (F.col("seq") == F.col("_last_seq")) & (F.col("end_t") >= F.lit(step_end_t - timeout))
    ).drop("_last_seq")
    done = tagged.where(~F.col("_open")).drop("_open")
    still_open = tagged.where(F.col("_open")).drop("_open")
    keys = still_open.select("_actor", "seq")
    new_state = CarryState(
        actors=actors,
        open=still_open,
        open_paths=paths.join(keys, ["_actor", "seq"], "left_semi"),
        open_templates=templates.join(keys, ["_actor", "seq"], "left_semi"),
    )
    closed_keys = done.select("_actor", "seq")
    closed = features_from_partials(
        done,
        paths.join(closed_keys, ["_actor", "seq"], "left_semi"),
        templates.join(closed_keys, ["_actor", "seq"], "left_semi"),
    )
    return closed, new_state


def flush(state: CarryState) -> DataFrame:
    """Feature rows of every session still open after the last step."""
    return features_from_partials(state.open, state.open_paths, state.open_templates)


class CarryOverRun:
    """Runs steps over a date range with state and output in shared storage.

    Layout under `root`: state/<last date of step>/{actors,open,open_paths,
    open_templates}, sessions/step=<last date of step>/ and a progress table
    with one row per finished step.  A step's row is appended only after its
    sessions and state are written, so a stopped run resumes after the last
    finished step, whatever number of dates its steps take.
    """

    PARTS = ("actors", "open", "open_paths", "open_templates")

    def __init__(self, spark: SparkSession, root: str, settings: Settings = Settings()) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.settings = settings

    def _state_path(self, day: str, part: str) -> str:
        return f"{self.root}/state/{day}/{part}"

    def _load_state(self, day: str) -> CarryState:
        return CarryState(**{p: self.spark.read.parquet(self._state_path(day, p)) for p in self.PARTS})

    def _save_state(self, day: str, state: CarryState) -> CarryState:
        for p in self.PARTS:
            getattr(state, p).write.mode("overwrite").parquet(self._state_path(day, p))
        return self._load_state(day)

    def finished_steps(self) -> list[str]:
        """The last date of every finished step, in order."""
        return sorted(r.step for r in read_if_written(self.spark, f"{self.root}/progress", "step string").collect())

    def _mark_finished(self, day: str) -> None:
        self.spark.createDataFrame([(day,)], "step string").write.mode("append").parquet(
            f"{self.root}/progress"
        )

    def run(self, events: DataFrame, dates: list[str], days_per_step: int = 1) -> DataFrame:
        """Process `dates` in order, `days_per_step` at a time; return all sessions."""
        finished = self.finished_steps()
        state = self._load_state(finished[-1]) if finished else empty_state(self.spark)
        dates = [d for d in sorted(dates) if not finished or d > finished[-1]]
        for i in range(0, len(dates), days_per_step):
            chunk = dates[i : i + days_per_step]
            day_events = events.where(F.col("event_date").isin([F.lit(d).cast("date") for d in chunk]))
            end_t = int(
                dt.datetime.combine(
                    dt.date.fromisoformat(chunk[-1]) + dt.timedelta(days=1), dt.time(), dt.timezone.utc
                ).timestamp()
            )
            closed, state = step(day_events, state, end_t, self.settings)
            closed.write.mode("overwrite").parquet(f"{self.root}/sessions/step={chunk[-1]}")
            state = self._save_state(chunk[-1], state)
            self._mark_finished(chunk[-1])
        flush(state).write.mode("overwrite").parquet(f"{self.root}/sessions/step=final")
        # A step that was stopped half way may have left a folder under another last date.
        complete = [*self.finished_steps(), "final"]
        written = self.spark.read.parquet(f"{self.root}/sessions")
        return written.where(F.col("step").cast("string").isin(complete)).drop("step")
