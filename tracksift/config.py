"""Settings for the log jobs, as frozen dataclasses.

Defaults follow the behaviour the jobs are meant to reproduce: a 30 minute
session timeout, seven rule thresholds and three minimum scores for the risk
bands.  Rules and asset classes are data; the operators compile them into
column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Thresholds:
    """Inclusive thresholds of the seven detection rules."""

    requests_per_minute: float = 30.0
    unique_paths: int = 20
    unique_path_templates: int = 20
    missing_referer_ratio: float = 0.8
    html_to_asset_ratio: float = 3.0
    status_4xx_ratio: float = 0.3
    mean_inter_request_gap: float = 2.0


@dataclass(frozen=True)
class RiskBands:
    """Minimum rule score for each risk band; below `low` is benign."""

    high: int = 4
    medium: int = 2
    low: int = 1


# Site-specific endpoint families: a template that starts with the prefix is
# collapsed to the prefix plus the placeholder.
DEFAULT_TEMPLATE_FAMILIES: tuple[tuple[str, str], ...] = (
    ("/filter/", "{filter_expr}"),
    ("/m/filter/", "{filter_expr}"),
    ("/product/", "{product_detail}"),
    ("/m/product/", "{product_detail}"),
)


@dataclass(frozen=True)
class Settings:
    """Tunable behaviour of the log jobs.

    session_timeout_seconds: a gap above this starts a new session.
    bucket_seconds: width of the time buckets that split each actor's events
        for sessionization; must not exceed the timeout.  Smaller buckets
        spread a very busy actor over more tasks; wider ones make fewer rows
        to stitch and keep a session's requests together in the same files.
    gap_scope: "actor" keeps the idle time before a session in its mean gap;
        "session" uses only gaps between requests of the same session.
    events_per_date: a date run sessionizes only this many of its date's first
        events, for a trial on a small machine; None takes all.
    """

    session_timeout_seconds: int = 1800
    bucket_seconds: int = 600
    thresholds: Thresholds = field(default_factory=Thresholds)
    risk_bands: RiskBands = field(default_factory=RiskBands)
    template_families: tuple[tuple[str, str], ...] = DEFAULT_TEMPLATE_FAMILIES
    gap_scope: str = "actor"
    events_per_date: int | None = None

    def __post_init__(self) -> None:
        if self.session_timeout_seconds <= 0:
            raise ValueError("session_timeout_seconds must be positive")
        if not 0 < self.bucket_seconds <= self.session_timeout_seconds:
            raise ValueError("bucket_seconds must be in (0, session_timeout_seconds]")
        if self.gap_scope not in ("actor", "session"):
            raise ValueError("gap_scope must be 'actor' or 'session'")
        if self.events_per_date is not None and self.events_per_date <= 0:
            raise ValueError("events_per_date must be positive")
