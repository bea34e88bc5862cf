"""tracksift: web access-log analytics and explainable bot detection on Spark.

The library turns raw access-log lines into typed request events, rebuilds
visitor sessions, computes behavioural features per session, scores each
session with configurable threshold rules that say why it looks automated,
adds hostname and user-agent context, and publishes daily summaries, analyst
reports and data-quality verdicts.  Every operator is a DataFrame transform
built from Spark's own functions, so Catalyst plans and distributes the work.
"""

from tracksift.config import RiskBands, Settings, Thresholds

__all__ = ["RiskBands", "Settings", "Thresholds"]
