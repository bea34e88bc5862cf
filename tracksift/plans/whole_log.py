"""The whole-log chain: lines -> events -> sessions -> features -> scores.

Each step is built when first used.  What the sessionizer reads is written to shared
storage at that moment, because it reads it twice; every other step stays lazy unless
a caller keeps it.  Scores need a fraction of the parsed events' columns (`requests`),
so the events themselves are only written for callers that use them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from tracksift import schemas
from tracksift.config import Settings
from tracksift.operators import enrich, features, parse, routing, rules, sessions
from tracksift.sources.storage import materialize
from tracksift.sources.tables import LogTables, spread


@dataclass
class WholeLog:
    """Lazily built datasets over all lines of the log."""

    tables: LogTables
    settings: Settings = Settings()

    def keep(self, *steps: str) -> WholeLog:
        """Write the named steps once, in the given order, for callers that read them more than once."""
        for step in steps:
            setattr(self, step, materialize(getattr(self, step)))
        return self

    def keep_requests(self, *columns: str) -> WholeLog:
        """Write the sessionized events once, with what features are made of and the named columns."""
        found = self.sessionized if {*columns} & {"event_order_in_session", *sessions.ORDER_COLUMNS[1:]} else self.session_requests
        self.session_requests = self.sessionized = materialize(found.select(*dict.fromkeys([*features.INPUT, *columns])))
        return self

    @cached_property
    def lines(self) -> DataFrame:
        return spread(self.tables.access_lines)

    @cached_property
    def routed_tags(self) -> DataFrame:
        return routing.route_lines(self.lines)

    @cached_property
    def tagged(self) -> DataFrame:
        return parse.tag_lines(self.lines)

    @cached_property
    def events(self) -> DataFrame:
        return parse.events(self.tagged, self.settings.template_families)

    @cached_property
    def stored_events(self) -> DataFrame:
        """Parsed events written once, for plans that read them more than once."""
        return materialize(self.events)

    @cached_property
    def rejects(self) -> DataFrame:
        return parse.rejects(self.tagged)

    @cached_property
    def sessionized(self) -> DataFrame:
        found = parse.with_derived(sessions.sessionize(parse.without_derived(self.stored_events), self.settings))
        return found.select(*schemas.names(schemas.SESSIONIZED_EVENTS))

    @cached_property
    def requests(self) -> DataFrame:
        """What sessions and features are made of, written once unless the events already are."""
        stored = vars(self).get("stored_events")
        return materialize(features.requests(self.events)) if stored is None else features.requests(stored)

    @cached_property
    def session_requests(self) -> DataFrame:
        """The requests with their sessions; those of the same second are in any order."""
        return sessions.sessionize(self.requests, self.settings)

    @cached_property
    def features(self) -> DataFrame:
        return features.session_features(self.session_requests, self.settings)

    @cached_property
    def lookup(self) -> DataFrame:
        return enrich.clean_hostname_lookup(self.tables.host_lookup)

    @cached_property
    def bot_domains(self) -> list[str]:
        return enrich.signature_patterns(self.tables.bot_signatures, "domain")

    @cached_property
    def bot_agents(self) -> list[str]:
        return enrich.signature_patterns(self.tables.bot_signatures, "agent")

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich.enrich_sessions(self.features, self.lookup, self.bot_domains, self.bot_agents)

    @cached_property
    def scored(self) -> DataFrame:
        return rules.score_sessions(
            self.enriched, self.settings.thresholds, self.settings.risk_bands
        )

    @cached_property
    def flagged(self) -> DataFrame:
        return rules.flagged(self.scored)
