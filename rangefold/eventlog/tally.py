"""Running event counts by event type."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.functions import count

from rangefold.plans.model import Changes, Increment, Model, counter_table


@dataclass(frozen=True)
class EventTally(Model):
    """Event counts used to reconcile other models and detect new types without scanning the log."""

    table = counter_table("event_tally", {"event_type": "string"}, {"events": "bigint"})
    reads_stored = False

    def changes(self, increment: Increment) -> Changes:
        events = increment.rows if increment.digest is None else increment.digest
        counts = events.groupBy("event_type").agg(count("*").alias("events"))
        return Changes(added={self.table: counts})
