"""Check stored view counts against the log, and put right what has drifted."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rangefold.operators.merge import apply_repairs, differences
from rangefold.scratch import pin
from rangefold.sources.store import Store
from rangefold.views.counts import VIEW_COUNTS, daily_counts


def repair_counts(store: Store, views: DataFrame) -> DataFrame:
    """Make the stored counts equal those of `views`, and return the keys that had to change.

    For a job, pass `job.store` and the log up to its cursor. The repaired table is read back and
    compared once more before it is committed.
    """
    key, stored = VIEW_COUNTS.key, store.latest()
    counts = stored.read(VIEW_COUNTS)
    truth = pin(daily_counts(views))
    repairs = pin(differences(counts, truth, key))
    repaired = stored.replacing(
        store.write_all({VIEW_COUNTS: apply_repairs(counts, repairs, key)})
    )
    if not differences(repaired.read(VIEW_COUNTS), truth, key).isEmpty():
        raise RuntimeError(
            "the repaired counts still differ from the log; nothing was committed"
        )
    repaired.commit()
    return repairs
