"""Validate envelopes from external producers and append the valid ones to the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, expr, isnull, lower, when, xxhash64

from rangefold.eventlog.events import PUBLISH_ORDER
from rangefold.functions.payload import is_json, is_uuid
from rangefold.operators.constraints import any_null
from rangefold.operators.joins import salted_join
from rangefold.operators.merge import classify_inserts
from rangefold.operators.prefilter import prefilter
from rangefold.plans.model import counter_table
from rangefold.scratch import cache_in_scope, materialize, working_scope
from rangefold.sources.log import RangeStats, event_log
from rangefold.sources.store import Table
from rangefold.sources.stored_log import StoredLog, create_working_copy
from rangefold.sources.tables import SCHEMAS, conform_to_schema, read_table, union_all
from rangefold.streaming.position import StreamPosition

REQUIRED_EVENT_COLUMNS = ("event_id", "event_type", "data", "created_at")

REJECTED_EVENTS = Table(
    "refused", f"{SCHEMAS['incoming_events']}, outcome string", PUBLISH_ORDER
)
# `content` is a hash of the whole envelope; `attempt` is a hash of all envelopes in its transaction.
RECEIPTS = Table(
    "receipts",
    "txn_id bigint, step int, outcome string, id bigint, content bigint, attempt bigint",
    PUBLISH_ORDER,
)
DELIVERY_COUNTS = counter_table(
    "deliveries", {"event_id": "string"}, {"deliveries": "bigint"}
)


def normalise_event_ids(envelopes: DataFrame) -> DataFrame:
    """Lowercase `event_id` for storage in the log, since UUIDs are case-insensitive."""
    return envelopes.withColumn("event_id", lower("event_id"))


def validate_envelopes(envelopes: DataFrame) -> DataFrame:
    """Normalise envelopes and record the first row-level validation error, if any, in `fault`."""
    is_valid_json = is_json("data") & (isnull("metadata") | is_json("metadata"))
    error_code = (
        when(any_null(REQUIRED_EVENT_COLUMNS), "missing")
        .when(~is_uuid("event_id"), "bad_uuid")
        .when(~is_valid_json, "bad_json")
    )
    return normalise_event_ids(envelopes).withColumn("fault", error_code)


def validate_transactions(envelopes: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Replace each envelope's `fault` with its `outcome`.

    The outcome is the row's validation error, 'stored' or 'repeated' for a duplicate UUID,
    'rolled_back' if another row in its transaction has any of those, and otherwise 'appended'.
    """
    classified = classify_inserts(envelopes, stored_events, ["event_id"], PUBLISH_ORDER)
    error_code = expr("coalesce(fault, nullif(outcome, 'inserted'))")
    validated = materialize(classified.withColumn("fault", error_code))
    failed_txns = validated.filter("fault IS NOT NULL").selectExpr(
        "txn_id", "'rolled_back' AS fate"
    )
    return (
        salted_join(
            validated,
            failed_txns.distinct(),
            ["txn_id"],
            spread_by=["step"],
            how="left",
        )
        .withColumn("outcome", expr("coalesce(fault, fate, 'appended')"))
        .drop("fault", "fate")
    )


def _get_unprocessed_envelopes(envelopes: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return distinct rows from new or changed transactions, excluding rows already appended."""
    # xxhash64 ignores nulls, so include a null indicator for each column.
    content_hash = xxhash64(*envelopes.columns, *map(isnull, envelopes.columns))
    hashed = materialize(envelopes.distinct().withColumn("content", content_hash))
    row_count = hashed.count()
    receipts = cache_in_scope(prefilter(receipts, hashed.select("txn_id"), row_count))
    attempts = hashed.groupBy("txn_id").agg(bit_xor("content").alias("attempt"))
    processed_attempts = receipts.select("txn_id", "attempt").distinct()
    new_attempts = attempts.join(
        processed_attempts, processed_attempts.columns, "left_anti"
    )
    pending = salted_join(
        hashed, new_attempts, ["txn_id"], spread_by=["step"], row_count=row_count
    )
    appended = receipts.filter("outcome = 'appended'")
    return pending.join(appended, [*PUBLISH_ORDER, "content"], "left_anti")


def append_transactions(log: StoredLog, envelopes: DataFrame) -> RangeStats:
    """Append each transaction atomically. `envelopes` must contain complete transactions.

    The log, rejected envelopes and per-row receipts are committed together. Unchanged transactions
    are skipped, so redelivering a batch is idempotent. If a transaction has a row modified, added
    or removed, all of its rows that are not yet in the log are revalidated.
    """
    snapshot = log.store.latest()
    with working_scope():
        validated = materialize(
            validate_envelopes(
                _get_unprocessed_envelopes(envelopes, snapshot.read(RECEIPTS))
            )
        )
        if validated.isEmpty():
            return RangeStats()
        outcomes = validate_transactions(validated, snapshot.read(log.table))
        batch = log.assign_ids(
            snapshot, outcomes.filter("outcome = 'appended'"), PUBLISH_ORDER
        )
        rejected = outcomes.filter("outcome != 'appended'")
        receipts = conform_to_schema(union_all([batch.rows, rejected]), RECEIPTS.schema)
        log.commit(batch, beside={REJECTED_EVENTS: rejected, RECEIPTS: receipts})
    return batch.extent


def append_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming envelopes to a copy of the log and return each row's outcome and id.

    The batch is submitted twice to simulate a producer retry; the second call is a no-op.
    """
    log = create_working_copy(event_log(spark, data_dir))
    envelopes = read_table(spark, data_dir, "incoming_events")
    append_transactions(log, envelopes)
    append_transactions(log, envelopes)
    return log.store.latest().read(RECEIPTS).drop("content", "attempt")


class EventIngest:
    """Streaming sink that deduplicates valid events by UUID and counts deliveries per UUID.

    Events are deduplicated against the log itself, so arbitrarily late duplicates are detected.
    """

    def __init__(self, log: StoredLog):
        self.log = log

    @property
    def checkpoint(self) -> str:
        store = self.log.store
        return f"{store.folder.path}/stream-{store.latest().progress['generation']}"

    def take_batch(self, batch_df: DataFrame, position: StreamPosition) -> None:
        snapshot = self.log.store.latest()
        if position.is_applied(snapshot.progress):
            return
        with working_scope():
            validated = materialize(validate_envelopes(batch_df))
            valid = validated.filter("fault IS NULL")
            deliveries = valid.groupBy("event_id").agg(count("*").alias("deliveries"))
            existing = prefilter(
                snapshot.read(self.log.table),
                valid.select("event_id"),
                validated.count(),
            )
            new_events = valid.dropDuplicates(["event_id"]).join(
                existing, "event_id", "left_anti"
            )
            rejected = validated.filter("fault IS NOT NULL").withColumnRenamed(
                "fault", "outcome"
            )
            self.log.commit(
                self.log.assign_ids(snapshot, new_events, PUBLISH_ORDER),
                beside={REJECTED_EVENTS: rejected, DELIVERY_COUNTS: deliveries},
                **position.as_progress(),
            )
