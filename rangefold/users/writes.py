"""Direct inserts and updates to a users table by primary key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rangefold.eventlog.events import PUBLISH_ORDER
from rangefold.operators.merge import classify_inserts, update_by_key
from rangefold.scratch import new_scratch_path, materialize
from rangefold.sources.store import Store, Table
from rangefold.sources.tables import SCHEMAS, read_table

PLAIN_USERS = Table("users", SCHEMAS["opening_users"], key=("id",))


def insert_users(store: Store, actions: DataFrame) -> DataFrame:
    """Insert the users who register, in publish order, and return each action's `outcome`.

    Keys are validated first: null, existing and duplicate keys are rejected; the rest are written.
    """
    snapshot = store.latest()
    candidates = _distinct_actions(actions, "register")
    outcomes = materialize(
        classify_inserts(candidates, snapshot.read(PLAIN_USERS), ["id"], PUBLISH_ORDER)
    )
    new_users = outcomes.filter("outcome = 'inserted'").selectExpr(
        "id", "'registered' AS status"
    )
    snapshot.adding(store.write_all({PLAIN_USERS: new_users})).commit()
    return outcomes.withColumnRenamed("id", "user_id")


def unregister_users(store: Store, actions: DataFrame) -> DataFrame:
    """Apply unregister actions to existing users and return each row's old and new status."""
    snapshot = store.latest()
    unregistrations = _distinct_actions(actions, "unregister")
    updated = update_by_key(
        snapshot.read(PLAIN_USERS), unregistrations, ["id"], status=lit("unregistered")
    )
    snapshot.replacing(
        store.write_all({PLAIN_USERS: updated.select("id", "status")})
    ).commit()
    return updated.select("id", "old_status", "status", "matches")


def _distinct_actions(actions: DataFrame, kind: str) -> DataFrame:
    filtered = actions.filter(col("kind") == kind)
    return filtered.select(*PUBLISH_ORDER, col("user_id").alias("id")).distinct()


def _load_opening_users(spark: SparkSession, data_dir: str) -> Store:
    store = Store(spark, new_scratch_path(spark, "users"))
    return store.load(PLAIN_USERS, read_table(spark, data_dir, "opening_users"))


def users_keyed_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert pending registrations into a copy of the initial users snapshot, enforcing its key."""
    actions = read_table(spark, data_dir, "user_actions")
    return insert_users(_load_opening_users(spark, data_dir), actions)


def users_keyed_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending unregistrations to a copy of the initial users snapshot."""
    actions = read_table(spark, data_dir, "user_actions")
    return unregister_users(_load_opening_users(spark, data_dir), actions)
