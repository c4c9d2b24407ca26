"""A stored user table that requests change batch by batch, with a ledger of what became of each.

Users lie in parts by id, and a batch rewrites only the parts whose users it changes.
Deleted users stay as rows that name the request.  The ledger is written last.  If a run
stops before that, the next one takes the batch's own traces back out of the table it starts from and ends
as one run would.  Requests that the ledger holds are never applied again.  A store has one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.plans.users import DEFAULT_ROLE, FIRST_NEW_ID, changes_of, update_users_of
from logweave.session import materialize, new_folder
from logweave.sources.tables import load_table
from logweave.streaming.batches import replace_partitions
from logweave.streaming.sinks import read_if_exists

#: Parts of a new store; a batch rewrites whole parts.
PARTS = 16
OPS = ["insert", "update", "delete"]


def open_store(spark: SparkSession, data_dir: str, store: str | None = None) -> str:
    """The folder of a stored user table, filled from ``app_users`` if it is new."""
    store = store or new_folder(spark, "stores")
    if read_if_exists(spark, f"{store}/users") is None:
        users = load_table(spark, data_dir, "app_users").withColumn("deleted_by", F.lit(None).cast("long"))
        _in_parts(users).write.partitionBy("part").parquet(f"{store}/users")
    return store


def _in_parts(users: DataFrame) -> DataFrame:
    return users.withColumn("part", F.pmod("id", F.lit(PARTS)).cast("int"))


def stored_users(spark: SparkSession, store: str) -> DataFrame:
    """The users in the table now."""
    return spark.read.parquet(f"{store}/users").where("deleted_by is null").drop("deleted_by", "part")


def ledger_of(spark: SparkSession, store: str, requests: DataFrame) -> DataFrame | None:
    """The ledger's rows of some requests; the bounds of their ids let the scan skip files."""
    ledger = read_if_exists(spark, f"{store}/ledger")
    if ledger is None:
        return None
    low, high = requests.agg(F.min("request_id"), F.max("request_id")).first()
    near = ledger.where(F.col("request_id").between(F.lit(low), F.lit(high)))
    return near.join(requests.select("request_id"), "request_id", "left_semi")


def apply_batch(spark: SparkSession, store: str, requests: DataFrame) -> DataFrame:
    """Apply requests in order of (at, request_id) to the stored table; returns their ledger rows.

    The rows are (request_id, op, at, outcome, new_id), also of requests that were applied before.
    """
    asked = requests.where(F.col("op").isin(OPS))
    done = ledger_of(spark, store, asked)
    new = materialize(asked if done is None else asked.join(done.select("request_id"), "request_id", "left_anti"))
    if not new.isEmpty():
        stored = spark.read.parquet(f"{store}/users")
        mine = new.select(F.col("request_id").alias("_mine"))
        before = (stored.join(mine, F.col("deleted_by") == F.col("_mine"), "left")
                        .where("deleted_by is null or _mine is not null").drop("_mine", "deleted_by", "part")
                        .join(mine, F.col("id") == F.col("_mine") + FIRST_NEW_ID, "left_anti"))
        changes, outcomes = changes_of(before, new)
        changes, outcomes = materialize(_in_parts(changes)), materialize(outcomes)
        parts = [r.part for r in changes.select("part").distinct().collect()]  # PARTS numbers at most
        if parts:
            same = stored.where(F.col("part").isin(parts)).join(changes.select("id"), "id", "left_anti")
            replace_partitions(same.unionByName(changes).repartition("part"), f"{store}/users", "part")
        new_id = F.when(F.col("outcome") == "accepted", F.col("request_id") + FIRST_NEW_ID).alias("new_id")
        rows = new.select("request_id", "op", "at").join(outcomes.drop("op"), "request_id")
        rows.select("request_id", "op", "at", "outcome", new_id).write.mode("append").parquet(f"{store}/ledger")
    done = ledger_of(spark, store, asked)
    return new.selectExpr("request_id", "op", "at", "'' outcome", "id new_id") if done is None else done


def _requests(spark: SparkSession, data_dir: str, *ops: str) -> DataFrame:
    return load_table(spark, data_dir, "user_requests").where(F.col("op").isin(*ops))


def user_request_ledger(spark: SparkSession, data_dir: str, store: str | None = None, batches: int = 3) -> DataFrame:
    """What became of every request, applied in successive batches of equal time on one stored table."""
    store, requests = open_store(spark, data_dir, store), _requests(spark, data_dir, *OPS)
    first, last = requests.agg(F.min(F.unix_micros("at")), F.max(F.unix_micros("at"))).first()
    span = ((last or 0) - (first or 0)) // batches + 1
    for k in range(batches):
        nth = F.coalesce(F.expr(f"(unix_micros(at) - {first or 0}) div {span}"), F.lit(0))
        apply_batch(spark, store, requests.where(nth == k))
    done = ledger_of(spark, store, requests)
    return requests.selectExpr("request_id", "op", "at", "'' outcome", "id new_id") if done is None else done


def register_users(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Insert requests: accepted with defaults and a new id, or rejected for a taken username."""
    store, requests = open_store(spark, data_dir, store), _requests(spark, data_dir, "insert")
    done = apply_batch(spark, store, requests).select("request_id", "outcome", "new_id")
    ok = F.col("outcome") == "accepted"
    return requests.join(done, "request_id").select(
        "request_id", "outcome", "new_id", "username", F.when(ok, F.coalesce("role", F.lit(DEFAULT_ROLE))).alias("role"),
        F.when(ok, F.coalesce("active", F.lit(True))).alias("active"), F.when(ok, F.col("at")).alias("created"))


def update_users(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Update requests with their outcome and the user's values after each; users in ``store`` take the last ones."""
    requests = _requests(spark, data_dir, "update")
    if not store:
        return update_users_of(load_table(spark, data_dir, "app_users"), requests)
    open_store(spark, data_dir, store)
    done = apply_batch(spark, store, requests).select("request_id", F.col("outcome").alias("became"))
    # Users that were deleted since count too: the ledger knows which of them an update still found.
    after = update_users_of(spark.read.parquet(f"{store}/users"), requests).join(done, "request_id")
    known = F.col("became") != "unknown_id"
    return after.select("request_id", "id", F.col("became").alias("outcome"), *(
        F.when(known, F.col(c)).alias(c) for c in ("first_name", "role", "active", "created", "modified")))


def delete_users(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Delete requests with 'deleted' or 'unknown_id'."""
    store, requests = open_store(spark, data_dir, store), _requests(spark, data_dir, "delete")
    done = apply_batch(spark, store, requests).select("request_id", "outcome")
    gone = spark.read.parquet(f"{store}/users").where("deleted_by is not null").select(
        F.col("deleted_by").alias("request_id"), "username")
    return requests.select("request_id", "id").join(done, "request_id").join(gone, "request_id", "left")


def apply_user_requests(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The user table after applying the whole request log."""
    store = open_store(spark, data_dir, store)
    apply_batch(spark, store, _requests(spark, data_dir, *OPS))
    return stored_users(spark, store).select("id", "first_name", "last_name", "username", "role", "active", "created", "modified")
