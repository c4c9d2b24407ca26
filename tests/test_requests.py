"""The request-log jobs, alone and on one stored table, against a plain sequential replay of the log."""

import os

import pyarrow.parquet as pq

from conftest import data_root
from pyspark.sql import functions as F

from logweave.plans import logs, user_store, users
from logweave.sources.stored import read_stored
from logweave.sources.tables import load_table

COLUMNS = ["id", "first_name", "last_name", "username", "role", "active", "created", "modified"]
ALL_COLUMNS = [*COLUMNS, "age", "phone", "password"]


def replay(path, cols=COLUMNS, order=lambda r: 0):
    """Apply user_requests one by one to app_users, as the user service would."""
    table = {r["id"]: dict(r) for r in pq.read_table(os.path.join(path, "app_users.parquet")).to_pylist()}
    reqs = pq.read_table(os.path.join(path, "user_requests.parquet")).to_pylist()
    reqs.sort(key=lambda r: (order(r), r["at"], r["request_id"]))
    outcomes = {}
    for r in reqs:
        if r["op"] == "insert":
            if any(u["username"] == r["username"] for u in table.values()):
                outcomes[r["request_id"]] = "rejected"
                continue
            nid = users.FIRST_NEW_ID + r["request_id"]
            table[nid] = {"id": nid, "first_name": r["first_name"], "last_name": r["last_name"],
                          "username": r["username"], "role": r["role"] or "READER",
                          "active": True if r["active"] is None else r["active"],
                          "created": r["at"], "modified": r["at"],
                          "age": r["age"], "phone": r["phone"], "password": r["password"]}
            outcomes[r["request_id"]] = "accepted"
        elif r["op"] == "update":
            u = table.get(r["id"])
            if u is None:
                outcomes[r["request_id"]] = "unknown_id"
            elif u["username"] != r["username"] or r["username"] is None:
                outcomes[r["request_id"]] = "username_changed"
            else:
                u.update({c: r[c] for c in ("first_name", "last_name", "age", "phone", "password")}, modified=r["at"])
                if r["role"] is not None:
                    u["role"] = r["role"]
                if r["active"] is not None:
                    u["active"] = r["active"]
                outcomes[r["request_id"]] = "updated"
        else:
            if r["id"] in table:
                del table[r["id"]]
                outcomes[r["request_id"]] = "deleted"
            else:
                outcomes[r["request_id"]] = "unknown_id"

    def ts(v):
        return None if v is None else str(v.replace(tzinfo=None))
    rows = sorted((tuple(ts(u[c]) if c in ("created", "modified") else u[c] for c in cols)
                   for u in table.values()), key=str)
    return rows, outcomes


def shown(table, cols=COLUMNS):
    return sorted((tuple(str(r[c].replace(tzinfo=None)) if c in ("created", "modified") and r[c] is not None else r[c]
                         for c in cols) for r in table.collect()), key=str)


def ledger(rows):
    return {r.request_id: r.outcome for r in rows.collect()}


def test_apply_requests_equals_replay(spark):
    for name in ("sf0.01", "odd"):
        path = os.path.join(data_root(), name)
        table, outcomes = users.apply_requests_of(load_table(spark, path, "app_users"), load_table(spark, path, "user_requests"))
        assert (shown(table, ALL_COLUMNS), ledger(outcomes)) == replay(path, ALL_COLUMNS)


def test_jobs_on_one_store_add_up(spark, scratch):
    path, store = os.path.join(data_root(), "sf0.01"), f"{scratch}/store"
    jobs = {"insert": user_store.register_users, "update": user_store.update_users, "delete": user_store.delete_users}
    want, outcomes = replay(path, ALL_COLUMNS, lambda r: list(jobs).index(r["op"]))
    for _ in range(2):  # the second time nothing changes
        found = {}
        for job in jobs.values():
            found |= ledger(job(spark, path, store))
        assert found == outcomes
        assert shown(user_store.stored_users(spark, store), ALL_COLUMNS) == want


def test_registered_users_have_fresh_ids_and_names(spark, scratch):
    path, store = os.path.join(data_root(), "sf0.01"), f"{scratch}/store"
    accepted = user_store.register_users(spark, path, store).where("outcome = 'accepted'").collect()
    known = load_table(spark, path, "app_users").collect()
    assert len({r.new_id for r in accepted} | {u.id for u in known}) == len(accepted) + len(known)
    assert len({r.username for r in accepted} | {u.username for u in known}) == len(accepted) + len({u.username for u in known})
    assert user_store.stored_users(spark, store).count() == len(accepted) + len(known)


def test_batches_end_as_one_run(spark, scratch):
    path = os.path.join(data_root(), "sf0.01")
    want = replay(path, ALL_COLUMNS)
    for batches in (1, 4):
        store = f"{scratch}/{batches}"
        found = user_store.user_request_ledger(spark, path, store, batches)
        assert (shown(user_store.stored_users(spark, store), ALL_COLUMNS), ledger(found)) == want


def test_a_run_that_stopped_before_its_ledger_is_repeated(spark, scratch):
    path, store = os.path.join(data_root(), "sf0.01"), user_store.open_store(spark, os.path.join(data_root(), "sf0.01"), scratch + "/s")
    requests = load_table(spark, path, "user_requests")
    middle = requests.approxQuantile("request_id", [0.5], 0.0)[0]
    user_store.apply_batch(spark, store, requests.where(F.col("request_id") <= middle))
    kept = spark.read.parquet(f"{store}/ledger").collect()
    user_store.apply_batch(spark, store, requests.where(F.col("request_id") > middle))
    want = shown(user_store.stored_users(spark, store), ALL_COLUMNS), ledger(spark.read.parquet(f"{store}/ledger"))
    # The state a stop between the two writes leaves: all users changed, but the second batch's ledger rows missing.
    spark.createDataFrame(kept, spark.read.parquet(f"{store}/ledger").schema).coalesce(1).write.parquet(f"{scratch}/t/ledger")
    spark.read.parquet(f"{store}/users").write.partitionBy("part").parquet(f"{scratch}/t/users")
    user_store.apply_batch(spark, f"{scratch}/t", requests)
    assert (shown(user_store.stored_users(spark, f"{scratch}/t"), ALL_COLUMNS), ledger(spark.read.parquet(f"{scratch}/t/ledger"))) == want


def test_offsets_of_two_consumers_are_both_saved(spark, scratch):
    path, store = os.path.join(data_root(), "sf0.001"), f"{scratch}/store"
    saved = {c: {tuple(r) for r in logs.next_offsets_job(spark, path, c, store).collect()} for c in ("first", "second")}
    stored = {tuple(r[c] for c in ("consumer", "topic", "partition", "offset")) for r in read_stored(spark, store, "saved_offsets").collect()}
    assert saved["first"] and saved["first"] | saved["second"] <= stored
