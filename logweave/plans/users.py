"""Web-application users: validation, keyed inserts, guarded updates, deletes, lookups.

``app_users`` is the stored table; ``user_requests`` is a log of requested
changes in order of (at, request_id).  Each job applies one kind of request
with the rules of the user service: usernames are unique, updates may not
change a username and keep the creation time, deletes report unknown ids.
Jobs that change users work on a stored table (:mod:`logweave.plans.user_store`), so one
job starts from what the others left.
New users get ``FIRST_NEW_ID + request_id`` as id, so reruns give the same ids
without a global numbering pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.operators.scans import number_rows
from logweave.operators.validation import Rule, full_match, length_between, violations
from logweave.sources.stored import store_tables
from logweave.sources.tables import load_table

ROLES = ["ADMIN", "AUTHOR", "READER"]
DEFAULT_ROLE = "READER"
# Ids of users that requests add begin here; those that tables and requests name lie below.
FIRST_NEW_ID = 1 << 40


def _t(spark, data_dir, name):
    return load_table(spark, data_dir, name)


def _order():
    return F.struct("at", "request_id")


def user_rules() -> list[Rule]:
    c = F.col
    return [
        Rule("firstName", c("first_name"), length_between(c("first_name"), 2, 15),
             "First name must be between 2 and 15 characters"),
        Rule("lastName", c("last_name"), length_between(c("last_name"), 2, 15),
             "Last name must be between 2 and 15 characters"),
        Rule("username", c("username"), full_match(c("username"), "[A-Za-z0-9_]{2,15}"),
             "Username must be 2 to 15 letters, digits or underscores"),
        Rule("password", c("password"),
             F.length("password").between(8, 15) & c("password").rlike("[A-Za-z]")
             & c("password").rlike("[0-9]") & c("password").rlike("[!#$%&?+]"),
             "Password must be 8 to 15 characters with a letter, a digit and one of !#$%&?+"),
        Rule("phone", c("phone"), full_match(c("phone"), r"[0-9 \t\n\x0B\f\r+()]{8,20}"),
             "Phone must be 8 to 20 digits, spaces, '+', '(' or ')'"),
        Rule("age", c("age"), c("age").isNull() | (c("age") > 0), "Age must be positive"),
        Rule("role", c("role"), c("role").isin(ROLES), "Role must be ADMIN, AUTHOR or READER"),
    ]


def validate_users(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Every rule violation of each stored user, as written to the table ``user_violations``."""
    found = violations(_t(spark, data_dir, "app_users"), "id", user_rules())
    return store_tables(spark, {"user_violations": found}, store)["user_violations"]


def update_users_of(users: DataFrame, requests: DataFrame) -> DataFrame:
    upd = requests.where(F.col("op") == "update")
    stored = users.select(F.col("id"), F.col("username").alias("_s_username"),
                          F.col("first_name").alias("_s_first"), F.col("role").alias("_s_role"),
                          F.col("active").alias("_s_active"), F.col("created").alias("_s_created"),
                          F.col("modified").alias("_s_modified"), F.lit(True).alias("_known"))
    j = upd.join(stored, "id", "left")
    known = F.col("_known").isNotNull()
    same = F.col("username") == F.col("_s_username")
    outcome = (F.when(~known, F.lit("unknown_id")).when(~same, F.lit("username_changed"))
                .otherwise(F.lit("updated")))
    j = j.withColumn("outcome", outcome)
    acc = F.col("outcome") == "updated"
    # Requests of one user, in order; each row sees the accepted updates up to itself.
    w = (Window.partitionBy("id").orderBy("at", "request_id")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = {
        "first_name": F.coalesce(F.last(F.when(acc, F.col("first_name")), True).over(w), F.col("_s_first")),
        "role": F.coalesce(F.last(F.when(acc, F.col("role")), True).over(w), F.col("_s_role")),
        "active": F.coalesce(F.last(F.when(acc, F.col("active")), True).over(w), F.col("_s_active")),
        "modified": F.coalesce(F.last(F.when(acc, F.col("at")), True).over(w), F.col("_s_modified")),
    }
    j = j.withColumns(after)
    return j.select("request_id", "id", "outcome",
                    *[F.when(known, F.col(c)).alias(c) for c in ("first_name", "role", "active")],
                    F.when(known, F.col("_s_created")).alias("created"),
                    F.when(known, F.col("modified")).alias("modified"))


def lookup_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users fetched by the ids requests name; ids not found are reported."""
    keys = _t(spark, data_dir, "user_requests").where(F.col("id").isNotNull()).select("id").distinct()
    users = _t(spark, data_dir, "app_users").select("id", "username", "first_name", "last_name",
                                                     F.lit(True).alias("found"))
    j = keys.join(users, "id", "left")
    return j.select("id", F.coalesce("found", F.lit(False)).alias("found"), "username", "first_name",
                    "last_name")


def users_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users numbered by role rank descending, then first name ignoring case, then id."""
    u = _t(spark, data_dir, "app_users")
    # A null role is one outside the list, like any other unknown one.
    rank = F.coalesce(F.array_position(F.array(*[F.lit(r) for r in ROLES]), F.col("role")), F.lit(0)) - 1
    order = [rank.desc(), F.lower("first_name").asc(), F.col("id").asc()]
    return number_rows(u, order).select("position", "id", "role", "first_name")


def changes_of(users: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What requests, applied in order, do to a user table: (changed users, outcome per request).

    Changed users have all columns of ``users`` and ``deleted_by``, the request
    that deleted them, if any.

    Requests only name users of the original table (new ids never appear in
    requests), so the log resolves with keyed aggregates instead of a replay:
    a user is deleted by the first delete naming it; an update counts when it
    comes before that delete and keeps the username; an insert takes its
    username if it is the first insert of that name after every original
    holder of the name has been deleted.
    """
    o = _order()
    orig = users.select("id", "username")
    dels = requests.where((F.col("op") == "delete") & F.col("id").isNotNull())
    deleted_at = (dels.join(orig.select("id"), "id", "left_semi")
                      .groupBy("id").agg(F.min(o).alias("_del")))
    # Updates: the user exists at that point and the username is unchanged.
    upd = (requests.where(F.col("op") == "update")
                   .join(orig.withColumnRenamed("username", "_s_username"), "id", "left")
                   .join(deleted_at, "id", "left"))
    upd_ok = (F.col("_s_username").isNotNull() & (F.col("username") == F.col("_s_username"))
              & (F.col("_del").isNull() | (o < F.col("_del"))))
    upd = upd.withColumn("_ok", upd_ok)
    # Inserts: blocked while any original holder of the username is present.
    holders = (orig.join(deleted_at, "id", "left")
                   .groupBy("username")
                   .agg(F.max(F.col("_del").isNull().cast("int")).alias("_forever"),
                        F.max("_del").alias("_free_from")))
    ins = requests.where(F.col("op") == "insert").join(holders, "username", "left")
    free = F.col("_forever").isNull() | ((F.col("_forever") == 0) & (o > F.col("_free_from")))
    ins = ins.withColumn("_free", free)
    first_free = (ins.where(F.col("_free")).groupBy("username").agg(F.min(o).alias("_first")))
    ins = ins.join(first_free, "username", "left").withColumn("_ok", F.col("_free") & (o == F.col("_first")))

    # Outcome log.
    del_all = requests.where(F.col("op") == "delete").join(deleted_at, "id", "left")
    del_out = del_all.select("request_id", "op",
                             F.when(o == F.col("_del"), F.lit("deleted")).otherwise(F.lit("unknown_id"))
                             .alias("outcome"))
    upd_out = upd.select("request_id", "op",
                         F.when(F.col("_ok"), F.lit("updated"))
                          .when(F.col("_s_username").isNull()
                                | (F.col("_del").isNotNull() & (o > F.col("_del"))), F.lit("unknown_id"))
                          .otherwise(F.lit("username_changed")).alias("outcome"))
    ins_out = ins.select("request_id", "op",
                         F.when(F.col("_ok"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"))
    outcomes = del_out.unionByName(upd_out).unionByName(ins_out)

    # The last accepted update of each user; a null role or active flag keeps the value before.
    plain, kept = ["first_name", "last_name", "age", "phone", "password"], ["role", "active"]
    last = upd.where(F.col("_ok")).groupBy("id").agg(
        F.max_by(F.struct(*plain, F.col("at").alias("modified")), o).alias("_new"),
        *(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), o)).alias(f"_{c}") for c in kept))
    touched = users.join(last, "id", "left").join(deleted_at, "id", "left").where("_new is not null or _del is not null")
    new = ({c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)) for c in [*plain, "modified"]}
           | {c: F.coalesce(f"_{c}", c) for c in kept})
    touched = touched.select(*(new.get(c, F.col(c)).alias(c) for c in users.columns), F.col("_del.request_id").alias("deleted_by"))
    first = {"id": F.col("request_id") + FIRST_NEW_ID, "role": F.coalesce("role", F.lit(DEFAULT_ROLE)),
             "active": F.coalesce("active", F.lit(True)), "created": F.col("at"), "modified": F.col("at")}
    added = ins.where(F.col("_ok")).select(*(first.get(c, F.col(c)).alias(c) for c in users.columns),
                                           F.lit(None).cast("long").alias("deleted_by"))
    return touched.unionByName(added), outcomes


def apply_requests_of(users: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the whole request log in order; returns (new users table, outcome per request)."""
    changes, outcomes = changes_of(users, requests)
    left = users.join(changes.select("id"), "id", "left_anti").select(*users.columns)
    return left.unionByName(changes.where("deleted_by is null").drop("deleted_by")), outcomes


# ---------------------------------------------------------------- result SQL
# DuckDB statements over app_users and user_requests as views of their own names.

VALIDATE_USERS_SQL = """
WITH u AS (SELECT * FROM app_users)
SELECT id, 'firstName' AS field, first_name AS invalid_value,
       'First name must be between 2 and 15 characters' AS message
FROM u WHERE NOT coalesce(length(regexp_replace(first_name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'))
                          BETWEEN 2 AND 15, false)
UNION ALL
SELECT id, 'lastName', last_name, 'Last name must be between 2 and 15 characters'
FROM u WHERE NOT coalesce(length(regexp_replace(last_name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'))
                          BETWEEN 2 AND 15, false)
UNION ALL
SELECT id, 'username', username, 'Username must be 2 to 15 letters, digits or underscores'
FROM u WHERE NOT coalesce(regexp_full_match(username, '[A-Za-z0-9_]{2,15}'), false)
UNION ALL
SELECT id, 'password', password, 'Password must be 8 to 15 characters with a letter, a digit and one of !#$%&?+'
FROM u WHERE NOT coalesce(length(password) BETWEEN 8 AND 15 AND regexp_matches(password, '[A-Za-z]')
                          AND regexp_matches(password, '[0-9]') AND regexp_matches(password, '[!#$%&?+]'), false)
UNION ALL
SELECT id, 'phone', phone, 'Phone must be 8 to 20 digits, spaces, ''+'', ''('' or '')'''
FROM u WHERE NOT coalesce(regexp_full_match(phone, '[0-9 \\t\\n\\x0B\\f\\r+()]{8,20}'), false)
UNION ALL
SELECT id, 'age', CAST(age AS VARCHAR), 'Age must be positive' FROM u WHERE age IS NOT NULL AND age <= 0
UNION ALL
SELECT id, 'role', role, 'Role must be ADMIN, AUTHOR or READER'
FROM u WHERE NOT coalesce(role IN ('ADMIN', 'AUTHOR', 'READER'), false)"""

REGISTER_USERS_SQL = """WITH i AS (
  SELECT *, row_number() OVER (PARTITION BY username ORDER BY "at", request_id) AS rn FROM user_requests
  WHERE op = 'insert'
), j AS (
  SELECT i.*, rn = 1 AND username NOT IN (SELECT username FROM app_users) AS ok FROM i
)
SELECT request_id, CASE WHEN ok THEN 'accepted' ELSE 'rejected' END AS outcome,
       CASE WHEN ok THEN 1099511627776 + request_id END AS new_id, username,
       CASE WHEN ok THEN coalesce(role, 'READER') END AS role, CASE WHEN ok THEN coalesce(active, true) END AS active,
       CASE WHEN ok THEN "at" END AS created
FROM j"""

UPDATE_USERS_SQL = """
WITH r AS (
  SELECT q.*, u.id IS NOT NULL AS known, u.username AS s_username, u.first_name AS s_first, u.role AS s_role,
         u.active AS s_active, u.created AS s_created, u.modified AS s_modified,
         CASE WHEN u.id IS NULL THEN 'unknown_id' WHEN q.username <> u.username THEN 'username_changed'
              ELSE 'updated' END AS outcome
  FROM user_requests q LEFT JOIN app_users u ON q.id = u.id WHERE q.op = 'update'
), a AS (
  SELECT *,
    last_value(CASE WHEN outcome = 'updated' THEN first_name END IGNORE NULLS) OVER w AS f,
    last_value(CASE WHEN outcome = 'updated' THEN role END IGNORE NULLS) OVER w AS ro,
    last_value(CASE WHEN outcome = 'updated' THEN active END IGNORE NULLS) OVER w AS ac,
    last_value(CASE WHEN outcome = 'updated' THEN "at" END IGNORE NULLS) OVER w AS mo
  FROM r WINDOW w AS (PARTITION BY id ORDER BY "at", request_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT request_id, id, outcome,
       CASE WHEN known THEN coalesce(f, s_first) END AS first_name,
       CASE WHEN known THEN coalesce(ro, s_role) END AS role,
       CASE WHEN known THEN coalesce(ac, s_active) END AS active,
       CASE WHEN known THEN s_created END AS created,
       CASE WHEN known THEN coalesce(mo, s_modified) END AS modified
FROM a"""

DELETE_USERS_SQL = """
WITH d AS (
  SELECT q.request_id, q.id, u.username,
         row_number() OVER (PARTITION BY q.id ORDER BY q.at, q.request_id) AS rn
  FROM user_requests q LEFT JOIN app_users u ON q.id = u.id WHERE q.op = 'delete'
)
SELECT request_id, id, CASE WHEN id IS NOT NULL AND username IS NOT NULL AND rn = 1 THEN 'deleted'
                            ELSE 'unknown_id' END AS outcome,
       CASE WHEN id IS NOT NULL AND username IS NOT NULL AND rn = 1 THEN username END AS username
FROM d"""

LOOKUP_USERS_SQL = """
SELECT k.id, u.id IS NOT NULL AS found, u.username, u.first_name, u.last_name
FROM (SELECT DISTINCT id FROM user_requests WHERE id IS NOT NULL) k LEFT JOIN app_users u ON u.id = k.id"""

USERS_BY_ROLE_SQL = """
SELECT row_number() OVER (ORDER BY coalesce(list_position(['ADMIN', 'AUTHOR', 'READER'], role), 0) - 1 DESC,
                                   lower(first_name), id) AS position, id, role, first_name
FROM app_users"""
