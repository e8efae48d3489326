"""Change tracking over the raw layer: fingerprints, late rows, landing
reports, comparisons with the published table, history and merges."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.fingerprint import content_struct, record_fingerprint
from recordflow.functions.text import upper_full
from recordflow.jobs.cleaning import current_users, raw_records
from recordflow.jobs.fetching import PARSED_USERS_SQL, ingest
from recordflow.jobs.sqlparts import FINGERPRINT, LATEST_USERS, UPPER_NAME
from recordflow.operators.clean import drop_null_keys, uppercase
from recordflow.operators.ordering import first_by_key
from recordflow.operators.ranking import with_position
from recordflow.operators.responses import classify_bodies, typed_users
from recordflow.operators.sequence import with_previous
from recordflow.plans.run import RUN_WINNER_ORDER
from recordflow.schemas import CONTENT_COLUMNS, RAW_COLUMNS, USER_COLUMNS
from recordflow.session import spread, work_folder
from recordflow.sources.catalog import load_table, read_table
from recordflow.sources.files import read_parquet, write_parquet
from recordflow.sources.tables import read_named

_FP_SQL = FINGERPRINT


def fingerprints(raw: DataFrame) -> DataFrame:
    """Distinct (id, fingerprint) of non-null ids with row counts and the
    first and last fetch time."""
    return (
        drop_null_keys(raw, ["id"])
        .withColumn("fingerprint", record_fingerprint())
        .groupBy("id", "fingerprint")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def record_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct record version (id, content fingerprint)."""
    return fingerprints(raw_records(spark, root))


RECORD_FINGERPRINTS_SQL = f"""
SELECT id, {_FP_SQL} AS fingerprint, count(*) AS n_rows, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at
FROM user_records WHERE id IS NOT NULL GROUP BY 1, 2
"""


def most_changed_users(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` ids with the most distinct landed versions."""
    per_id = fingerprints(raw_records(spark, root)).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_versions"), F.sum("n_rows").alias("n_rows")
    )
    top = per_id.orderBy(F.desc("n_versions"), F.asc("id")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n_versions"), F.asc("id"))).cast("int").alias("rank"),
        "id",
        "n_versions",
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


MOST_CHANGED_USERS_SQL = f"""
WITH v AS (SELECT id, count(DISTINCT {_FP_SQL}) AS n_versions, count(*) AS n_rows
           FROM user_records WHERE id IS NOT NULL GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY n_versions DESC, id) AS INTEGER) AS rank, id, n_versions, n_rows
FROM v ORDER BY n_versions DESC, id LIMIT 20
"""


def late_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows fetched before the run that landed them started."""
    runs = read_named(spark, root, "runs").select("run_id", "started_at")
    raw = raw_records(spark, root).select("run_id", "response_id", "id", "fetched_at")
    late = raw.join(runs, "run_id").filter(F.col("fetched_at") < F.col("started_at"))
    lag = F.floor((F.unix_micros("started_at") - F.unix_micros("fetched_at")) / 1_000_000).cast("bigint")
    return late.select("run_id", "response_id", "id", "fetched_at", "started_at", lag.alias("lag_seconds"))


LATE_RECORDS_SQL = """
SELECT u.run_id, u.response_id, u.id, u.fetched_at, r.started_at,
       CAST(floor((epoch_us(r.started_at) - epoch_us(u.fetched_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM user_records u JOIN runs r USING (run_id) WHERE u.fetched_at < r.started_at
"""


def run_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, ids, null ids, repeats and late rows of each landed run."""
    runs = read_named(spark, root, "runs").filter(F.col("landed")).select("run_id", "status", "started_at")
    raw = raw_records(spark, root)
    whole = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    distinct_rows = whole.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_distinct"))
    stats = (
        raw.join(runs.select("run_id", "started_at"), "run_id")
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("id").alias("n_ids"),
            F.count(F.when(F.col("id").isNull(), 1)).alias("n_null_ids"),
            F.count(F.when(F.col("fetched_at") < F.col("started_at"), 1)).alias("n_late"),
        )
    )
    out = runs.join(stats, "run_id", "left").join(distinct_rows, "run_id", "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select(
        "run_id",
        "status",
        z("n_rows").alias("n_rows"),
        z("n_ids").alias("n_ids"),
        z("n_null_ids").alias("n_null_ids"),
        (z("n_rows") - z("n_distinct")).alias("n_repeats"),
        z("n_late").alias("n_late"),
    )


RUN_LANDING_REPORT_SQL = """
WITH s AS (
  SELECT u.run_id, count(*) AS n_rows, count(DISTINCT u.id) AS n_ids, count(*) FILTER (WHERE u.id IS NULL) AS n_null_ids,
         count(*) FILTER (WHERE u.fetched_at < r.started_at) AS n_late
  FROM user_records u JOIN runs r USING (run_id) GROUP BY u.run_id),
d AS (SELECT run_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM user_records) GROUP BY run_id)
SELECT r.run_id, r.status, coalesce(n_rows, 0) AS n_rows, coalesce(n_ids, 0) AS n_ids,
       coalesce(n_null_ids, 0) AS n_null_ids, coalesce(n_rows, 0) - coalesce(n_distinct, 0) AS n_repeats,
       coalesce(n_late, 0) AS n_late
FROM runs r LEFT JOIN s USING (run_id) LEFT JOIN d USING (run_id) WHERE r.landed
"""


def missing_since_publish(spark: SparkSession, root: str) -> DataFrame:
    """Published customers that no landed run delivered."""
    pub = read_named(spark, root, "published_users").select("id", "name", "email")
    # Distinct before the join, so an id with very many rows sends one per task.
    seen = drop_null_keys(raw_records(spark, root).select("id"), ["id"]).distinct()
    return pub.join(seen, "id", "left_anti")


MISSING_SINCE_PUBLISH_SQL = """
SELECT id, name, email FROM published_users p
WHERE NOT EXISTS (SELECT 1 FROM user_records u WHERE u.id = p.id)
"""

# Compared fields and their leaves; a struct differs when any leaf differs.
_COMPARED = {
    "address": ["address.street", "address.suite", "address.city", "address.zipcode", "address.geo.lat", "address.geo.lng"],
    "company": ["company.name", "company.catchPhrase", "company.bs"],
    "email": ["email"],
    "name": ["name"],
    "phone": ["phone"],
    "username": ["username"],
    "website": ["website"],
}


def changed_fields(published: DataFrame, current: DataFrame) -> DataFrame:
    p = published.alias("p")
    c = current.alias("c")
    joined = p.join(c, F.col("p.id") == F.col("c.id"))
    flags = []
    for field, leaves in sorted(_COMPARED.items()):
        same = None
        for leaf in leaves:
            eq = F.col(f"p.{leaf}").eqNullSafe(F.col(f"c.{leaf}"))
            same = eq if same is None else same & eq
        flags.append(F.when(~same, F.lit(field)))
    changed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return joined.select(F.col("p.id").alias("id"), changed.alias("changed")).filter(F.size("changed") > 0)


def changed_fields_since_publish(spark: SparkSession, root: str) -> DataFrame:
    """Fields of each published customer that its latest version changed."""
    pub = read_named(spark, root, "published_users")
    return changed_fields(pub, current_users(raw_records(spark, root)))


def _leaf_diff_sql(field: str) -> str:
    return " OR ".join(f"p.{leaf} IS DISTINCT FROM c.{leaf}" for leaf in _COMPARED[field])


CHANGED_FIELDS_SQL = f"""
WITH {LATEST_USERS},
c AS (SELECT id, {UPPER_NAME} AS name, username, email, phone, website, company, address FROM latest),
d AS (
  SELECT p.id, list_filter([{', '.join(f"CASE WHEN {_leaf_diff_sql(f)} THEN '{f}' END" for f in sorted(_COMPARED))}],
                           lambda x: x IS NOT NULL) AS changed
  FROM published_users p JOIN c ON p.id = c.id)
SELECT id, changed FROM d WHERE len(changed) > 0
"""


def change_events(published: DataFrame, raw: DataFrame) -> DataFrame:
    """Events of the history: published rows at their load time and raw rows
    of non-null ids, one per (id, fetch time), name upper-cased.

    Columns: id, t, src (0 published, 1 raw), content.
    """
    pub = published.select("id", F.col("loaded_at").alias("t"), F.lit(0).alias("src"), content_struct().alias("content"))
    per_time = first_by_key(
        drop_null_keys(raw, ["id"]).withColumn("_fp", record_fingerprint()),
        ["id", "fetched_at"],
        [("run_id", True, True), ("response_id", True, True), ("email", False, True), ("_fp", False, True)],
    )
    landed = per_time.select(
        "id", F.col("fetched_at").alias("t"), F.lit(1).alias("src"), content_struct(upper_full("name")).alias("content")
    )
    return pub.unionByName(landed)


def history_versions(events: DataFrame) -> DataFrame:
    """Validity intervals: an event opens a version when its content differs
    from the previous event of the id."""
    with_prev = with_previous(events, "id", ["t", "src"], ["content"])
    openers = with_prev.filter(
        F.col("prev_content").isNull() | ~F.col("content").eqNullSafe(F.col("prev_content"))
    ).select("id", "t", "src", "content")
    ranked = with_position(openers.withColumn("_k", F.struct("id", "t", "src")), "_k", "pos").drop("_k")
    first = ranked.groupBy("id").agg(F.min("pos").alias("first_pos"))
    nxt = ranked.select(F.col("id").alias("n_id"), (F.col("pos") - 1).alias("pos"), F.col("t").alias("valid_to"))
    v = (
        ranked.join(first, "id")
        .join(nxt, "pos", "left")
        .withColumn("valid_to", F.when(F.col("n_id") == F.col("id"), F.col("valid_to")))
    )
    return v.select(
        "id",
        *[F.col("content").getField(c).alias(c) for c in CONTENT_COLUMNS],
        (F.col("pos") - F.col("first_pos") + 1).cast("int").alias("version"),
        F.col("t").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def users_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Full change history of every customer, written as a history table."""
    events = change_events(read_named(spark, root, "published_users"), raw_records(spark, root))
    out = work_folder(spark, "history")
    write_parquet(history_versions(events), out)
    return read_parquet(spark, out)


_EVENTS_SQL = f"""
ev AS (
  SELECT id, loaded_at AS t, 0 AS src, name, username, email, phone, website, company, address FROM published_users
  UNION ALL
  SELECT id, t, 1, name, username, email, phone, website, company, address FROM (
    SELECT id, fetched_at AS t, {UPPER_NAME} AS name, username, email, phone, website, company, address
    FROM user_records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY run_id DESC, response_id DESC, email NULLS LAST, {FINGERPRINT}) = 1))
"""

USERS_HISTORY_SQL = f"""
WITH {_EVENTS_SQL},
o AS (
  SELECT *, lag(struct_pack(name, username, email, phone, website, company, address)) OVER (PARTITION BY id ORDER BY t, src) AS prev
  FROM ev),
s AS (
  SELECT * FROM o
  WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(name, username, email, phone, website, company, address))
SELECT id, name, username, email, phone, website, company, address,
       CAST(row_number() OVER (PARTITION BY id ORDER BY t, src) AS INTEGER) AS version,
       t AS valid_from, lead(t) OVER (PARTITION BY id ORDER BY t, src) AS valid_to,
       lead(t) OVER (PARTITION BY id ORDER BY t, src) IS NULL AS is_current
FROM s
"""

AS_OF = "2026-02-01 00:00:00"


def users_as_of(spark: SparkSession, root: str, at: str = AS_OF) -> DataFrame:
    """Every customer's content as of its last event at or before ``at`` (UTC)."""
    events = change_events(read_named(spark, root, "published_users"), raw_records(spark, root))
    cutoff = F.lit(at.replace(" ", "T") + "Z").cast("timestamp")
    last = first_by_key(events.filter(F.col("t") <= cutoff), ["id"], [("t", True, True), ("src", True, True)])
    return last.select("id", *[F.col("content").getField(c).alias(c) for c in CONTENT_COLUMNS], F.col("t").alias("as_of_event"))


USERS_AS_OF_SQL = f"""
WITH {_EVENTS_SQL}
SELECT id, name, username, email, phone, website, company, address, t AS as_of_event
FROM ev WHERE t <= TIMESTAMPTZ '{AS_OF}+00'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY t DESC, src DESC) = 1
"""


def run_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Inserted, updated or unchanged for each (run, id) against the state
    before that run; the published table is the state before run 1."""
    raw = drop_null_keys(raw_records(spark, root), ["id"])
    winners = first_by_key(
        raw.withColumn("_fp", record_fingerprint()),
        ["run_id", "id"],
        [("fetched_at", True, True), ("response_id", True, True), ("email", False, True), ("_fp", False, True)],
    )
    landed = winners.select("run_id", "id", content_struct(upper_full("name")).alias("content"))
    pub = read_named(spark, root, "published_users").select(
        F.lit(None).cast("bigint").alias("run_id"), "id", content_struct().alias("content")
    )
    # One row per run and id: an id has at most one row per run, so each
    # window partition is bounded by the number of runs.
    w = Window.partitionBy("id").orderBy(F.col("run_id").asc_nulls_first())
    seq = landed.unionByName(pub).withColumn("prev", F.lag("content").over(w)).withColumn("has_prev", F.row_number().over(w) > 1)
    change = (
        F.when(~F.col("has_prev"), F.lit("inserted"))
        .when(~F.col("content").eqNullSafe(F.col("prev")), F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return seq.filter(F.col("run_id").isNotNull()).select("run_id", "id", change.alias("change"))


RUN_CHANGE_LOG_SQL = f"""
WITH w AS (
  SELECT run_id, id, struct_pack(name := {UPPER_NAME}, username, email, phone, website, company, address) AS content
  FROM user_records WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY fetched_at DESC, response_id DESC, email NULLS LAST, {FINGERPRINT}) = 1),
a AS (
  SELECT NULL::BIGINT AS run_id, id, struct_pack(name, username, email, phone, website, company, address) AS content
  FROM published_users
  UNION ALL SELECT * FROM w),
s AS (
  SELECT *, lag(content) OVER (PARTITION BY id ORDER BY run_id NULLS FIRST) AS prev,
         row_number() OVER (PARTITION BY id ORDER BY run_id NULLS FIRST) > 1 AS has_prev
  FROM a)
SELECT run_id, id,
       CASE WHEN NOT has_prev THEN 'inserted' WHEN content IS DISTINCT FROM prev THEN 'updated' ELSE 'unchanged' END AS change
FROM s WHERE run_id IS NOT NULL
"""


def merged_users(published: DataFrame, raw: DataFrame) -> DataFrame:
    """Latest landed version of every id over the published rows; published
    ids never landed are kept with a null ``updated_run``."""
    cur = current_users(raw).select(*USER_COLUMNS, F.col("run_id").alias("updated_run"))
    keep = published.join(cur.select("id"), "id", "left_anti").select(*USER_COLUMNS, F.lit(None).cast("bigint").alias("updated_run"))
    return cur.unionByName(keep)


def upsert_users_table(spark: SparkSession, root: str) -> DataFrame:
    """Merge the latest landed version of every customer into the published
    users table and publish the result as one catalog table swap."""
    merged = merged_users(read_named(spark, root, "published_users"), raw_records(spark, root))
    base = work_folder(spark, "users_table")
    table = load_table(merged, "recordflow_users.users", base)
    return spark.table(table)


UPSERTED_USERS_SQL = f"""
WITH {LATEST_USERS},
c AS (SELECT id, {UPPER_NAME} AS name, username, email, phone, website, company, address, run_id AS updated_run FROM latest)
SELECT * FROM c
UNION ALL
SELECT id, name, username, email, phone, website, company, address, NULL::BIGINT FROM published_users p
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.id = p.id)
"""


def caught_up_users(published: DataFrame, raw: DataFrame, pending: DataFrame) -> DataFrame:
    """``merged_users`` with the newest record of every id in ``pending``, the
    typed records of runs that were not landed, in front."""
    newest = first_by_key(drop_null_keys(pending, ["id"]), ["id"], RUN_WINNER_ORDER).select(*USER_COLUMNS, F.col("run_id").alias("updated_run"))
    others = merged_users(published, raw).join(newest.select("id"), "id", "left_anti")
    return uppercase(newest.unionByName(others), ["name"])


def catch_up_users_table(spark: SparkSession, root: str) -> DataFrame:
    """Land every run that was fetched but never landed, one folder per run, set
    its bad responses aside, and bring the users table up to date with it in one
    swap. The same responses once more change nothing."""
    base = work_folder(spark, "catch-up")
    pending = read_named(spark, root, "runs").filter(~F.col("landed")).select("run_id")
    replies = read_named(spark, root, "api_responses").filter(F.col("body").isNotNull()).join(pending, "run_id", "left_semi")
    landed = ingest(classify_bodies(spread(replies)), f"{base}/landing")
    users = typed_users(landed, ("response_id", "run_id", "position")).join(replies.select("response_id", "requested_at"), "response_id")
    merged = caught_up_users(read_named(spark, root, "published_users"), raw_records(spark, root), users)
    return read_table(spark, load_table(merged, f"recordflow_{uuid.uuid4().hex[:12]}.users", f"{base}/table"))


CAUGHT_UP_USERS_SQL = f"""
WITH {LATEST_USERS},
parsed AS ({PARSED_USERS_SQL}),
n AS (
  SELECT id, {UPPER_NAME} AS name, username, email, phone, website, company, address, run_id AS updated_run
  FROM parsed JOIN (SELECT response_id, run_id, requested_at FROM api_responses) USING (response_id)
  WHERE id IS NOT NULL AND run_id IN (SELECT run_id FROM runs WHERE NOT landed)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY requested_at DESC, response_id DESC, position DESC) = 1),
c AS (
  SELECT * FROM n
  UNION ALL
  SELECT id, {UPPER_NAME}, username, email, phone, website, company, address, run_id FROM latest WHERE id NOT IN (SELECT id FROM n))
SELECT * FROM c
UNION ALL
SELECT id, {UPPER_NAME}, username, email, phone, website, company, address, NULL::BIGINT FROM published_users p
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.id = p.id)
"""
