"""Jobs over the fetch log: response checks, body parsing and landing,
schema profiling, and reports on targets, hosts and runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.web import hour_start, page_url, url_host
from recordflow.operators.responses import broken_off, check_status, classify_bodies, element_rows, is_bad_status, listed_elements, typed_users
from recordflow.session import cut_lineage, spread, work_folder
from recordflow.sources.files import staging_folder, write_parquet
from recordflow.sources.layout import replace_runs
from recordflow.sources.tables import read_named

# Keys a user object is expected to carry.
EXPECTED_KEYS = ["id", "name", "username", "email", "address", "phone", "website", "company"]

_HOST_SQL = "lower(nullif(regexp_extract(trim({u}), '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)', 1), ''))"


def responses(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "api_responses")


def check_response_status(spark: SparkSession, root: str, on_error: str = "drop") -> DataFrame:
    """Responses with a 2xx status and no transport error."""
    return check_status(responses(spark, root), on_error).select("response_id", "target_id", "run_id", "status")


GOOD_STATUS_SQL = """
SELECT response_id, target_id, run_id, status FROM api_responses
WHERE status >= 200 AND status < 300 AND error IS NULL
"""


def checked_responses(spark: SparkSession, root: str) -> DataFrame:
    """Responses with a body, classified as good or with a reason."""
    return classify_bodies(spread(responses(spark, root).filter(F.col("body").isNotNull())))


def parse_bodies(checked: DataFrame, on_bad: str = "fail", skipped: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed user rows of the good bodies of status-200 responses, and the
    responses whose bodies could not be read, with the reason.

    ``on_bad="fail"`` first checks and raises on the first unreadable
    status-200 body without a transport error; ``"skip"`` leaves such
    bodies out without an extra pass. ``skipped`` then counts them as
    ``n_skipped`` while the rows are read.
    """
    if on_bad not in ("fail", "skip"):
        raise ValueError(f"unknown on_bad: {on_bad}")
    ok = checked.filter((F.col("status") == 200) & F.col("error").isNull())
    if skipped is not None:
        ok = ok.observe(skipped, F.count_if(F.col("reason").isNotNull()).alias("n_skipped"))
    bad = ok.filter(F.col("reason").isNotNull()).select("response_id", "run_id", "reason")
    if on_bad == "fail":
        first = bad.limit(1).collect()
        if first:
            raise ValueError(f"response {first[0]['response_id']} has an unreadable body ({first[0]['reason']})")
    return typed_users(element_rows(ok, ("response_id", "run_id"))), bad


def parse_response_bodies(spark: SparkSession, root: str, skipped: Observation | None = None) -> DataFrame:
    """Typed user rows from every readable status-200 body. Bad ones are skipped,
    and counted by ``skipped`` if given."""
    rows, _ = parse_bodies(checked_responses(spark, root), on_bad="skip", skipped=skipped)
    return rows


def recover_truncated_responses(spark: SparkSession, root: str) -> DataFrame:
    """The complete user objects of bodies that break off midway. Their pages,
    also those without a complete object, are listed to be fetched again."""
    broken = cut_lineage(broken_off(checked_responses(spark, root)).select("response_id", "run_id", "url", "elements"))
    again = broken.select("response_id", "run_id", page_url("url").alias("url"), F.size("elements").alias("n_recovered"))
    write_parquet(again, f"{work_folder(spark, 'recovered')}/fetch-again")
    return listed_elements(broken)


def ingest(checked: DataFrame, out: str) -> DataFrame:
    """Land the records of good responses and quarantine the bad ones.

    The classification is checkpointed first, so no run's records are
    landed before all of its responses are checked. Records go to
    ``out/raw`` as JSON lines and bad responses with their reason to
    ``out/quarantine``, both in one folder per run. A rerun replaces all that
    was there of its runs and leaves other runs alone. Returns the landed rows
    as read back.
    """
    spark = checked.sparkSession
    checked = cut_lineage(checked.drop("body"))
    runs = [r["run_id"] for r in checked.select("run_id").distinct().collect()]
    bad = checked.filter(F.col("reason").isNotNull()).select("response_id", "target_id", "run_id", "status", "error", "reason")
    replace_runs(bad, runs, f"{out}/quarantine", "parquet")
    replace_runs(element_rows(checked), runs, f"{out}/raw", "json")
    return read_landed(spark, out)


def read_landed(spark: SparkSession, out: str) -> DataFrame:
    """The records that ``ingest`` landed under ``out``."""
    schema = T.StructType(
        [
            T.StructField("response_id", T.LongType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("id", T.LongType()),
            T.StructField("record", T.StringType()),
            T.StructField("run_id", T.LongType()),
        ]
    )
    landed = spark.read.schema(schema).json(f"{out}/raw").filter(F.col("response_id").isNotNull())
    return landed.select("response_id", "run_id", "position", "id", "record")


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The responses that ``ingest`` set aside under ``out``, with the reason."""
    schema = "response_id bigint, target_id bigint, status int, error string, reason string, run_id bigint"
    return spark.read.schema(schema).parquet(f"{out}/quarantine").filter(F.col("response_id").isNotNull())


def ingest_api_responses(spark: SparkSession, root: str) -> DataFrame:
    """Check stored responses, land the records of good bodies per run and
    quarantine the rest; returns the landed records."""
    return ingest(checked_responses(spark, root), work_folder(spark, "ingest"))


def infer_schema_rows(elements: DataFrame) -> DataFrame:
    """One row per field path of the user objects: the type a JSON reader
    infers over all of them, and in how many objects the path is non-null.

    Inference runs as Spark's JSON reader over the element texts, written
    once to a staging folder, so it is distributed like any read.
    """
    spark = elements.sparkSession
    if elements.limit(1).count() == 0:
        return spark.createDataFrame([], "path string, spark_type string, n_present bigint")
    stage = staging_folder(spark)
    elements.select(F.col("record").alias("value")).write.mode("overwrite").text(stage)
    inferred = spark.read.json(stage).schema
    paths: list[tuple[list[str], T.DataType]] = []

    def walk(st: T.StructType, parents: list[str]) -> None:
        for f in st.fields:
            paths.append(([*parents, f.name], f.dataType))
            if isinstance(f.dataType, T.StructType):
                walk(f.dataType, [*parents, f.name])

    walk(inferred, [])
    if not paths:
        return spark.createDataFrame([], "path string, spark_type string, n_present bigint")
    parsed = elements.select(F.from_json("record", inferred).alias("r"))

    def field(path: list[str]) -> F.Column:
        c = F.col("r")
        for part in path:
            c = c.getField(part)
        return c

    counts = parsed.agg(*[F.count(field(p)).alias(f"c{i}") for i, (p, _) in enumerate(paths)])
    kinds = [("struct" if isinstance(t, T.StructType) else t.simpleString()) for _, t in paths]
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(".".join(p)).alias("path"), F.lit(k).alias("spark_type"), F.col(f"c{i}").alias("n_present"))
                for i, ((p, _), k) in enumerate(zip(paths, kinds))
            ]
        )
    )
    return counts.select(stacked.alias("s")).select("s.path", "s.spark_type", F.col("s.n_present").cast("bigint").alias("n_present"))


def infer_response_schema(spark: SparkSession, root: str) -> DataFrame:
    """The merged schema of all user objects in good response bodies."""
    checked = checked_responses(spark, root)
    return infer_schema_rows(element_rows(checked))


def schema_drift_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Per run, user objects with unexpected or missing keys, text or null
    ids, and status-200 bodies that are not JSON objects or arrays."""
    checked = checked_responses(spark, root)
    elems = element_rows(checked).withColumn("raw_id", F.from_json("record", "id variant")["id"])
    keys = F.json_object_keys("record")
    expected = F.array(*[F.lit(k) for k in EXPECTED_KEYS])
    id_type = F.schema_of_variant("raw_id")
    per_obj = elems.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.count(F.when(F.size(F.array_except(keys, expected)) > 0, 1)).alias("n_extra_keys"),
        F.count(F.when(F.size(F.array_except(expected, keys)) > 0, 1)).alias("n_missing_keys"),
        F.count(F.when(id_type == "STRING", 1)).alias("n_text_ids"),
        F.count(F.when(F.col("raw_id").isNull() | (id_type == "VOID"), 1)).alias("n_null_ids"),
    )
    # Counted with a conditional aggregate rather than a filter, so the body
    # checks run after the spread, not inside the scan.
    no_container = F.col("reason").isin("empty", "not_json") | (F.col("shape") == "value")
    unreadable = (F.col("status") == 200) & F.col("error").isNull() & no_container
    bad_bodies = checked.groupBy("run_id").agg(F.count(F.when(unreadable, 1)).alias("n_bad_bodies"))
    out = per_obj.join(bad_bodies, "run_id", "left")
    cols = ["n_objects", "n_extra_keys", "n_missing_keys", "n_text_ids", "n_null_ids", "n_bad_bodies"]
    return out.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def _targets(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "fetch_targets").select("target_id", "run_id", page_url("url").alias("url"))


def _latest(cols) -> F.Column:
    """The values of the latest response by request time, then response id."""
    return F.max_by(F.struct(*cols), F.struct("requested_at", "response_id"))


def retry_plan_failed_targets(spark: SparkSession, root: str) -> DataFrame:
    """Pages (run, normalised url) that never returned status 200, with their
    attempt count and last failure."""
    t = _targets(spark, root)
    r = responses(spark, root).select("target_id", "requested_at", "response_id", "status", "error")
    per_page = (
        t.join(r, "target_id", "left")
        .groupBy("run_id", "url")
        .agg(
            F.count("response_id").alias("n_attempts"),
            F.max(F.coalesce(F.col("status") == 200, F.lit(False))).alias("done"),
            _latest(["status", "error"]).alias("last"),
        )
    )
    return per_page.filter(~F.col("done")).select(
        "run_id", "url", "n_attempts", F.col("last.status").alias("last_status"), F.col("last.error").alias("last_error")
    )


RETRY_PLAN_SQL = """
WITH t AS (SELECT target_id, run_id, lower(trim(url)) AS url FROM fetch_targets),
j AS (SELECT t.run_id, t.url, r.* EXCLUDE (run_id, url, target_id) FROM t LEFT JOIN api_responses r USING (target_id)),
g AS (
  SELECT run_id, url, count(response_id) AS n_attempts, bool_or(coalesce(status = 200, false)) AS done,
         arg_max(struct_pack(status, error), struct_pack(requested_at, response_id)) FILTER (WHERE response_id IS NOT NULL) AS last
  FROM j GROUP BY run_id, url)
SELECT run_id, url, n_attempts, last.status AS last_status, last.error AS last_error FROM g WHERE NOT done
"""


def resume_stopped_runs(spark: SparkSession, root: str) -> DataFrame:
    """Pages that runs not marked succeeded still have to fetch."""
    runs = read_named(spark, root, "runs").filter(F.col("status") != "succeeded").select("run_id")
    t = _targets(spark, root).join(runs, "run_id", "left_semi")
    r = responses(spark, root).select("target_id", "requested_at", "response_id", "status")
    per_target = t.join(r, "target_id", "left")
    per_page = per_target.groupBy("run_id", "url").agg(
        F.countDistinct("target_id").alias("n_targets"),
        F.count("response_id").alias("n_attempts"),
        F.max(F.coalesce(F.col("status") == 200, F.lit(False))).alias("done"),
        _latest(["status"]).alias("last"),
    )
    return per_page.filter(~F.col("done")).select(
        "run_id", "url", "n_targets", "n_attempts", F.col("last.status").alias("last_status")
    )


RESUME_PAGES_SQL = """
WITH t AS (SELECT target_id, run_id, lower(trim(url)) AS url FROM fetch_targets
           WHERE run_id IN (SELECT run_id FROM runs WHERE status <> 'succeeded')),
j AS (SELECT t.run_id, t.url, t.target_id, r.response_id, r.requested_at, r.status
      FROM t LEFT JOIN api_responses r USING (target_id)),
g AS (
  SELECT run_id, url, count(DISTINCT target_id) AS n_targets, count(response_id) AS n_attempts,
         bool_or(coalesce(status = 200, false)) AS done,
         (arg_max(struct_pack(status), struct_pack(requested_at, response_id)) FILTER (WHERE response_id IS NOT NULL)).status AS last_status
  FROM j GROUP BY run_id, url)
SELECT run_id, url, n_targets, n_attempts, last_status FROM g WHERE NOT done
"""


def fetch_attempts_per_target(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, success and time spent for each fetch target."""
    t = read_named(spark, root, "fetch_targets").select("target_id", "run_id")
    r = responses(spark, root).select("target_id", "attempt", "requested_at", "status", "elapsed_ms")
    per = r.groupBy("target_id").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.min(F.when(F.col("status") == 200, F.col("attempt"))).alias("success_attempt"),
        F.min("requested_at").alias("first_requested_at"),
        F.sum("elapsed_ms").alias("total_elapsed_ms"),
    )
    return t.join(per, "target_id", "left").select(
        "target_id",
        "run_id",
        F.coalesce("n_attempts", F.lit(0)).cast("bigint").alias("n_attempts"),
        F.col("success_attempt").isNotNull().alias("succeeded"),
        F.col("success_attempt").cast("int").alias("success_attempt"),
        "first_requested_at",
        F.coalesce("total_elapsed_ms", F.lit(0)).cast("bigint").alias("total_elapsed_ms"),
    )


ATTEMPTS_PER_TARGET_SQL = """
SELECT t.target_id, t.run_id, count(r.response_id) AS n_attempts,
       coalesce(bool_or(r.status = 200), false) AS succeeded,
       min(r.attempt) FILTER (WHERE r.status = 200) AS success_attempt,
       min(r.requested_at) AS first_requested_at, CAST(coalesce(sum(r.elapsed_ms), 0) AS BIGINT) AS total_elapsed_ms
FROM fetch_targets t LEFT JOIN api_responses r USING (target_id)
GROUP BY t.target_id, t.run_id
"""


def error_rates_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Responses per host and UTC hour by outcome class."""
    r = responses(spark, root)
    s = F.col("status")
    g = r.groupBy(url_host("url").alias("host"), hour_start("requested_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when((s >= 200) & (s < 300), 1)).alias("n_2xx"),
        F.count(F.when((s >= 400) & (s < 500), 1)).alias("n_4xx"),
        F.count(F.when((s >= 500) & (s < 600), 1)).alias("n_5xx"),
        F.count(F.when(s.isNull(), 1)).alias("n_no_reply"),
    )
    return g.withColumn("error_rate", (F.col("n") - F.col("n_2xx")) / F.col("n"))


ERROR_RATES_SQL = f"""
SELECT {_HOST_SQL.format(u='url')} AS host, date_trunc('hour', requested_at) AS hour, count(*) AS n,
       count(*) FILTER (WHERE status >= 200 AND status < 300) AS n_2xx,
       count(*) FILTER (WHERE status >= 400 AND status < 500) AS n_4xx,
       count(*) FILTER (WHERE status >= 500 AND status < 600) AS n_5xx,
       count(*) FILTER (WHERE status IS NULL) AS n_no_reply,
       (count(*) - count(*) FILTER (WHERE status >= 200 AND status < 300)) / count(*) AS error_rate
FROM api_responses GROUP BY 1, 2
"""


def latency_quantiles_by_host(spark: SparkSession, root: str) -> DataFrame:
    """Median, 95th and 99th percentile response time per host, from a
    mergeable quantile sketch (relative rank error 1e-4)."""
    r = responses(spark, root).filter(F.col("elapsed_ms").isNotNull())
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], 10000)
    g = r.groupBy(url_host("url").alias("host")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("host", "n", *[F.col("q")[i].cast("bigint").alias(f"p{p}") for i, p in enumerate([50, 95, 99])])


def run_fetch_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run: targets, pages fetched, attempts, failures, slowest call."""
    runs = read_named(spark, root, "runs").select("run_id", "status")
    t = read_named(spark, root, "fetch_targets").select("target_id", "run_id")
    r = responses(spark, root).select("target_id", "status", "elapsed_ms")
    per_target = r.groupBy("target_id").agg(
        F.count(F.lit(1)).alias("a"),
        F.count(F.when(F.coalesce(F.col("status") != 200, F.lit(True)), 1)).alias("f"),
        F.max(F.coalesce(F.col("status") == 200, F.lit(False))).alias("ok"),
        F.max("elapsed_ms").alias("mx"),
    )
    per_run = (
        t.join(per_target, "target_id", "left")
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("n_targets"),
            F.count(F.when(F.col("ok"), 1)).alias("n_pages_ok"),
            F.sum(F.coalesce("a", F.lit(0))).alias("n_attempts"),
            F.sum(F.coalesce("f", F.lit(0))).alias("n_failed"),
            F.max("mx").alias("max_elapsed_ms"),
        )
    )
    out = runs.join(per_run, "run_id", "left")
    return out.select(
        "run_id",
        "status",
        F.coalesce("n_targets", F.lit(0)).cast("bigint").alias("n_targets"),
        F.coalesce("n_pages_ok", F.lit(0)).cast("bigint").alias("n_pages_ok"),
        F.coalesce("n_attempts", F.lit(0)).cast("bigint").alias("n_attempts"),
        F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed"),
        F.col("max_elapsed_ms").cast("int").alias("max_elapsed_ms"),
        F.when(F.col("n_targets") > 0, F.col("n_pages_ok") / F.col("n_targets")).alias("success_rate"),
    )


RUN_FETCH_REPORT_SQL = """
WITH pt AS (
  SELECT target_id, count(*) AS a, count(*) FILTER (WHERE status IS DISTINCT FROM 200) AS f,
         bool_or(coalesce(status = 200, false)) AS ok, max(elapsed_ms) AS mx
  FROM api_responses GROUP BY target_id),
pr AS (
  SELECT t.run_id, count(*) AS n_targets, count(*) FILTER (WHERE ok) AS n_pages_ok,
         sum(coalesce(a, 0)) AS n_attempts, sum(coalesce(f, 0)) AS n_failed, max(mx) AS max_elapsed_ms
  FROM fetch_targets t LEFT JOIN pt USING (target_id) GROUP BY t.run_id)
SELECT run_id, status, coalesce(n_targets, 0) AS n_targets, coalesce(n_pages_ok, 0) AS n_pages_ok,
       CAST(coalesce(n_attempts, 0) AS BIGINT) AS n_attempts, CAST(coalesce(n_failed, 0) AS BIGINT) AS n_failed,
       CAST(max_elapsed_ms AS INTEGER) AS max_elapsed_ms,
       CASE WHEN n_targets > 0 THEN n_pages_ok / n_targets END AS success_rate
FROM runs LEFT JOIN pr USING (run_id)
"""


def _text(path: str) -> str:
    return f"json_extract_string(elem, '$.{path}')"


PARSED_USERS_SQL = f"""
WITH r AS (
  SELECT response_id, trim(body) AS b FROM api_responses
  WHERE body IS NOT NULL AND status = 200 AND error IS NULL),
g AS (
  SELECT *, CASE WHEN starts_with(b, '{{') THEN '[' || b || ']' ELSE b END AS w FROM r
  WHERE json_valid(b) AND (ends_with(b, ']') OR ends_with(b, '}}'))),
e AS (
  SELECT response_id, unnest(json_transform(w, '["JSON"]')) AS elem,
         generate_subscripts(json_transform(w, '["JSON"]'), 1) - 1 AS position
  FROM g WHERE json_type(w) = 'ARRAY'),
objects AS (SELECT response_id FROM e GROUP BY response_id HAVING bool_and(json_type(elem) = 'OBJECT'))
SELECT response_id, CAST(position AS INTEGER) AS position,
       CASE WHEN regexp_full_match({_text('id')}, '-?[0-9]{{1,18}}') THEN CAST({_text('id')} AS BIGINT) END AS id,
       {_text('name')} AS name, {_text('username')} AS username, {_text('email')} AS email,
       {_text('phone')} AS phone, {_text('website')} AS website,
       CASE WHEN json_type(elem, '$.company') = 'OBJECT' THEN
         struct_pack(name := {_text('company.name')}, catchPhrase := {_text('company.catchPhrase')}, bs := {_text('company.bs')}) END AS company,
       CASE WHEN json_type(elem, '$.address') = 'OBJECT' THEN
         struct_pack(street := {_text('address.street')}, suite := {_text('address.suite')}, city := {_text('address.city')},
                     zipcode := {_text('address.zipcode')},
                     geo := CASE WHEN json_type(elem, '$.address.geo') = 'OBJECT' THEN
                              struct_pack(lat := {_text('address.geo.lat')}, lng := {_text('address.geo.lng')}) END) END AS address
FROM e JOIN objects USING (response_id)
"""


#: Milliseconds: the first retry delay, the longest one, and the fetch timeout.
FIRST_DELAY, LONGEST_DELAY, TIMEOUT = 1_000, 30_000, 30_000


def fetch_backoff_plan(spark: SparkSession, root: str) -> DataFrame:
    """Retry delay and concurrency to use for each host in the next run.

    A run went badly for a host if more than 15% of its responses failed or the
    95th percentile of their time reached the timeout. Each bad run halves the
    concurrency and doubles the delay; each other one adds a slot and resets
    the delay. The percentile needs no sorting: it is below the timeout if
    enough responses are.
    """
    timed = F.count("elapsed_ms")
    in_time = F.count(F.when(F.col("elapsed_ms") < TIMEOUT, 1))
    failed = F.count(F.when(is_bad_status(), 1))
    slow = (timed > 0) & (in_time < F.floor((timed * 95 + 99) / 100))
    runs = (
        responses(spark, root)
        .groupBy(url_host("url").alias("host"), "run_id")
        .agg(((failed * 100 > F.count("*") * 15) | slow).alias("bad"))
        .groupBy("host")
        .agg(F.array_sort(F.collect_list(F.struct("run_id", "bad"))).alias("runs"))
    )

    def after(state: F.Column, run: F.Column) -> F.Column:
        delay, slots = state["delay"], state["slots"]
        return F.struct(
            F.when(run["bad"], F.least(delay * 2, F.lit(LONGEST_DELAY))).otherwise(FIRST_DELAY).cast("long").alias("delay"),
            F.when(run["bad"], F.greatest(F.floor(slots / 2), F.lit(1))).otherwise(slots + 1).cast("long").alias("slots"),
        )

    start = F.struct(F.lit(FIRST_DELAY).cast("long").alias("delay"), F.lit(1).cast("long").alias("slots"))
    plan = runs.withColumn("end", F.aggregate("runs", start, after))
    n_bad = F.size(F.filter("runs", lambda r: r["bad"])).cast("long")
    return plan.select("host", F.size("runs").cast("long").alias("n_runs"), n_bad.alias("n_bad_runs"), F.col("end.delay").alias("retry_delay_ms"), F.col("end.slots").alias("concurrency"))


BACKOFF_PLAN_SQL = f"""
WITH RECURSIVE runs AS (
  SELECT {_HOST_SQL.format(u="url")} AS host, run_id,
         100 * count(*) FILTER (WHERE status IS NULL OR status < 200 OR status >= 300 OR error IS NOT NULL) > 15 * count(*)
         OR coalesce(list_sort(list(elapsed_ms) FILTER (WHERE elapsed_ms IS NOT NULL))
                     [CAST((95 * count(elapsed_ms) + 99) // 100 AS BIGINT)] >= {TIMEOUT}, false) AS bad
  FROM api_responses GROUP BY 1, 2),
steps AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY run_id) AS k FROM runs),
walk AS (
  SELECT DISTINCT host, CAST(0 AS BIGINT) AS k, CAST({FIRST_DELAY} AS BIGINT) AS delay, CAST(1 AS BIGINT) AS slots FROM steps
  UNION ALL
  SELECT w.host, s.k, CASE WHEN s.bad THEN least(2 * w.delay, {LONGEST_DELAY}) ELSE {FIRST_DELAY} END,
         CASE WHEN s.bad THEN greatest(w.slots // 2, 1) ELSE w.slots + 1 END
  FROM walk w JOIN steps s ON s.host = w.host AND s.k = w.k + 1)
SELECT host, count(*) AS n_runs, count(*) FILTER (WHERE bad) AS n_bad_runs,
       any_value(delay) AS retry_delay_ms, any_value(slots) AS concurrency
FROM steps JOIN (SELECT host, max_by(delay, k) AS delay, max_by(slots, k) AS slots FROM walk GROUP BY host) USING (host) GROUP BY host
"""
