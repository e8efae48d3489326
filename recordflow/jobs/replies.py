"""Jobs over the log of summarising-model calls: reply format, bullet
points, leaked contact data, latency, retries and cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.replies import bullet_text, emails_in, is_bullet, phone_count, reply_lines
from recordflow.functions.text import is_blank
from recordflow.operators.ordering import first_by_key
from recordflow.sources.tables import read_named

LATEST_CALL = [("requested_at", True, True), ("reply_id", True, True)]


def replies(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "model_replies")


def check_reply_bullets(spark: SparkSession, root: str) -> DataFrame:
    """Bullet, other and repeated lines of each successful reply."""
    ok = replies(spark, root).filter(F.col("status") == "ok")
    lines = reply_lines("reply")
    bullets = F.filter(lines, is_bullet)
    others = F.filter(lines, lambda x: ~is_bullet(x) & ~is_blank(x))
    texts = F.transform(bullets, bullet_text)
    out = ok.select(
        "reply_id",
        F.size(bullets).alias("n_bullets"),
        F.size(others).alias("n_other"),
        (F.size(texts) - F.size(F.array_distinct(texts))).alias("n_repeated"),
    )
    return out.withColumn("well_formed", (F.col("n_bullets") == 5) & (F.col("n_other") == 0))


def latest_calls(spark: SparkSession, root: str) -> DataFrame:
    """The latest call of each batch."""
    return first_by_key(replies(spark, root), ["batch_id"], LATEST_CALL)


def explode_reply_bullets(spark: SparkSession, root: str) -> DataFrame:
    """Bullet points of the latest successful summary of each batch."""
    last = latest_calls(spark, root).filter(F.col("status") == "ok")
    bullets = F.filter(reply_lines("reply"), is_bullet)
    return last.select("batch_id", "run_id", F.posexplode(bullets).alias("p", "line")).select(
        "batch_id", "run_id", (F.col("p") + 1).cast("int").alias("position"), bullet_text(F.col("line")).alias("text")
    )


EXPLODED_BULLETS_SQL = """
WITH last AS (
  SELECT * FROM model_replies QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY requested_at DESC, reply_id DESC) = 1),
l AS (
  SELECT batch_id, run_id, unnest(string_split(reply, chr(10))) AS line, generate_subscripts(string_split(reply, chr(10)), 1) AS i
  FROM last WHERE status = 'ok' AND reply IS NOT NULL),
b AS (SELECT * FROM l WHERE regexp_matches(line, '^ *(- |\\* |• |[0-9]+\\. )'))
SELECT batch_id, run_id, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY i) AS INTEGER) AS position,
       trim(regexp_replace(line, '^ *(- |\\* |• |[0-9]+\\. )', '')) AS text
FROM b
"""


def detect_pii_in_replies(spark: SparkSession, root: str) -> DataFrame:
    """Replies that contain e-mail addresses or phone numbers."""
    r = replies(spark, root).filter(F.col("reply").isNotNull())
    found = r.select("reply_id", "run_id", emails_in("reply").alias("emails"), phone_count("reply").cast("int").alias("n_phones"))
    return found.filter((F.size("emails") > 0) | (F.col("n_phones") > 0))


def reply_latency_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Calls, outcomes and nearest-rank latency percentiles per model.

    ``percentile_disc`` keeps one counter per distinct latency value and
    merges them across tasks, so no model's calls gather in one place.
    """
    r = replies(spark, root)
    s = F.col("status")
    return r.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count(F.when(s == "ok", 1)).alias("n_ok"),
        F.count(F.when(s == "error", 1)).alias("n_error"),
        F.count(F.when(s == "blocked", 1)).alias("n_blocked"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY latency_ms)").cast("bigint").alias("p50_ms"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY latency_ms)").cast("bigint").alias("p95_ms"),
    )


LATENCY_BY_MODEL_SQL = """
SELECT model, count(*) AS n_calls, count(*) FILTER (WHERE status = 'ok') AS n_ok,
       count(*) FILTER (WHERE status = 'error') AS n_error, count(*) FILTER (WHERE status = 'blocked') AS n_blocked,
       CAST(quantile_disc(latency_ms, 0.5) AS BIGINT) AS p50_ms, CAST(quantile_disc(latency_ms, 0.95) AS BIGINT) AS p95_ms
FROM model_replies GROUP BY model
"""


def retry_failed_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Batches whose latest call failed, was blocked or returned no text."""
    r = replies(spark, root)
    n = r.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_calls"))
    last = latest_calls(spark, root)
    failed = last.filter((F.col("status") != "ok") | is_blank("reply"))
    return failed.join(n, "batch_id").select(
        "batch_id", "run_id", "n_calls", F.col("status").alias("last_status"), F.col("error").alias("last_error")
    )


RETRY_SUMMARIES_SQL = """
WITH n AS (SELECT batch_id, count(*) AS n_calls FROM model_replies GROUP BY batch_id),
last AS (SELECT * FROM model_replies QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY requested_at DESC, reply_id DESC) = 1)
SELECT batch_id, run_id, n_calls, status AS last_status, error AS last_error
FROM last JOIN n USING (batch_id)
WHERE status <> 'ok' OR reply IS NULL OR trim(reply) = ''
"""


def summary_cost_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Calls, records, prompt size and model time per run and model."""
    return replies(spark, root).groupBy("run_id", "model").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.sum("n_records").cast("bigint").alias("n_records"),
        F.sum("prompt_chars").cast("bigint").alias("prompt_chars"),
        F.sum("latency_ms").cast("bigint").alias("latency_ms"),
    )


SUMMARY_COST_SQL = """
SELECT run_id, model, count(*) AS n_calls, CAST(sum(n_records) AS BIGINT) AS n_records,
       CAST(sum(prompt_chars) AS BIGINT) AS prompt_chars, CAST(sum(latency_ms) AS BIGINT) AS latency_ms
FROM model_replies GROUP BY run_id, model
"""


PII_REPLIES_SQL = """
WITH m AS (
  SELECT reply_id, run_id,
         regexp_extract_all(reply, '[\\p{L}\\p{Nd}._%+\\-]+@[\\p{L}\\p{Nd}\\-]+(?:\\.[\\p{L}\\p{Nd}\\-]+)+') AS emails,
         CAST(len(list_filter(regexp_extract_all(reply, '[0-9 ().+\\-]+'),
                              lambda r: length(regexp_replace(r, '[^0-9]', '', 'g')) >= 10)) AS INTEGER) AS n_phones
  FROM model_replies WHERE reply IS NOT NULL)
SELECT * FROM m WHERE len(emails) > 0 OR n_phones > 0
"""


def summary_coverage_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Customers of each run that its summary prompts left out or repeated.

    A run's customers are those it landed. ``n_prompts`` counts the batches of
    the run that held one; customers in exactly one are not listed.
    """
    landed = read_named(spark, root, "user_records").select("run_id", "id").filter("id is not null").distinct()
    held = read_named(spark, root, "prompt_records").select("run_id", F.col("customer_id").alias("id"), "batch_id").distinct()
    counts = held.groupBy("run_id", "id").agg(F.count("*").alias("n"))
    n_prompts = F.coalesce("n", F.lit(0)).cast("long")
    return landed.join(counts, ["run_id", "id"], "left").select("run_id", "id", n_prompts.alias("n_prompts")).filter("n_prompts != 1")


SUMMARY_COVERAGE_SQL = """
SELECT r.run_id, r.id, count(DISTINCT p.batch_id) AS n_prompts
FROM (SELECT DISTINCT run_id, id FROM user_records WHERE id IS NOT NULL) r
LEFT JOIN prompt_records p ON p.run_id = r.run_id AND p.customer_id = r.id
GROUP BY 1, 2 HAVING count(DISTINCT p.batch_id) <> 1
"""
