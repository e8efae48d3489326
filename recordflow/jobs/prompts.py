"""Jobs that turn published users into rendered records, batch texts and
prompts for the summarising model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.render import mask_email, mask_phone, render_prompt, render_record
from recordflow.jobs.sqlparts import PROMPT_PREFIX, RECORD
from recordflow.operators.clean import project
from recordflow.operators.ranking import batches_by_position, concat_text
from recordflow.schemas import CONTACT_COLUMNS
from recordflow.sources.tables import read_named

BATCH_SIZE = 10


def contacts(spark: SparkSession, root: str) -> DataFrame:
    return project(read_named(spark, root, "published_users"), CONTACT_COLUMNS)


def project_contact_columns(spark: SparkSession, root: str) -> DataFrame:
    """The five contact columns of the published users table."""
    return contacts(spark, root)


CONTACT_COLUMNS_SQL = "SELECT id, name, email, phone, website FROM published_users"


def take_rows(df: DataFrame, n: int = 10, order_by=None) -> DataFrame:
    """``n`` rows of ``df``: any ``n`` without ``order_by``, else the first
    ``n`` in that order (a top-k, not a global sort)."""
    if order_by is None:
        return df.limit(n)
    return df.orderBy(*order_by).limit(n)


def first_rows_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The ten published users with the lowest ids, five contact columns."""
    return take_rows(contacts(spark, root), 10, ["id"])


FIRST_ROWS_BY_ID_SQL = "SELECT id, name, email, phone, website FROM published_users ORDER BY id LIMIT 10"


def render_contact_records(spark: SparkSession, root: str) -> DataFrame:
    """Each contact row as the five labelled lines of a prompt record."""
    return contacts(spark, root).select("id", render_record().alias("record"))


RENDERED_RECORDS_SQL = f"SELECT id, {RECORD} AS record FROM published_users"


def record_batches(records: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Join rendered records into texts of ``batch_size`` consecutive ids."""
    batched = batches_by_position(records, "id", batch_size)
    return concat_text(batched, "record", "id", "batch_id").select("batch_id", "n_records", "text")


def concat_records_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Rendered records joined by newlines in batches of ten ids in id order."""
    return record_batches(render_contact_records(spark, root))


BATCH_TEXTS_SQL = f"""
WITH r AS (SELECT id, {RECORD} AS record, row_number() OVER (ORDER BY id) - 1 AS rk FROM published_users)
SELECT CAST(floor(rk / 10) AS BIGINT) AS batch_id, count(*) AS n_records,
       string_agg(record, chr(10) ORDER BY id) AS text
FROM r GROUP BY 1
"""


def prompts_of(batches: DataFrame) -> DataFrame:
    return batches.select("batch_id", "n_records", render_prompt("text").alias("prompt"))


def render_summary_prompts(spark: SparkSession, root: str) -> DataFrame:
    """One summarisation prompt per batch of ten records."""
    return prompts_of(concat_records_per_batch(spark, root))


BATCH_PROMPTS_SQL = f"""
WITH r AS (SELECT id, {RECORD} AS record, row_number() OVER (ORDER BY id) - 1 AS rk FROM published_users)
SELECT CAST(floor(rk / 10) AS BIGINT) AS batch_id, count(*) AS n_records,
       {PROMPT_PREFIX} || string_agg(record, chr(10) ORDER BY id) || chr(10) AS prompt
FROM r GROUP BY 1
"""


def serialize_records_json(spark: SparkSession, root: str) -> DataFrame:
    """Each contact row as one compact JSON object, null fields kept."""
    c = contacts(spark, root)
    return c.select("id", F.to_json(F.struct(*CONTACT_COLUMNS), {"ignoreNullFields": "false"}).alias("json"))


def mask_contacts_for_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Rendered contact records with e-mail and phone masked."""
    masked = {"email": mask_email("email"), "phone": mask_phone("phone")}
    return contacts(spark, root).select("id", render_record(masked).alias("record"))
