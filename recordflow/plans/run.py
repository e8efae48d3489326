"""One whole run: fetch pages, check and land responses, clean, write Parquet,
load the users table and summarise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.jobs.fetching import ingest, read_landed
from recordflow.operators.clean import drop_null_keys, project, uppercase
from recordflow.operators.ordering import first_by_key
from recordflow.operators.responses import check_status, classify_bodies, typed_users
from recordflow.plans.models import ModelFactory
from recordflow.plans.summaries import batch_prompts, generate_once, stored_replies, summarize_sample
from recordflow.schemas import CONTACT_COLUMNS, USER_COLUMNS
from recordflow.sources.catalog import load_table, read_table
from recordflow.sources.files import mark_path, path_exists, read_parquet, write_parquet
from recordflow.sources.http import TransportFactory, fetch, urllib_transport

# Which record of an id wins inside one run: the latest response, then the
# larger response id, then the later position in the body.
RUN_WINNER_ORDER = [("requested_at", True, True), ("response_id", True, True), ("position", True, True)]


STAGES = ("fetch", "land", "clean", "load", "summarise")


def land(spark: SparkSession, responses: DataFrame, run_id: int, base: str) -> None:
    """Check the responses of ``run_id`` and land their records as raw JSON."""
    mine = responses.filter((F.col("run_id") == run_id) & F.col("body").isNotNull())
    ingest(classify_bodies(mine), f"{base}/landing")


def landed(spark: SparkSession, run_id: int, base: str) -> DataFrame:
    return read_landed(spark, f"{base}/landing").filter(F.col("run_id") == run_id)


def clean(spark: SparkSession, responses: DataFrame, run_id: int, base: str) -> None:
    """Write one cleaned record per customer that ``run_id`` landed."""
    times = responses.filter(F.col("run_id") == run_id).select("response_id", "requested_at")
    users = typed_users(landed(spark, run_id, base), ("response_id", "position")).join(times, "response_id")
    latest = first_by_key(drop_null_keys(users, ["id"]), ["id"], RUN_WINNER_ORDER)
    write_parquet(project(uppercase(latest), USER_COLUMNS), f"{base}/processed")


def load(spark: SparkSession, base: str, table: str) -> None:
    """Put the cleaned records in the place of the table's."""
    load_table(read_parquet(spark, f"{base}/processed"), table, f"{base}/table")


def run_once(
    spark: SparkSession,
    responses: DataFrame,
    run_id: int,
    base: str,
    table: str,
    model_factory: ModelFactory,
    limit: int = 10,
) -> DataFrame:
    """Run ``run_id`` from its stored responses through every layer.

    Layers live under ``base``: ``landing`` (raw JSON per run and the
    quarantine), ``processed`` (cleaned Parquet), the catalog ``table`` and
    ``summary``. Each layer is rebuilt from the one before it. Returns one row:
    run_id, n_landed, n_clean, prompt, response.
    """
    land(spark, responses, run_id, base)
    clean(spark, responses, run_id, base)
    load(spark, base, table)
    published = read_table(spark, table, CONTACT_COLUMNS)
    summary = summarize_sample(published, model_factory, f"{base}/summary", limit=limit, order_by=["id"])
    return summary.select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(landed(spark, run_id, base).count()).cast("bigint").alias("n_landed"),
        F.lit(published.count()).cast("bigint").alias("n_clean"),
        "prompt",
        "response",
    )


def run_from_urls(
    spark: SparkSession,
    targets: DataFrame,
    run_id: int,
    base: str,
    table: str,
    model_factory: ModelFactory,
    transport: TransportFactory = urllib_transport,
    on_error: str = "fail",
    partitions: int | None = None,
    batch_size: int = 10,
    until: str = "summarise",
) -> DataFrame | None:
    """Fetch the pages of ``targets(target_id, url)``, take them through every
    layer, as ``run_once`` does, and summarise all customers.

    A finished stage leaves a mark under ``base``. So a run that broke off and is
    started again with the same ``run_id`` goes on after its last finished stage,
    and neither fetches a page nor asks the model a second time. ``until`` names
    the last stage of this start; the others are left to a later one.

    With ``on_error="fail"`` a page without a good reply ends the run before
    anything is landed, and the layers of earlier runs stay as they are; started
    again with ``"drop"``, the run sets such replies aside in the quarantine.
    Targets may bring the ``response_id`` and ``requested_at`` of their replies,
    which decide between records of one customer; by default these are the
    target and the present. Returns one row per prompt of ``batch_size``
    customers: run_id, n_landed, n_clean, batch_id, n_records, prompt, response;
    nothing if the run stops earlier.
    """
    replies, prompts = f"{base}/responses/{run_id}", f"{base}/prompts/{run_id}"

    def fetch_pages() -> None:
        given = {"response_id": F.col("target_id"), "requested_at": F.current_timestamp()}
        known = [(F.col(name) if name in targets.columns else value).alias(name) for name, value in given.items()]
        pages = fetch(targets.select("target_id", "url", *known), transport=transport, partitions=partitions)
        write_parquet(pages.withColumn("run_id", F.lit(run_id).cast("bigint")), replies)

    def land_replies() -> None:
        stored = read_parquet(spark, replies)
        check_status(stored, on_error)
        land(spark, stored, run_id, base)

    def ask_model() -> None:
        write_parquet(batch_prompts(read_table(spark, table, CONTACT_COLUMNS), batch_size), prompts)
        generate_once(read_parquet(spark, prompts), "prompt", model_factory, f"{base}/summary")

    steps = {
        "fetch": fetch_pages,
        "land": land_replies,
        "clean": lambda: clean(spark, read_parquet(spark, replies), run_id, base),
        "load": lambda: load(spark, base, table),
        "summarise": ask_model,
    }
    for stage in STAGES[: STAGES.index(until) + 1]:
        mark = f"{base}/finished/{run_id}/{stage}"
        if not path_exists(spark, mark):
            steps[stage]()
            mark_path(spark, mark)
    if until != STAGES[-1]:
        return None
    asked = read_parquet(spark, prompts)
    n_clean = asked.agg(F.coalesce(F.sum("n_records"), F.lit(0))).first()[0]
    return generate_once(asked, "prompt", model_factory, f"{base}/summary").select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(landed(spark, run_id, base).count()).cast("bigint").alias("n_landed"),
        F.lit(n_clean).cast("bigint").alias("n_clean"),
        F.col("batch_id").cast("bigint").alias("batch_id"),
        F.col("n_records").cast("bigint").alias("n_records"),
        "prompt",
        "response",
    )


def stage_rows(spark: SparkSession, run_id: int, base: str, table: str) -> DataFrame:
    """What each stage of a finished ``run_from_urls`` delivered: replies,
    records, customers, rows of the table, and answered prompts, as
    ``(stage, n_rows)``."""
    answered = read_parquet(spark, f"{base}/prompts/{run_id}").join(stored_replies(spark, f"{base}/summary").filter("error is null"), "prompt")
    layers = [read_parquet(spark, f"{base}/responses/{run_id}"), landed(spark, run_id, base), read_parquet(spark, f"{base}/processed"), read_table(spark, table), answered]
    return spark.createDataFrame([(stage, layer.count()) for stage, layer in zip(STAGES, layers, strict=True)], "stage string, n_rows bigint")
