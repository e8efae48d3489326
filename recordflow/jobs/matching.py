"""Finding customers registered twice: linked groups, reviewed pairs and a
learned matcher."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.contact import phone_national, valid_email_or_null
from recordflow.jobs.cleaning import raw_records
from recordflow.jobs.sqlparts import LATEST_USERS, UPPER_NAME, email_norm, email_valid
from recordflow.operators.clean import uppercase
from recordflow.operators.components import component_roots, connected_components
from recordflow.operators.ordering import first_by_key
from recordflow.operators.versions import latest_by_id
from recordflow.schemas import USER_COLUMNS
from recordflow.sources.tables import read_named


def contact_keys(rows: DataFrame) -> DataFrame:
    """(id, key) for the valid normalised e-mail and the national phone of
    each row; keys of the two kinds never collide."""
    email = valid_email_or_null("email")
    phone = phone_national("phone")
    keys = F.array(
        F.when(email.isNotNull(), F.concat(F.lit("e:"), email)),
        F.when(phone.isNotNull(), F.concat(F.lit("p:"), phone)),
    )
    return rows.select("id", F.explode(keys).alias("key")).filter(F.col("key").isNotNull())


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Ids linked through a shared e-mail or phone, directly or through
    others, with the smallest id of the group and its size."""
    pub = read_named(spark, root, "published_users").select("id", "email", "phone")
    cur = latest_by_id(raw_records(spark, root), ["id", "email", "phone"])
    links = contact_keys(pub.unionByName(cur))
    comp = connected_components(links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        comp.join(sizes, "component")
        .filter(F.col("group_size") >= 2)
        .select("id", F.col("component").alias("group_id"), "group_size")
    )


_PHONE_NATIONAL_SQL = """
CASE WHEN length(d) = 10 THEN d WHEN length(d) = 11 AND starts_with(d, '1') THEN substr(d, 2) END
"""

DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE {LATEST_USERS},
rows AS (SELECT id, email, phone FROM published_users UNION ALL SELECT id, email, phone FROM latest),
k AS (
  SELECT DISTINCT id, key FROM (
    SELECT id, CASE WHEN {email_valid('email')} THEN 'e:' || {email_norm('email')} END AS key FROM rows
    UNION ALL
    SELECT id, CASE WHEN d IS NOT NULL THEN 'p:' || ({_PHONE_NATIONAL_SQL}) END FROM (
      SELECT id, regexp_replace(regexp_extract(phone, '^[^xX]*'), '[^0-9]', '', 'g') AS d FROM rows WHERE phone IS NOT NULL))
  WHERE key IS NOT NULL),
e AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM k a JOIN k b ON a.key = b.key),
walk(src, dst) AS (
  SELECT src, dst FROM e
  UNION
  SELECT w.src, e.dst FROM walk w JOIN e ON w.dst = e.src),
g AS (SELECT src AS id, min(dst) AS group_id FROM walk GROUP BY src),
s AS (SELECT group_id, count(*) AS group_size FROM g GROUP BY group_id)
SELECT id, group_id, group_size FROM g JOIN s USING (group_id) WHERE group_size >= 2
"""


def resolve_pairs(labels: DataFrame) -> DataFrame:
    """One current label per unordered pair: the latest by label time, then
    pair id; with the number of labels and whether they disagree."""
    pairs = labels.select(
        F.least("left_id", "right_id").alias("id_a"),
        F.greatest("left_id", "right_id").alias("id_b"),
        "same",
        "labeled_at",
        "pair_id",
    )
    latest = first_by_key(pairs, ["id_a", "id_b"], [("labeled_at", True, True), ("pair_id", True, True)])
    stats = pairs.groupBy("id_a", "id_b").agg(
        F.count(F.lit(1)).alias("n_labels"), (F.min("same") != F.max("same")).alias("conflicting")
    )
    return latest.select("id_a", "id_b", "same").join(stats, ["id_a", "id_b"])


def resolve_labelled_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Current label per reviewed pair, flagging pairs labelled both ways."""
    return resolve_pairs(read_named(spark, root, "match_labels"))


RESOLVED_PAIRS_SQL = """
WITH p AS (SELECT least(left_id, right_id) AS id_a, greatest(left_id, right_id) AS id_b, same, labeled_at, pair_id FROM match_labels)
SELECT id_a, id_b, arg_max(same, struct_pack(labeled_at, pair_id)) AS same, count(*) AS n_labels,
       min(same) <> max(same) AS conflicting
FROM p GROUP BY id_a, id_b
"""


def merge_people(records: DataFrame, links: DataFrame) -> DataFrame:
    """One row per person from ``records(id, fetched_at, ...)``, one per
    customer: ids that ``links(a, b)`` connect, directly or through others,
    are one person.

    ``merged_ids`` lists a person's customers. Every other column takes the
    newest value that is not null; records without a fetch time come last, and
    the smaller id goes first among equals. Each value is an aggregate of its
    own, so map tasks send one candidate per person and column.
    """
    people = component_roots(links.filter("a != b"))
    known = records.join(people, "id", "left").withColumn("person", F.coalesce("component", "id"))
    age = F.struct(F.col("fetched_at").isNull(), -F.unix_micros("fetched_at"), F.col("id"))
    newest = [F.min_by(c, F.when(F.col(c).isNotNull(), age)).alias(c) for c in USER_COLUMNS if c != "id"]
    merged = known.groupBy("person").agg(F.min("id").alias("id"), F.sort_array(F.collect_list("id")).alias("merged_ids"), *newest)
    return merged.drop("person")


def merge_duplicate_users(spark: SparkSession, root: str) -> DataFrame:
    """Merge customers that reviewers found to be the same person. A customer's
    record is its latest landed version, or else its published row."""
    published = read_named(spark, root, "published_users").select(*USER_COLUMNS)
    # Without a fetch time, published rows come after all landed ones.
    records = latest_by_id(raw_records(spark, root).unionByName(published, allowMissingColumns=True), [*USER_COLUMNS, "fetched_at"])
    same = resolve_pairs(read_named(spark, root, "match_labels")).filter("same = 1")
    return uppercase(merge_people(records, same.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))), ["name"])


_NEWEST_VALUES = ", ".join(
    f"first({c} ORDER BY fetched_at DESC NULLS LAST, id) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in USER_COLUMNS if c != "id"
)

MERGED_USERS_SQL = f"""
WITH RECURSIVE {LATEST_USERS},
records AS (
  SELECT {", ".join(USER_COLUMNS)}, fetched_at FROM latest
  UNION ALL
  SELECT {", ".join(USER_COLUMNS)}, NULL FROM published_users WHERE id NOT IN (SELECT id FROM latest)),
pairs AS (
  SELECT least(left_id, right_id) AS a, greatest(left_id, right_id) AS b FROM match_labels
  GROUP BY ALL HAVING arg_max(same, struct_pack(labeled_at, pair_id)) = 1),
e AS (SELECT a AS src, b AS dst FROM pairs UNION SELECT b, a FROM pairs),
walk(src, dst) AS (
  SELECT src, dst FROM e
  UNION
  SELECT w.src, e.dst FROM walk w JOIN e ON w.dst = e.src),
people AS (SELECT src AS id, min(dst) AS person FROM walk GROUP BY src),
merged AS (
  SELECT min(id) AS id, list(id ORDER BY id) AS merged_ids, {_NEWEST_VALUES}
  FROM records LEFT JOIN people USING (id) GROUP BY coalesce(person, id))
SELECT id, merged_ids, {UPPER_NAME} AS name, username, email, phone, website, company, address FROM merged
"""


# Reviews before this moment train the matcher; later ones are scored.
TRAIN_BEFORE = "2026-02-20T00:00:00Z"


def matcher_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Comparison profiles from the published row and the latest landed row
    of each id."""
    from recordflow.operators.pair_features import profile_rows

    cols = ["id", "name", "username", "email", "phone", "website", "company", "address"]
    pub = read_named(spark, root, "published_users").select(*cols)
    cur = latest_by_id(raw_records(spark, root), cols)
    return profile_rows(pub.unionByName(cur))


def train_matcher(features: DataFrame, label: str = "same"):
    """Fit a logistic regression on the pair features."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    from recordflow.operators.pair_features import FEATURES

    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=0.001),
    ]
    return Pipeline(stages=stages).fit(features.withColumn(label, F.col(label).cast("double")))


def score_pairs(model, features: DataFrame) -> DataFrame:
    """Probability that each pair is the same person."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(features)
    return scored.select("pair_id", vector_to_array("probability")[1].alias("score"))


def load_matcher(path: str):
    """The matcher that ``learn_duplicate_matcher`` kept in ``path``, for
    ``score_pairs`` on the features of new pairs."""
    from pyspark.ml import PipelineModel

    return PipelineModel.load(path)


def learn_duplicate_matcher(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Train on reviews before the cut-off, keep the model in ``model_path`` (or
    a new folder of the shared work area) in place of an earlier one, and score
    every later review's pair; the labels of scored rows are never read."""
    from recordflow.operators.pair_features import pair_features
    from recordflow.session import cut_lineage, work_folder
    from recordflow.sources.files import replace_folder

    labels = read_named(spark, root, "match_labels")
    cutoff = F.lit(TRAIN_BEFORE).cast("timestamp")
    train = labels.filter(F.col("labeled_at") < cutoff).select("pair_id", "left_id", "right_id", "same")
    held = labels.filter(F.col("labeled_at") >= cutoff).select("pair_id", "left_id", "right_id")
    # Used for the training and the scored pairs: computed once.
    profiles = cut_lineage(matcher_profiles(spark, root))
    # Training reads the features more than once.
    train_f = cut_lineage(pair_features(train.drop("same"), profiles).join(train.select("pair_id", "same"), "pair_id"))
    model = train_matcher(train_f)
    replace_folder(spark, model_path or work_folder(spark, "matcher_model"), model.save)
    return score_pairs(model, pair_features(held, profiles))
