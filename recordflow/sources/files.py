"""File sources and sinks: Parquet and JSON folders."""

from __future__ import annotations

import math
import re
import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.session import checkpoint_root
from recordflow.sources.small_files import write_texts


# JSON writing: null fields kept, timestamps as ISO-8601 UTC text with zone.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def disk_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as programs on this machine name it if it is on a local or
    mounted disk, else None."""
    fs, p = _fs(spark, path)
    p = fs.makeQualified(p)
    return str(p.toUri().getPath()) if p.toUri().getScheme() == "file" else None


def mark_path(spark: SparkSession, path: str) -> None:
    """Create the empty file ``path``, a mark that ``path_exists`` finds."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


#: What this process has written. Nothing else is ever removed when old copies expire.
_written: set[str] = set()


def note_written(spark: SparkSession, path: str) -> None:
    """Remember that this process made ``path`` and all in it."""
    fs, p = _fs(spark, path)
    _written.add(str(fs.makeQualified(p)))


def remove_written(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Remove those of ``paths`` that this process made, and return the others,
    which are left to whoever keeps them."""
    left = []
    for path in paths:
        fs, p = _fs(spark, path)
        p = fs.makeQualified(p)
        place = str(p)
        if any(place == own or place.startswith(f"{own}/") for own in _written):
            fs.delete(p, True)
        else:
            left.append(path)
    return left


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run (staging and
    scratch folders only)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def remove_own_paths(spark: SparkSession, paths) -> None:
    """Remove files or folders this process created in the same run."""
    for path in paths:
        remove_own_folder(spark, path)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly under ``path``."""
    fs, p = _fs(spark, path)
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def staging_folder(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/recordflow/staging/{uuid.uuid4().hex}"


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None], keep: int | None = None) -> None:
    """Let ``write`` fill a new folder, then put that in the place of ``path``.

    What was there stays readable until the new folder is complete, and comes
    back if the switch fails. It is kept beside the new one under a name that
    starts with an underscore, which readers of the folder above skip. With
    ``keep``, copies older than the newest ``keep`` expire, see
    ``expire_copies``.
    """
    fs, target = _fs(spark, path)
    target = fs.makeQualified(target)
    mark = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    new, old = (_fs(spark, f"{target.getParent()}/_{target.getName()}-{mark}-{what}")[1] for what in ("new", "before"))
    try:
        write(str(new))
        existed = fs.exists(target)
        if existed:
            _move(fs, target, old)
        try:
            _move(fs, new, target)
        except Exception:
            if existed:
                _move(fs, old, target)
            raise
    except Exception:
        remove_own_folder(spark, str(new))
        raise
    if existed and str(target) in _written:
        _written.add(str(old))
    _written.add(str(target))
    if keep is not None:
        expire_copies(spark, path, keep)


def replaced_copies(spark: SparkSession, path: str) -> list[str]:
    """What ``replace_folder`` put aside for ``path``, the oldest copy first."""
    fs, target = _fs(spark, path)
    above, name = target.getParent(), target.getName()
    if not fs.exists(above):
        return []
    found = [str(s.getPath()) for s in fs.listStatus(above)]
    return sorted(f for f in found if re.fullmatch(rf"_{re.escape(name)}-[0-9]+-[0-9a-f]+-before", f.rsplit("/", 1)[1]))


def expire_copies(spark: SparkSession, path: str, keep: int) -> list[str]:
    """Remove all but the newest ``keep`` replaced copies of ``path``, never the
    folder in place. Only copies that this process wrote are removed; returns the
    expired ones of earlier processes, for their owner to remove."""
    copies = replaced_copies(spark, path)
    return remove_written(spark, copies[: max(0, len(copies) - keep)])


def _move(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(f"cannot move {source} to {target}")


def write_parquet(df: DataFrame, path: str, keep: int | None = None) -> None:
    """Replace the Parquet folder ``path`` with ``df``; ``keep`` bounds the
    replaced copies."""
    replace_folder(df.sparkSession, path, df.write.parquet, keep)


def read_parquet(spark: SparkSession, path: str, glob: str | None = "*.parquet", schema=None) -> DataFrame:
    """Read only the files under ``path`` whose names match ``glob``."""
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def serialize_records(df: DataFrame, out: str = "json") -> DataFrame:
    """Each row as one compact JSON object; null fields are kept as null and
    timestamps are ISO-8601 text with zone."""
    return df.select(
        F.to_json(
            F.struct(*[F.col(c) for c in df.columns]),
            JSON_OPTIONS,
        ).alias(out)
    )


def write_json_lines(df: DataFrame, path: str, keep: int | None = None) -> None:
    """Replace ``path`` with one JSON object per line (splittable on read);
    ``keep`` bounds the replaced copies."""
    replace_folder(df.sparkSession, path, serialize_records(df, "value").write.text, keep)


def write_json_arrays(df: DataFrame, path: str, file_key: str) -> None:
    """Write one pretty-printed JSON array per value of ``file_key``, one
    file each, replacing ``path``.

    Each array is built from the rows of one key, so keys must be bounded
    (a page or a response); rows are hash-partitioned by the key so the
    arrays of different keys are written in parallel.
    """
    cols = df.columns
    objects = df.select(
        F.col(file_key).alias("_k"),
        F.to_json(
            F.struct(*[F.col(c) for c in cols]),
            {**JSON_OPTIONS, "pretty": "true"},
        ).alias("_j"),
    )
    arrays = objects.groupBy("_k").agg(
        F.concat(F.lit("[\n"), F.array_join(F.collect_list("_j"), ",\n"), F.lit("\n]")).alias("value")
    )
    name = F.concat(F.lit("part-"), F.sha2(F.to_json(F.struct("_k")), 256), F.lit(".json"))

    def write(new: str) -> None:
        folder = disk_path(df.sparkSession, new)
        if folder:
            write_texts(arrays.select(name.alias("name"), "value"), folder)
        else:
            arrays.select("value").write.option("maxRecordsPerFile", 1).text(new)

    replace_folder(df.sparkSession, path, write)


def join_small_splits(df: DataFrame, path: str, split_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """``df``, read from the folder ``path``, in few partitions. Spark counts 4 MB
    for opening a file, so small files end up in partitions of 32 files each."""
    fs, p = _fs(df.sparkSession, path)
    size = sum(fs.getContentSummary(found.getPath()).getLength() for found in fs.globStatus(p) or [])
    needed = math.ceil(size / split_bytes)
    return df.coalesce(max(needed, 4 * df.sparkSession.sparkContext.defaultParallelism))


def infer_json_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema a JSON reader infers for a folder of whole-file documents
    (an array or one object per file), computed in parallel.

    Spark infers multi-line JSON by opening the files one by one; here the
    files are read as whole texts across many tasks, their elements are
    staged as JSON lines and the line reader infers the schema over all of
    them, with the same type rules.
    """
    docs = join_small_splits(spark.read.text(path, wholetext=True), path)
    body = F.trim(F.col("value"))
    wrapped = F.when(body.startswith("{"), F.concat(F.lit("["), body, F.lit("]"))).otherwise(body)
    elements = docs.select(F.explode(F.from_json(wrapped, T.ArrayType(T.StringType()))).alias("value"))
    stage = staging_folder(spark)
    elements.write.mode("overwrite").text(stage)
    if spark.read.text(stage).limit(1).count() == 0:
        schema = T.StructType([])
    else:
        schema = spark.read.json(stage).schema
    remove_own_folder(spark, stage)
    return schema


def read_json(
    spark: SparkSession,
    path: str,
    multiline: bool = False,
    schema: T.StructType | None = None,
    failfast: bool = True,
) -> DataFrame:
    """Read a JSON folder. ``multiline=True`` reads one document per file
    (an array gives one row per element); otherwise one object per line.
    Without ``schema`` one is inferred from all the data. ``failfast`` turns
    malformed text into an error instead of a null row."""
    if schema is None and multiline:
        schema = infer_json_schema(spark, path)
    reader = spark.read.option("multiLine", "true" if multiline else "false")
    if failfast:
        reader = reader.option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    rows = reader.json(path)
    return join_small_splits(rows, path) if multiline else rows
