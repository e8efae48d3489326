"""Quality rules from how a public tokenizer splits a text.

Prose in a language that a vocabulary knows takes a steady number of characters
per token, hardly ever falls back to single bytes, and spreads over many
tokens. Text that breaks this pattern for its language is junk: word lists,
strings of symbols, shouting, garbled encodings. The normal range is measured
over the whole corpus, language by language.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.tables import WORD, staged, table, text_chunks
from recordflow.llm.vocabulary import PieceCache, vocabulary_path

SYMBOLS = "#*$%&|<>"
#: Tokens in one measurement of entropy, so that long texts compare with short ones.
STRETCH = 256
#: Documents of one language meet its range in this many groups, so that a
#: common language is spread over as many tasks.
GROUPS = 64
#: Least quartile distances, as ordinary prose of one language has them. Many
#: variants of one text lie closer together and would narrow the range to themselves.
LEAST_SPREAD = {"chars_per_token": 0.05, "byte_share": 0.0, "token_entropy": 0.02}
MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "chars_per_token double, byte_share double, token_entropy double"
)


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> tuple[PieceCache, np.ndarray]:
    """Encoder of single words, and which ids stand for a byte. Tasks in one
    process share it."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=vocabulary)
    is_byte = np.array([model.is_byte(i) for i in range(model.vocab_size())])
    return PieceCache(lambda pieces: model.encode(pieces, num_threads=1), re.compile(WORD)), is_byte


def repeated_words(codes: np.ndarray) -> int:
    """Words in windows of three that occur at least twice in the text."""
    if len(codes) < 4:
        return 0
    if codes.max() < 1 << 21:
        windows = codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]
    else:  # number the pairs first, so that any three codes fit one integer
        pairs = np.unique(codes[:-2] << 32 | codes[1:-1], return_inverse=True)[1]
        windows = pairs << 32 | codes[2:]
    _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
    twice = counts[inverse] > 1
    covered = np.zeros(len(codes), bool)
    for shift in range(3):
        covered[shift : shift + len(twice)] |= twice
    return int(np.count_nonzero(covered))


def mean_entropy(tokens: np.ndarray) -> float:
    """Entropy of the tokens of equal stretches of the text, as a share of the
    most they could have; the mean over all stretches."""
    if len(tokens) < 2:
        return 1.0
    stretches = -(-len(tokens) // STRETCH)
    of = np.arange(len(tokens)) * stretches // len(tokens)
    keys = np.sort(of << 32 | tokens)
    edges = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
    counts = np.diff(edges)
    sizes = np.bincount(of, minlength=stretches)
    size = sizes[keys[edges[:-1]] >> 32]
    bits = np.bincount(keys[edges[:-1]] >> 32, -counts / size * np.log2(counts / size), stretches)
    return float(np.mean(bits / np.log2(np.maximum(sizes, 2))))


def measure(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, version, lang)`` and ``MEASURES`` of each whole text; null: empty."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, is_byte = word_encoder(vocabulary)
        for chunk in text_chunks(batches, limit=2 << 20):
            texts, rows = chunk["text"].to_pylist(), []
            split = [encoder.pattern.findall(t) for t in texts]
            code: dict[str, int] = defaultdict(count().__next__)
            for text, words, tokens in zip(texts, split, encoder.encode_pieces_of(split), strict=True):
                codes = np.fromiter(map(code.__getitem__, words), np.int64, len(words))
                lines = [line for line in text.split("\n") if encoder.pattern.search(line)]
                chars = sum(map(len, words))
                rows.append((
                    len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(codes),
                    chars / max(1, len(tokens)), float(np.count_nonzero(is_byte[tokens])) / max(1, len(tokens)), mean_entropy(tokens.astype(np.int64)),
                ))
                if len(code) > 1 << 20:  # codes of one text suffice
                    code = defaultdict(count().__next__)
            types = [pa.int64()] * 5 + [pa.float64()] * 3
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.record_batch([chunk["doc_id"], chunk["version"], chunk["lang"], *columns], names=["doc_id", "version", "lang", *[m.split()[0] for m in MEASURES.split(", ")]])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("version"), "lang", text.alias("text"))
    return rows.mapInArrow(each, f"doc_id bigint, version bigint, lang string, {MEASURES}")


def normal_ranges(measured: DataFrame, least: int = 100) -> DataFrame:
    """``(lang, low_chars, high_chars, high_bytes, low_entropy)`` from all
    ``measured`` texts that are no obvious junk: so many quartile distances
    from the median. Copies of a text count once. Languages with under ``least``
    such texts share the range of the whole corpus."""

    def quartiles(name: str) -> Column:
        return F.percentile_approx(name, [0.25, 0.5, 0.75])

    def limits(groups: DataFrame) -> list[Column]:
        def away(name: str, times: float) -> Column:
            return groups[name][1] + times * F.greatest(groups[name][2] - groups[name][0], F.lit(LEAST_SPREAD[name]))

        return [
            away("chars_per_token", -4).alias("low_chars"),
            away("chars_per_token", 4).alias("high_chars"),
            (away("byte_share", 4) + 0.1).alias("high_bytes"),
            away("token_entropy", -1.75).alias("low_entropy"),
        ]

    sound = measured.filter(~F.col("base_failed")).select("lang", "version", *LEAST_SPREAD)
    overall = sound.dropDuplicates(["version"]).agg(*[quartiles(c).alias(c) for c in LEAST_SPREAD])
    by_language = sound.dropDuplicates(["lang", "version"]).groupBy("lang").agg(F.count("*").alias("n"), *[quartiles(c).alias(c) for c in LEAST_SPREAD])
    languages = measured.select("lang").distinct()
    own = by_language.select("lang", "n", F.struct(*limits(by_language)).alias("own"))
    joined = languages.join(own.withColumnRenamed("lang", "l"), languages["lang"].eqNullSafe(F.col("l")), "left")
    common = overall.select(F.struct(*limits(overall)).alias("common"), F.lit(1).alias("one"))
    chosen = F.when(F.col("n") >= least, F.col("own")).otherwise(F.col("common"))
    return joined.withColumn("one", F.lit(1)).join(common, "one").select("lang", chosen.alias("range")).select("lang", "range.*")


def quality_rules(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, version, measures, base_failed, kept)`` for each row of
    ``docs(doc_id, text, lang)``.

    Texts of under 50 words, or with over half of their words in repeated
    three-word windows, fail at once; null and empty texts among them. The
    others are kept if their tokens look normal for their language; a missing
    language counts as one.
    """
    repeats = 100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    measured = staged(measure(docs, vocabulary).withColumn("base_failed", (F.col("n_words") < 50) | repeats), "token-measures")
    groups = F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1)))
    ranges = normal_ranges(measured).withColumnRenamed("lang", "l").withColumn("group", groups)
    group = F.pmod(F.xxhash64(measured["doc_id"], measured["version"]), F.lit(GROUPS))
    normal = (
        F.col("chars_per_token").between(F.col("low_chars"), F.col("high_chars"))
        & (F.col("byte_share") <= F.col("high_bytes"))
        & (F.col("token_entropy") >= F.col("low_entropy"))
    )
    judged = measured.join(ranges, measured["lang"].eqNullSafe(ranges["l"]) & (group == ranges["group"]), "left")
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(normal, F.lit(True))).drop("l", "group", "lang", "low_chars", "high_chars", "high_bytes", "low_entropy")


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, with the measures behind it."""
    judged = quality_rules(table(spark, root, "documents"), vocabulary_path("piece_bpe_32k.model"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "chars_per_token", "byte_share", "token_entropy")
