import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.llm.fertility import quality_rules
from recordflow.llm.inner_product import products, top_products
from recordflow.llm.mixing import mix, source_targets
from recordflow.llm.neighbour_vote import fit, labelled_sample, quality_scores, score
from recordflow.llm.vocabulary import vocabulary_path
from tests.llm.corpus import documents, prose


def water_level(sizes, weights, most=3):
    """Targets by handing out shares until no source is above its limit."""
    total, capped = sum(sizes), set()
    while True:
        rest = total - sum(most * sizes[i] for i in capped)
        open_weight = sum(w for i, w in enumerate(weights) if i not in capped)
        targets = [most * s if i in capped else rest * weights[i] / open_weight for i, s in enumerate(sizes)]
        above = {i for i, s in enumerate(sizes) if i not in capped and targets[i] > most * s}
        if not above:
            return targets
        capped |= above


def test_targets_share_what_small_sources_leave(spark):
    sizes = {"a": 1000, "b": 5, "c": 40, "d": 700, "e": 0, None: 9}
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r.source: r.target for r in source_targets(rows).collect()}
    expected = water_level(list(sizes.values()), [1, 2, 3, 1, 2, 3])
    assert [got[s] for s in sizes] == pytest.approx(expected)


def test_mix_comes_near_its_targets_and_repeats(spark):
    pick = random.Random(1)
    docs = documents(spark, [(i, prose(i, pick.randrange(1, 60))) for i in range(600)])
    rows = mix(docs).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    assert sorted(map(str, rows)) == sorted(map(str, mix(docs.repartition(7)).collect()))
    assert mix(documents(spark, [])).count() == 0
    assert {r.copies for r in mix(documents(spark, [(1, None), (2, "")])).collect()} <= {0, 1}


def test_rules_reject_word_lists_and_keep_prose(spark):
    clean = [(i, prose(i, 120).replace("3", "").replace("1", ", ")) for i in range(150)]
    lists = [(200 + i, " | ".join(prose(200 + i, 40).split())) for i in range(5)]
    rows = [*clean, *lists, (300, None), (301, ""), (302, "too short"), (303, "same again " * 50)]
    judged = {r.doc_id: r for r in quality_rules(documents(spark, rows), vocabulary_path("piece_bpe_32k.model")).collect()}
    assert len(judged) == len(rows)
    assert sum(judged[i].kept for i, _ in clean) >= 145
    assert not any(judged[i].kept for i, _ in lists)
    assert all(judged[i].base_failed and not judged[i].kept for i in (300, 301, 302, 303))
    assert (judged[303].n_words, judged[303].n_repeat_words, judged[303].word_chars) == (100, 100, 450)
    assert quality_rules(documents(spark, []), vocabulary_path("piece_bpe_32k.model")).count() == 0


@pytest.mark.parametrize("variants", [1, 900])
def test_rules_keep_prose_beside_many_copies_of_one_text(spark, variants):
    clean = [(i, prose(i, 400).replace("3", "").replace("1", ", ")) for i in range(180)]
    copied = prose(999, 400).replace("3", "").replace("1", ", ")
    copies = [(1000 + i, f"{copied} {prose(i % variants, 2)}") for i in range(900)]
    judged = quality_rules(documents(spark, clean + copies), vocabulary_path("piece_bpe_32k.model"))
    assert judged.filter("kept and doc_id < 1000").count() >= 170
    assert judged.filter("kept and doc_id >= 1000").count() == 900


def test_votes_find_low_quality_in_held_out_rows(spark, root):
    scored = quality_scores(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held = scored.filter("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert held >= 0.93
    assert scored.filter("score is null or score < 0 or score > 1").count() == 0


def test_labelled_sample_holds_different_texts(spark):
    docs = documents(spark, [(i, prose(i % 6, 20)) for i in range(30)])
    labels = spark.createDataFrame([(i, 1) for i in range(30)], "doc_id bigint, label int")
    assert {r.text for r in labelled_sample(docs, labels, 6).collect()} == {prose(i, 20) for i in range(6)}


def test_scores_without_examples_or_text_are_one_half(spark):
    docs = documents(spark, [(1, None), (2, ""), (3, "some text")])
    model = fit(spark.createDataFrame([], "doc_id bigint, text string"), spark.createDataFrame([], "doc_id bigint, label int"))
    assert [r.score for r in score(docs, model).collect()] == [0.5, 0.5, 0.5]


def test_products_match_brute_force(spark):
    pick = np.random.default_rng(2)
    vectors = {i: (pick.normal(size=8) * pick.choice([0.1, 1, 3])).tolist() for i in range(400)}
    vectors |= {i: vectors[7] for i in range(400, 430)}  # ties
    odd = [(500, None), (501, [None] * 8), (502, [math.nan] * 8), (503, [math.inf] * 8), (504, [0.0] * 8), (505, [])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in [*vectors.items(), odd[4]]}
    expected = []
    for q in (i for i in whole if i % 50 == 0 or i == 504):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        expected += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:10], 1)]
    got = top_products(table, table.filter("vec_id % 50 = 0 or vec_id = 504"), block=32).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert top_products(table.limit(0), table.limit(0)).count() == 0


def test_large_components_give_exact_products(spark):
    pick = np.random.default_rng(8)
    vectors = {i: (pick.normal(size=4) * 10.0 ** pick.integers(0, 5)).tolist() for i in range(60)}
    vectors |= {60: [1e9, 3.0, 5.0, 7.0], 61: [1e9, 3.0, 5.0, 6.5], 62: [], 63: [2.0**40 + 1, -(2.0**41)]}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    expected = []
    for q in (0, 60, 62):
        scores = sorted((-min(max(sum(a * b for a, b in zip(v, whole[q], strict=False)), -(2**63)), 2**63 - 1), i) for i, v in whole.items() if i != q)
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:10])]
    got = top_products(table, table.filter("vec_id in (0, 60, 62)"), block=16)
    assert sorted(map(tuple, got.collect())) == expected
    assert products(np.array([[2.0**30, 1.0]]), np.array([2.0**30, 1.0]), 2.0**31).tolist() == [2**60 + 1]
