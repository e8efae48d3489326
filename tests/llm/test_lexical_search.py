import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from recordflow.llm.ball_tree import Rows, best, grow
from recordflow.llm.lexical_search import rank_documents
from tests.llm.corpus import documents, prose, texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n_docs, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in held:
            m = 75 + 25 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            scores += [(-score, doc is None, doc)] if score > 0 else []
        out += [(item, rank + 1, doc, -s) for rank, (s, _, doc) in enumerate(sorted(scores)[:k])]
    return out


@pytest.mark.parametrize("leaf", [1, 7, 500])
def test_the_tree_finds_the_largest_products(leaf):
    some = np.random.default_rng(leaf)
    dense = some.integers(0, 10**6, (300, 40)) * (some.random((300, 40)) < 0.2)
    dense[:, 0] = 1
    dense[100:160] = dense[100]  # equal rows
    row, term = np.nonzero(dense)
    rows = Rows(np.searchsorted(row, np.arange(300)), term, dense[row, term])
    tree = grow(rows, 40, np.arange(300), leaf)
    for query in some.integers(0, 3, (30, 40)):
        products = dense @ query
        order = np.lexsort([np.arange(300), -products])[:15]
        places, found = best(tree, query, 15, 1)
        assert places.tolist() == order.tolist() and found.tolist() == products[order].tolist()
        high = int(products[order[5]])
        assert set(order[:6].tolist()) <= set(best(tree, query, 15, high)[0].tolist())


@pytest.mark.parametrize(("block", "shard"), [(1 << 20, 8192), (60, 5)])
def test_ranks_equal_brute_force(spark, block, shard):
    pick = random.Random(3)
    rows = [*texts().items(), *((100 + i, prose(i % 40, pick.randrange(1, 80))) for i in range(150)), (300, "Amber1, ÉCOLE école_x 0-9")]
    items = [(1, prose(3, 12)), (2, prose(6, 30)), (3, "amber1 AMBER1 École 9"), (4, None), (5, ""), (6, "unknown"), (7, "tick again tock"), (7, "word"), (3, "amber1 AMBER1 École 9")]
    no_id = spark.createDataFrame([(None, "word"), (None, prose(3, 12))], "doc_id long, text string")
    docs = documents(spark, rows).unionByName(no_id, allowMissingColumns=True).repartition(3)
    questions = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(map(tuple, rank_documents(docs, questions, 8, block, shard).collect()), key=str)
    assert got == sorted(brute_force([*rows, (None, "word"), (None, prose(3, 12))], items[:-1], 8), key=str)


def test_empty_tables_give_no_ranks(spark):
    none, items = documents(spark, []), spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert rank_documents(none, items).count() == 0
    assert rank_documents(documents(spark), items.limit(0)).count() == 0
    assert rank_documents(documents(spark, [(1, "word"), (2, None)]), items).collect()[0].asDict() == {"item_id": 1, "rank": 1, "doc_id": 1, "score": 287 * (10**9 // 2200)}
