import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from recordflow.llm.line_dedup import dedup_lines
from recordflow.llm.recompression import drop_repeated_passages
from recordflow.llm.simhash import near_duplicates
from recordflow.llm.suffix_index import SuffixLevels, drop_repeated_bytes
from recordflow.llm.vantage import build, link, route, unite
from tests.llm.corpus import documents, prose, texts


def rows_of(spark):
    return {r.doc_id: r.text for r in documents(spark).collect()}


def test_lines_stay_in_their_first_document_only(spark):
    rows = rows_of(spark)
    key = lambda line: line.encode().strip(b" \t\n\x0b\x0c\r").lower().decode()
    first = {}
    for i in sorted(rows):
        for line in (rows[i] or "").split("\n"):
            if len(key(line)) >= 10:
                first.setdefault(key(line), i)
    for row in dedup_lines(documents(spark)).collect():
        lines = (rows[row.doc_id] or "").split("\n")
        kept = [x for x in lines if first.get(key(x), row.doc_id) == row.doc_id]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept)), row.doc_id
        assert row.source == (f"src{row.doc_id % 4}" if row.doc_id % 5 else None)


def test_passages_are_kept_where_they_start_first(spark):
    rows, seen, expected = rows_of(spark), set(), {}
    for i in sorted(rows):
        words = (rows[i] or "").encode().split()
        keep = [True] * len(words)
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                keep[start : start + 20] = [False] * 20
            seen.add(window)
        expected[i] = (len(words), keep.count(False), b" ".join(w for w, k in zip(words, keep, strict=True) if k))
    got = {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in drop_repeated_passages(documents(spark)).collect()}
    assert got == expected
    assert expected[5][1] == expected[20][1] == 60


@pytest.mark.parametrize("length", [200, 50])
def test_repeated_bytes_go_from_all_copies(spark, length):
    rows, counts, expected = rows_of(spark), Counter(), {}
    data = {i: (t or "").encode() for i, t in rows.items()}
    for text in data.values():
        counts.update(text[s : s + length] for s in range(len(text) - length + 1))
    for i, text in data.items():
        gone = np.zeros(len(text) + 1, bool)
        for s in range(len(text) - length + 1):
            if counts[text[s : s + length]] > 1:
                gone[s : s + length] = True
        spans = int(np.count_nonzero(gone[:-1] & ~np.concatenate([[False], gone[:-2]]))) if len(text) else 0
        expected[i] = (len(text), int(gone.sum()), spans, bytes(b for b, g in zip(text, gone, strict=False) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in drop_repeated_bytes(documents(spark), length).collect()}
    assert got == expected


def test_rows_repeated_in_full_keep_one_account(spark):
    twice = documents(spark, [(1, prose(1, 50)), (1, prose(1, 50)), (2, prose(2, 50))])
    assert [r.n_removed for r in drop_repeated_passages(twice).collect()] == [0, 0, 0]
    assert sorted(r.n_dropped for r in dedup_lines(twice).collect()) == [0, 0, 0]


def test_other_columns_stay(spark):
    docs = documents(spark).withColumn("words", F.lit("own"))
    kept = dedup_lines(docs)
    assert kept.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert {(r.version, r.words) for r in kept.collect()} == {("v", "own")}


def test_suffix_levels_find_every_repeat():
    pick, index, keys, repeated = random.Random(3), SuffixLevels(), [], set()
    for size in (5, 40, 1, 0, 90, 7, 300):
        batch = [pick.randrange(400) for _ in range(size)]
        new, numbers = index.add(np.array(batch, np.uint64))
        assert [k for k, n in zip(batch, new, strict=True) if n] == [k for j, k in enumerate(batch) if k not in keys and k not in batch[:j]]
        keys += batch
        repeated |= set(numbers.tolist())
    assert repeated == {i for i, k in enumerate(keys) if keys.count(k) > 1}
    sizes = [len(k) for k, _ in index.levels]
    assert all(2 * b <= a for a, b in zip(sizes, sizes[1:], strict=False))


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    long = prose(11, 900)
    rows = [*texts().items(), (30, long), (31, long.replace("amber1 ", "amber2 ", 1)), (32, long + " more"), (33, "WORD"), (34, "word")]
    prints = {i: fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(documents(spark, rows)).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert group[34] == 12 and group[3] == 2


def test_vantage_trees_lose_no_link():
    pick = np.random.default_rng(5)
    centres = pick.integers(0, 1 << 63, 300, np.uint64)
    near = np.concatenate([centres ^ (np.uint64(1) << pick.integers(0, 64, 300, np.uint64)) for _ in range(12)])
    prints = np.unique(np.concatenate([centres, near]))
    tree, leaves = build(prints[::7], depth=4)
    assert leaves > 4
    parent = np.arange(len(prints))
    for _, home, guests in route(tree, prints, 2):
        a, b = link(home, guests, 2, leaf_size=64)
        unite(parent, np.searchsorted(prints, a), np.searchsorted(prints, b))
    whole = np.arange(len(prints))
    unite(whole, *np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None]) <= 2))
    root = lambda p: [int(p[i]) if p[i] == p[p[i]] else int(p[p[p[i]]]) for i in range(len(p))]
    for _ in range(20):
        parent, whole = parent[parent], whole[whole]
    assert root(parent) == root(whole)


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [])
    for result in (dedup_lines(none), drop_repeated_passages(none), drop_repeated_bytes(none), near_duplicates(none)):
        assert result.count() == 0
