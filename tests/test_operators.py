"""Operators against brute-force versions on small rows built here."""

import random

import pytest

from recordflow.operators.clean import clean_customers, dedup, drop_null_keys, project
from recordflow.operators.components import connected_components
from recordflow.operators.kmeans import kmeans
from recordflow.operators.ordering import first_by_key
from recordflow.operators.sequence import with_previous
from recordflow.schemas import USER_COLUMNS


def test_with_previous_hot_key_matches_bruteforce(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(4000):
        key = 7 if rnd.random() < 0.4 else rnd.randint(1, 50)
        rows.append((key, i, rnd.randint(0, 3)))
    df = spark.createDataFrame(rows, "k bigint, t bigint, v int").repartition(6)
    got = {(r.k, r.t): r.prev_v for r in with_previous(df, "k", ["t"], ["v"], partitions=9).collect()}
    want = {}
    last = {}
    for k, t, v in sorted(rows):
        want[(k, t)] = last.get(k)
        last[k] = v
    assert got == want


def test_first_by_key_order_and_ties(spark):
    df = spark.createDataFrame(
        [(1, 5, "b"), (1, 5, "a"), (1, 4, "z"), (2, None, "q"), (2, 1, None), (None, 1, "n")], "id bigint, t bigint, e string"
    )
    got = {r.id: (r.t, r.e) for r in first_by_key(df, ["id"], [("t", True, True), ("e", False, True)]).collect()}
    assert got == {1: (5, "a"), 2: (1, None), None: (1, "n")}


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for i, k in edges:
        find(i)
        if k in by_key:
            a, b = find(i), find(by_key[k])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_key[k] = i
    return {x: min(y for y in parent if find(y) == find(x)) for x in parent}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    edges = [(rnd.randint(1, 300), f"k{rnd.randint(1, 220)}") for _ in range(400)]
    # A hot key shared by many ids, and a long chain.
    edges += [(i, "hot") for i in range(400, 460)] + [(i, f"c{i}") for i in range(500, 540)] + [(i + 1, f"c{i}") for i in range(500, 540)]
    df = spark.createDataFrame(edges, "id bigint, key string")
    got = {r.id: r.component for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_kmeans_fixed_point_laws(spark):
    rnd = random.Random(2)
    pts = [(i, rnd.gauss(c[0], 3), rnd.gauss(c[1], 3)) for i in range(600) for c in [[(0, 0), (40, 40), (-30, 60), (20, -50)][i % 4]]]
    pts += [(1000 + i, 5.0, 5.0) for i in range(20)]  # repeated coordinates
    df = spark.createDataFrame(pts, "id bigint, x double, y double")
    assigned, centres = kmeans(df, 8)
    rows = assigned.collect()
    assert len(rows) == len(pts)
    for j, (cx, cy) in enumerate(centres):
        members = [r for r in rows if r.segment == j]
        assert members, "empty segment"
        assert abs(sum(r.x for r in members) / len(members) - cx) < 1e-6
        assert abs(sum(r.y for r in members) / len(members) - cy) < 1e-6
    for r in rows:
        d = [(r.x - cx) ** 2 + (r.y - cy) ** 2 for cx, cy in centres]
        assert d[r.segment] <= min(d) + 1e-9
        assert r.segment == min(j for j in range(8) if d[j] <= min(d) + 1e-12)


@pytest.fixture
def users(spark):
    schema = (
        "id bigint, name string, username string, email string, phone string, website string, "
        "company struct<name:string>, address struct<city:string>, copy_no int, extra string"
    )
    rows = [
        (1, "straße", "u1", "a@x.io", None, "w", ("c",), ("m",), 0, "x"),
        (1, "other", "u1", "b@x.io", None, "w", ("c",), ("m",), 1, "x"),
        (None, "n", "u", "e", None, None, None, None, 0, "x"),
        (None, "n2", "u", "e", None, None, None, None, 1, "x"),
        (0, None, None, None, None, None, None, None, 0, "x"),
        (2, "  a b ", "u2", "c@x.io", "p", None, None, ("k",), 0, "x"),
    ]
    return spark.createDataFrame(rows, schema)


def test_clean_customers_whole_rows_and_idempotent(users):
    once = clean_customers(users, order_by=["copy_no"])
    got = {r.id: r.asDict() for r in once.collect()}
    assert set(got) == {0, 1, 2}
    assert got[1]["name"] == "STRASSE" and got[1]["email"] == "a@x.io"
    assert got[2]["name"] == "  A B "
    assert got[0]["name"] is None
    assert once.columns == USER_COLUMNS
    twice = clean_customers(once)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_dedup_any_keeps_whole_rows_and_one_null(users):
    out = dedup(users.drop("copy_no"), ["id"]).collect()
    assert sorted((r.id is None, r.id) for r in out) == [(False, 0), (False, 1), (False, 2), (True, None)]
    originals = {tuple(r) for r in users.drop("copy_no").collect()}
    assert all(tuple(r) in originals for r in out)


def test_drop_null_keys_and_project(users):
    assert drop_null_keys(users).count() == 4
    with pytest.raises(Exception):
        project(users.drop("website"))
    assert project(users).columns == USER_COLUMNS
