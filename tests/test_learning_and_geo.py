"""Learned matcher quality, geo segment laws and reviewed-pair resolution."""

import math

from pyspark.sql import functions as F

from recordflow.jobs import geo, matching
from recordflow.operators.pair_features import pair_features
from recordflow.sources.tables import read_named


def _auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_matcher_auc_on_held_out_reviews(spark, root):
    scores = matching.learn_duplicate_matcher(spark, root)
    labels = read_named(spark, root, "match_labels").select("pair_id", "same", "labeled_at")
    rows = scores.join(labels, "pair_id").collect()
    assert rows and all(r.labeled_at.isoformat() >= "2026-02-20" for r in rows)
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    assert _auc([(r.score, r.same) for r in rows]) >= 0.85


def test_a_kept_matcher_scores_like_the_one_that_was_trained(spark, small_root, tmp_path):
    path = str(tmp_path / "matcher")
    for _ in range(2):  # the second model takes the place of the first
        scores = {r.pair_id: r.score for r in matching.learn_duplicate_matcher(spark, small_root, path).collect()}
    pairs = read_named(spark, small_root, "match_labels").select("pair_id", "left_id", "right_id")
    features = pair_features(pairs, matching.matcher_profiles(spark, small_root))
    again = {r.pair_id: r.score for r in matching.score_pairs(matching.load_matcher(path), features).collect()}
    assert scores and all(math.isclose(again[pair], score, abs_tol=1e-9) for pair, score in scores.items())


def test_pair_features_symmetric(spark, root):
    labels = read_named(spark, root, "match_labels").limit(200).select("pair_id", "left_id", "right_id")
    swapped = labels.select("pair_id", F.col("right_id").alias("left_id"), F.col("left_id").alias("right_id"))
    prof = matching.matcher_profiles(spark, root)
    a = {r.pair_id: tuple(r)[1:] for r in pair_features(labels, prof).collect()}
    b = {r.pair_id: tuple(r)[1:] for r in pair_features(swapped, prof).collect()}
    assert a == b


def test_geo_segments_laws(spark, small_root):
    seg = geo.geo_segments(spark, small_root).collect()
    assert sorted(r.segment for r in seg) == list(range(8))
    assert all(r.n_users > 0 for r in seg)
    from recordflow.jobs.profiles import geo_points, latest_users

    pts = geo_points(latest_users(spark, small_root)).collect()
    assert sum(r.n_users for r in seg) == len(pts)
    centres = {r.segment: (r.lat, r.lng) for r in seg}
    members = {j: [] for j in centres}
    for p in pts:
        d = {j: (p.lat - c[0]) ** 2 + (p.lng - c[1]) ** 2 for j, c in centres.items()}
        best = min(d.values())
        members[min(j for j in d if d[j] <= best + 1e-9)].append(p)
    for j, (lat, lng) in centres.items():
        assert len(members[j]) > 0
        assert math.isclose(sum(p.lat for p in members[j]) / len(members[j]), lat, abs_tol=1e-6)
        assert math.isclose(sum(p.lng for p in members[j]) / len(members[j]), lng, abs_tol=1e-6)


def test_resolved_pairs_are_unordered_and_flag_conflicts(spark):
    rows = [
        (1, 5, 3, 1, "2026-01-01 00:00:00"),
        (2, 3, 5, 0, "2026-01-02 00:00:00"),
        (3, 7, 8, 1, "2026-01-01 00:00:00"),
        (4, 8, 7, 1, "2026-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "pair_id bigint, left_id bigint, right_id bigint, same int, t string").withColumn(
        "labeled_at", F.col("t").cast("timestamp")
    )
    got = {(r.id_a, r.id_b): (r.same, r.n_labels, r.conflicting) for r in matching.resolve_pairs(df).collect()}
    assert got == {(3, 5): (0, 2, True), (7, 8): (1, 2, False)}


def _dist(p, q):
    p1, p2 = math.radians(p[1]), math.radians(q[1])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(q[2] - p[2]) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, h)))


def _brute_knn(pts, k=3):
    out = {}
    for a, la, lo in pts:
        ds = [(_dist((a, la, lo), q), q[0]) for q in pts if q[0] != a]
        for rank, (d, b) in enumerate(sorted(ds)[:k], 1):
            out[(a, rank)] = (b, d)
    return out


def test_nearest_neighbours_match_bruteforce(spark):
    import random

    from recordflow.operators.neighbours import nearest_neighbours

    rnd = random.Random(9)
    pts = [(i, rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(300)]
    pts += [(1000 + i, 10.0, 20.0) for i in range(6)]  # one hot coordinate
    pts += [(2000, 89.9, 0.0), (2001, 89.9, 179.0), (2002, -89.95, -179.9), (2003, 0.0, 180.0), (2004, 0.0, -180.0)]
    pts += [(3000, 45.0, 45.0), (3001, 45.0, 45.0)]  # a pair sharing coordinates
    df = spark.createDataFrame(pts, "id bigint, lat double, lng double")
    got = {(r.id, r.rank): (r.neighbor_id, r.distance_km) for r in nearest_neighbours(df, 3).collect()}
    want = _brute_knn(pts)
    assert set(got) == set(want)
    for key, (nid, d) in want.items():
        assert abs(got[key][1] - d) < 1e-6, key
        if got[key][0] != nid:
            # Only a float-level tie may swap neighbours (e.g. lng 180 vs -180).
            where = {p[0]: p for p in pts}
            assert abs(_dist(where[key[0]], where[got[key][0]]) - d) < 1e-9, key


def test_nearest_neighbours_few_points(spark):
    from recordflow.operators.neighbours import nearest_neighbours

    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 1.0)], "id bigint, lat double, lng double")
    got = sorted((r.id, r.rank, r.neighbor_id) for r in nearest_neighbours(df, 3).collect())
    assert got == [(1, 1, 2), (2, 1, 1)]


def test_nearest_neighbours_one_crowded_site_and_no_points(spark):
    from recordflow.operators.neighbours import nearest_neighbours

    crowd = spark.createDataFrame([(i, 1.0, 2.0) for i in range(6)], "id bigint, lat double, lng double")
    got = {(r.id, r.rank): (r.neighbor_id, r.distance_km) for r in nearest_neighbours(crowd, 3).collect()}
    assert got[(0, 1)] == (1, 0.0) and got[(0, 3)] == (3, 0.0) and got[(2, 3)] == (3, 0.0) and got[(5, 1)] == (0, 0.0)
    none = spark.createDataFrame([], "id bigint, lat double, lng double")
    assert nearest_neighbours(none, 3).count() == 0
