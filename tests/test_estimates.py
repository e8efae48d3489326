"""Estimates and samples against exact counts, within their stated bounds."""

import math
from collections import Counter

import duckdb

from recordflow.jobs import fetching, profiles, replies
from tests.oracle import duck


def test_approx_distinct_emails_within_five_percent(spark, root):
    got = {r.run_id: (r.n_rows, r.approx_emails) for r in profiles.approx_distinct_emails_per_run(spark, root).collect()}
    exact = duck(root).execute(
        "SELECT run_id, count(*), count(DISTINCT nullif(lower(trim(email)), '')) FROM user_records GROUP BY run_id"
    ).fetchall()
    assert set(got) == {r[0] for r in exact}
    for run_id, n_rows, n_emails in exact:
        assert got[run_id][0] == n_rows
        assert abs(got[run_id][1] - n_emails) <= 0.05 * n_emails


def test_heavy_hitters_bounds(spark, root):
    got = {r.company: r.est_rows for r in profiles.heavy_hitter_companies(spark, root).collect()}
    rows = duck(root).execute(
        "SELECT lower(trim(company.name)) AS k, count(*) FROM user_records WHERE company.name IS NOT NULL GROUP BY 1"
    ).fetchall()
    true = dict(rows)
    n = sum(true.values())
    assert len(got) <= 20
    for key, est in got.items():
        assert abs(est - true[key]) <= 0.001 * n
        assert true[key] >= 0.01 * n - 0.001 * n
    for key, c in true.items():
        if c > 0.02 * n:
            assert key in got


def test_latency_quantile_ranks(spark, root):
    got = {r.host: r for r in fetching.latency_quantiles_by_host(spark, root).collect()}
    con = duck(root)
    values = con.execute(
        "SELECT lower(regexp_extract(trim(url), '://([^/:?#]+)', 1)), elapsed_ms FROM api_responses WHERE elapsed_ms IS NOT NULL"
    ).fetchall()
    by_host = {}
    for h, v in values:
        by_host.setdefault(h, []).append(v)
    assert set(got) == set(by_host)
    for host, vals in by_host.items():
        vals.sort()
        n = len(vals)
        assert got[host].n == n
        for p, v in [(50, got[host].p50), (95, got[host].p95), (99, got[host].p99)]:
            target = math.ceil(p / 100 * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_sample_by_city_rate_and_values(spark, root):
    sample = profiles.sample_users_by_city(spark, root).collect()
    again = profiles.sample_users_by_city(spark, root).collect()
    assert sorted(r.id for r in sample) == sorted(r.id for r in again)
    current = {r.id: r for r in profiles.latest_users(spark, root).collect()}
    sizes = Counter(r.address.city if r.address else None for r in current.values())
    kept = Counter(r.city for r in sample)
    for city, n in sizes.items():
        assert abs(kept.get(city, 0) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    for r in sample:
        cur = current[r.id]
        assert (r.name, r.email) == (cur.name, cur.email)


def test_reply_checks_against_python(spark, root):
    import re

    rows = duckdb.connect().execute(f"SELECT reply_id, reply FROM '{root}/model_replies.parquet' WHERE status = 'ok'").fetchall()
    bullet = re.compile(r"^ *(- |\* |• |[0-9]+\. )")
    want = {}
    for rid, reply in rows:
        lines = (reply or "").split("\n") if reply else []
        b = [ln for ln in lines if bullet.match(ln)]
        other = [ln for ln in lines if not bullet.match(ln) and ln.strip()]
        texts = [bullet.sub("", ln).strip() for ln in b]
        want[rid] = (len(b), len(other), len(texts) - len(set(texts)), len(b) == 5 and not other)
    got = {r.reply_id: (r.n_bullets, r.n_other, r.n_repeated, r.well_formed) for r in replies.check_reply_bullets(spark, root).collect()}
    assert got == want
