"""Properties of the cleaning and latest-version operators on generated rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from recordflow.operators.clean import clean_customers
from recordflow.operators.versions import latest_by_id
from recordflow.schemas import RAW_SCHEMA

names = st.one_of(st.none(), st.sampled_from(["ana", "straße", "  Bo  ", "josé", "澄明", "ẞ", ""]))
emails = st.one_of(st.none(), st.sampled_from(["a@x.io", "B@x.io", " c@y.org", "bad"]))
rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 6)),
        names,
        emails,
        st.integers(1, 3),
        st.integers(1, 4),
        st.integers(0, 3),
    ),
    min_size=0,
    max_size=40,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def raw_frame(spark, data, parts):
    import datetime as dt

    base = dt.datetime(2026, 1, 1)
    full = [
        (i, n, "u", e, None, None, None, None, run, resp, base + dt.timedelta(hours=h))
        for (i, n, e, run, resp, h) in data
    ]
    return spark.createDataFrame(full, RAW_SCHEMA).repartition(parts)


@SETTINGS
@given(data=rows, parts=st.integers(1, 4))
def test_clean_keeps_distinct_ids_whole_rows_and_is_idempotent(spark, data, parts):
    df = raw_frame(spark, data, parts)
    out = clean_customers(df).collect()
    assert sorted(r.id for r in out) == sorted({d[0] for d in data if d[0] is not None})
    inputs = {(d[0], d[2]) for d in data}
    assert all((r.id, r.email) in inputs for r in out)
    again = clean_customers(clean_customers(df)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, out))


@SETTINGS
@given(data=rows, parts=st.integers(1, 4))
def test_latest_ignores_partitioning(spark, data, parts):
    a = sorted(map(tuple, latest_by_id(raw_frame(spark, data, parts)).collect()))
    b = sorted(map(tuple, latest_by_id(raw_frame(spark, list(reversed(data)), 1)).collect()))
    assert a == b
    import datetime as dt

    base = dt.datetime(2026, 1, 1)
    for r in a:
        same_id = [d for d in data if d[0] == r[0]]
        best = max((d[5], d[3], d[4]) for d in same_id)
        hours = int((r[10] - base).total_seconds() // 3600)
        assert (hours, r[8], r[9]) == best
