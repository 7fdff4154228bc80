"""The bucketed scans equal a plain sort per key, whatever the bucket size."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from alarmlake.operators import ordered

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 40), st.integers(-5, 5)),
                min_size=1, max_size=60)


def _sorted_model(rows, n):
    by = {}
    for seq, (k, ts, v) in enumerate(rows):
        by.setdefault(k, []).append((ts, seq, v))
    out = {}
    for k, evs in by.items():
        evs.sort()
        for i, (ts, seq, v) in enumerate(evs):
            before = [e[2] for e in evs[:i]]
            out[seq] = ([(e[0], e[2]) for e in evs[max(0, i - n):i]], sum(before) + v, max(before + [v]),
                        min(before) if before else None)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, bucket=st.sampled_from([1, 3, 7, 1000]), n=st.integers(1, 4), cut=st.booleans())
def test_scan_matches_sorted_sorted_model(spark, rows, bucket, n, cut):
    df = spark.createDataFrame([(k, ts, seq, v) for seq, (k, ts, v) in enumerate(rows)],
                               "k string, ts long, seq long, v long")
    keyed = ordered.with_key_and_bucket(df, ["k"], "ts", bucket)
    out = ordered.scan(keyed, ["ts", "seq"], ["ts", "v"], n, specs={"s": (F.col("v"), "sum"), "mx": (F.col("v"), "max")},
                       cut=cut)
    out = ordered.running(out, ["ts", "seq"], {"mn": (F.col("v"), "min")}, inclusive=False, cut=cut)
    want = _sorted_model(rows, n)
    for r in out.collect():
        prev, s, mx, mn = want[r.seq]
        assert [(p.ts, p.v) for p in r._prev] == prev
        assert (r.s, r.mx, r.mn) == (s, mx, mn)
