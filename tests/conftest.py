import datetime
import math
import os

import pyarrow.parquet as pq
import pytest

from alarmlake.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
# The small generated scale and the copy with nulls, repeated rows and repeated keys.
FOLDERS = [os.path.join(DATA_ROOT, "sf0.01"), os.path.join(DATA_ROOT, "odd")]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="alarmlake-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(params=FOLDERS, ids=["sf0.01", "odd"])
def root(request):
    return request.param


def rows_of(root, name):
    """A table as a list of dicts (Python values), for brute-force models."""
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _norm(v, digits=6):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def as_bag(rows, cols=None, digits=6):
    """Rows (dicts or Spark Rows) as a sorted list of normalized tuples."""
    out = []
    for r in rows:
        d = r.asDict(recursive=False) if hasattr(r, "asDict") else r
        keys = cols or list(d.keys())
        out.append(tuple(_norm(d[k], digits) for k in keys))
    return sorted(out, key=repr)


def assert_same(df, expected, cols=None, digits=6):
    cols = cols or df.columns
    got = as_bag(df.collect(), cols, digits)
    exp = as_bag(expected, cols, digits)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    diffs = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
