"""As-of and band joins against brute force on random data with a hot key, ties and NULLs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators import asof_nearest, asof_time, band_join

BUCKET = 100


def _data(seed):
    rnd = random.Random(seed)
    keys = [1, 1, 1, 1, 2, 3, None]  # key 1 is hot
    events = [(rnd.choice(keys), rnd.choice([None] + list(range(0, 1000, 7)))) for _ in range(300)]
    events += events[:20]  # repeated rows
    probes = [(i, rnd.choice(keys), rnd.choice([None] + list(range(-50, 1100, 5)))) for i in range(200)]
    return events, probes


def _frames(spark, events, probes):
    ev = spark.createDataFrame(events, "k bigint, e bigint")
    pr = spark.createDataFrame(probes, "id int, k bigint, t bigint")
    return ev, pr


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_asof_time_matches_brute_force(spark, forward, inclusive):
    events, probes = _data(7)
    ev, pr = _frames(spark, events, probes)
    got = {
        r.id: r.m
        for r in asof_time(pr, ev, ["k"], "t", "e", "m", forward=forward, inclusive=inclusive, bucket_us=BUCKET).collect()
    }
    assert len(got) == len(probes)
    for pid, k, t in probes:
        cands = [e for kk, e in events if kk is not None and kk == k and e is not None and t is not None]
        if forward:
            cands = [e for e in cands if (e >= t if inclusive else e > t)]
            want = min(cands) if cands else None
        else:
            cands = [e for e in cands if (e <= t if inclusive else e < t)]
            want = max(cands) if cands else None
        assert got[pid] == want, (pid, k, t)


def test_asof_time_carries_every_event_at_the_chosen_time(spark):
    events, probes = _data(9)
    ev, pr = _frames(spark, events, probes)
    found = asof_time(pr, ev.withColumn("name", F.col("e") % 5), ["k"], "t", "e", "m", bucket_us=BUCKET, carry=["e", "name"])
    for r in found.collect():
        ties = [(e, e % 5) for k, e in events if k is not None and k == r.k and e is not None and e == r.m]
        assert [tuple(x) for x in r.m_rows or []] == ties


@pytest.mark.parametrize("within", [30, 250])
def test_asof_time_within_a_distance(spark, within):
    events, probes = _data(13)
    ev, pr = _frames(spark, events, probes)
    found = asof_time(pr, ev, ["k"], "t", "e", "m", inclusive=False, bucket_us=BUCKET, carry=["e"], within_us=within)
    assert found._jdf.queryExecution().analyzed().toString().count("Window ") == 1  # no search over earlier buckets
    rows = found.collect()
    assert len(rows) == len(probes)
    for r in rows:
        near = [e for k, e in events if None not in (k, e, r.t) and k == r.k and r.t - within <= e < r.t]
        assert r.m == (max(near) if near else None)
        assert [x.e for x in r.m_rows or []] == [e for e in near if e == r.m]


def test_asof_nearest_matches_brute_force(spark):
    events, probes = _data(11)
    ev, pr = _frames(spark, events, probes)
    rows = asof_nearest(pr, ev, ["k"], "t", "e", "p", "n", bucket_us=BUCKET).collect()
    assert len(rows) == len(probes)
    got = {r.id: (r.p, r.n) for r in rows}
    for pid, k, t in probes:
        cands = [e for kk, e in events if kk is not None and kk == k and e is not None and t is not None]
        before = [e for e in cands if e <= t]
        after = [e for e in cands if e > t]
        assert got[pid] == (max(before) if before else None, min(after) if after else None)


def test_band_join_matches_brute_force(spark):
    events, probes = _data(3)
    ev, pr = _frames(spark, events, probes)
    pr = pr.withColumn("lo", F.col("t") - 9).withColumn("hi", F.col("t") + 9)
    got = sorted((r.id, r.e) for r in band_join(pr, ev, ["k"], "lo", "hi", "e", bucket_us=BUCKET).collect())
    want = sorted(
        (pid, e)
        for pid, k, t in probes
        for kk, e in events
        if k is not None and kk == k and t is not None and e is not None and t - 9 <= e <= t + 9
    )
    assert got == want
