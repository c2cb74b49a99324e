"""Temporal joins that stay linear in the data, even for one very busy ship.

``asof_time`` finds, for every probe, the latest event at or before (or the
earliest at or after) the probe's time among events with equal keys. It never
pairs a probe with more than the events of its own time bucket:

1. Probes and events are unioned and sorted inside each ``(keys, bucket)``
   window partition; a running ``last(ignorenulls)`` gives the best event of
   the probe's own bucket.
2. Events are reduced to one summary row per ``(keys, bucket)``; a running
   maximum over those summaries and the distinct probe buckets gives the best
   event of any earlier bucket. That window holds at most two rows per bucket
   of a key's history, however many calls the key has.

``band_join`` pairs probes with the events of a narrow closed time band by
exploding each band over the buckets it overlaps and joining on
``(keys, bucket)``.

Times are ``bigint`` microseconds (see :func:`tidemark.functions.micros`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timefn import DAY_US


def _not_null(cols: Sequence[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def asof_time(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_us: str,
    event_us: str,
    out: str,
    *,
    forward: bool = False,
    inclusive: bool = True,
    bucket_us: int = DAY_US,
    event_keys: Sequence[str] | None = None,
    carry: Sequence[str] = (),
    within_us: int | None = None,
) -> DataFrame:
    """Add column ``out``: the as-of event time of every probe (NULL if none).

    backward (default): the latest event time ``<= probe`` (``<`` if not
    ``inclusive``). forward: the earliest event time ``>=`` (``>``) the probe.
    Keys compare with ``=``: probes or events with a NULL key or time never
    match. ``event_keys`` names the event columns matching ``keys`` when they
    differ. Every probe row is returned once, with all its columns. With ``carry``,
    column ``<out>_rows`` holds these columns of every event at the chosen time, so that
    ties need no join back to the events. With ``within_us``, only events at most that far
    from the probe count. Each is then dealt to every bucket that it can matter to, and
    the search over earlier buckets falls away.
    """
    keys = list(keys)
    ekeys = list(event_keys or keys)
    sign = -1 if forward else 1
    t, b, e, kind, is_probe, loc, prev, rows = (
        "__asof_t", "__asof_b", "__asof_e", "__asof_k", "__asof_p", "__asof_loc", "__asof_prev", "__asof_rows"
    )

    width = bucket_us if within_us is None else max(bucket_us, 2 * within_us)

    def bucket(c, later_us=0):
        return F.floor((F.col(c) + F.lit(later_us)) / F.lit(width)).cast("bigint")

    ev = (
        events.select(*[F.col(k).alias(n) for k, n in zip(ekeys, keys)], (F.col(event_us) * sign).alias(t), F.struct(*carry).alias(rows))
        .where(_not_null([*keys, t]))
        .withColumn(b, bucket(t))
    )
    if carry:
        ev = ev.groupBy(*keys, b, t).agg(F.collect_list(rows).alias(rows)).withColumn(e, F.struct(t, rows))
    else:
        ev = ev.withColumn(e, F.col(t))
    ev = ev.drop(rows)
    if within_us is not None:
        ev = ev.withColumn(b, F.explode(F.sequence(b, bucket(t, within_us))))
    pr = probes.withColumn(t, F.col(probe_us) * sign)
    ok = _not_null([*keys, t])
    unmatched = pr.where(~ok).drop(t)
    pr = pr.where(ok).withColumn(b, bucket(t))

    # At equal times, events sort before probes when they count (inclusive).
    probe_rank, event_rank = (1, 0) if inclusive else (0, 1)
    local = pr.withColumn(kind, F.lit(probe_rank)).withColumn(is_probe, F.lit(True)).unionByName(
        ev.withColumn(kind, F.lit(event_rank)), allowMissingColumns=True
    )
    w_local = (
        Window.partitionBy(*keys, b).orderBy(t, kind).rowsBetween(Window.unboundedPreceding, 0)
    )
    local = (
        local.withColumn(loc, F.last(e, ignorenulls=True).over(w_local))
        .where(F.col(is_probe))
        .drop(e, kind, is_probe)
    )
    if within_us is not None:
        at = F.col(loc)[t] if carry else F.col(loc)
        matched = local.withColumn(e, F.when(F.col(t) - at <= within_us, F.col(loc))).drop(t, b, loc)
        return _with_event(matched, e, t, rows, out, sign, carry).unionByName(unmatched, allowMissingColumns=True)

    # Best event of any earlier bucket, from one summary row per bucket.
    summary = ev.groupBy(*keys, b).agg(F.max(e).alias(e)).withColumn(kind, F.lit(1))
    probe_buckets = pr.select(*keys, b).distinct().withColumn(kind, F.lit(0))
    w_prev = Window.partitionBy(*keys).orderBy(b, kind).rowsBetween(Window.unboundedPreceding, 0)
    earlier = (
        probe_buckets.unionByName(summary, allowMissingColumns=True)
        .withColumn(prev, F.last(e, ignorenulls=True).over(w_prev))
        .where(F.col(kind) == 0)
        .select(*keys, b, prev)
    )
    matched = local.join(earlier, [*keys, b], "left").withColumn(e, F.coalesce(loc, prev)).drop(t, b, loc, prev)
    return _with_event(matched, e, t, rows, out, sign, carry).unionByName(unmatched, allowMissingColumns=True)


def _with_event(matched: DataFrame, e: str, t: str, rows: str, out: str, sign: int, carry: Sequence[str]) -> DataFrame:
    """Probes with the chosen event ``e`` turned into the columns that :func:`asof_time` gives."""
    if carry:
        matched = matched.withColumn(f"{out}_rows", F.col(e)[rows]).withColumn(e, F.col(e)[t])
    return matched.withColumn(out, (F.col(e) * sign).cast("bigint")).drop(e)


def band_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    lo_us: str,
    hi_us: str,
    event_us: str,
    *,
    bucket_us: int = DAY_US,
    event_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Pair each probe with every event of equal keys whose time is in ``[lo, hi]``.

    Meant for bands much narrower than a bucket; each band is exploded over
    the buckets it overlaps, so cost grows with band width / bucket width.
    Event columns must not clash with probe columns except for ``keys``.
    """
    keys = list(keys)
    ekeys = list(event_keys or keys)
    b = "__band_b"
    ev = events
    for k, n in zip(ekeys, keys):
        if k != n:
            ev = ev.withColumnRenamed(k, n)
    ev = ev.where(_not_null([*keys, event_us])).withColumn(
        b, F.floor(F.col(event_us) / F.lit(bucket_us)).cast("bigint")
    )
    pr = probes.where(_not_null([*keys, lo_us, hi_us])).withColumn(
        b,
        F.explode(
            F.sequence(
                F.floor(F.col(lo_us) / F.lit(bucket_us)).cast("bigint"),
                F.floor(F.col(hi_us) / F.lit(bucket_us)).cast("bigint"),
            )
        ),
    )
    return (
        pr.join(ev, [*keys, b])
        .where((F.col(event_us) >= F.col(lo_us)) & (F.col(event_us) <= F.col(hi_us)))
        .drop(b)
    )


def asof_nearest(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_us: str,
    event_us: str,
    prev_out: str,
    next_out: str,
    *,
    bucket_us: int = DAY_US,
    event_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Add the latest event time ``<=`` each probe (``prev_out``) and the earliest ``>`` it (``next_out``).

    Together they give the nearest event on either side in one pass: one
    window over ``(keys, bucket)`` for events of the probe's own bucket, and
    one over per-bucket summaries whose range frames reach the strictly
    earlier and strictly later buckets. Probes with a NULL key or time get NULLs.
    """
    keys = list(keys)
    ekeys = list(event_keys or keys)
    t, b, e, kind, is_probe = "__an_t", "__an_b", "__an_e", "__an_k", "__an_p"
    lp, ln, bp, bn, mx, mn = "__an_lp", "__an_ln", "__an_bp", "__an_bn", "__an_max", "__an_min"

    def bucket(c):
        return F.floor(F.col(c) / F.lit(bucket_us)).cast("bigint")

    ev = (
        events.select(*[F.col(k).alias(n) for k, n in zip(ekeys, keys)], F.col(event_us).alias(t))
        .where(_not_null([*keys, t]))
        .withColumn(b, bucket(t))
    )
    pr = probes.withColumn(t, F.col(probe_us))
    ok = _not_null([*keys, t])
    unmatched = (
        pr.where(~ok).drop(t)
        .withColumn(prev_out, F.lit(None).cast("bigint"))
        .withColumn(next_out, F.lit(None).cast("bigint"))
    )
    pr = pr.where(ok).withColumn(b, bucket(t))

    # Events sort before probes at equal times: they count as "at or before".
    local = pr.withColumn(kind, F.lit(1)).withColumn(is_probe, F.lit(True)).unionByName(
        ev.withColumn(kind, F.lit(0)).withColumn(e, F.col(t)), allowMissingColumns=True
    )
    w = Window.partitionBy(*keys, b).orderBy(t, kind)
    local = (
        local.withColumn(lp, F.last(e, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn(ln, F.first(e, ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing)))
        .where(F.col(is_probe))
        .drop(e, kind, is_probe)
    )

    summary = ev.groupBy(*keys, b).agg(F.max(t).alias(mx), F.min(t).alias(mn))
    wb = Window.partitionBy(*keys).orderBy(b)
    buckets = (
        pr.select(*keys, b).distinct().withColumn(is_probe, F.lit(True))
        .unionByName(summary, allowMissingColumns=True)
        .withColumn(bp, F.last(mx, ignorenulls=True).over(wb.rangeBetween(Window.unboundedPreceding, -1)))
        .withColumn(bn, F.first(mn, ignorenulls=True).over(wb.rangeBetween(1, Window.unboundedFollowing)))
        .where(F.col(is_probe))
        .select(*keys, b, bp, bn)
    )
    matched = (
        local.join(buckets, [*keys, b], "left")
        .withColumn(prev_out, F.coalesce(lp, bp).cast("bigint"))
        .withColumn(next_out, F.coalesce(ln, bn).cast("bigint"))
        .drop(t, b, lp, ln, bp, bn)
    )
    return matched.unionByName(unmatched)
