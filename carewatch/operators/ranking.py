"""Exact ranks, order statistics and percentiles per group, without funnelling a group into one task.

A plain ``Window.partitionBy(group).orderBy(value)`` sorts each group in a
single task, which stalls when one group holds a large share of the rows.
Here the value range is first cut into about ``buckets`` ranges at approximate
quantiles (``percentile_approx``, a bounded-size sketch): those of each group
for ranks, those of all rows for percentiles.  Exact answers then come from:

1. counts per (group, distinct value) -- ties collapse in map-side partial
   aggregation, so a hot value costs one row;
2. counts per (group, bucket) and their prefix sums -- at most ``buckets``
   rows per group;
3. a window over the distinct values of one (group, bucket) only.

:func:`value_ranks` returns, per (group, distinct value), how many rows of the
group are smaller (``n_less``), equal (``n_equal``) and the group size ``n``.
:func:`exact_percentiles` needs less: it orders only the buckets that hold the
wanted positions.

Each helper first materializes its narrow input (one checkpoint), so the
several passes below read it instead of recomputing upstream joins.

The sketch accuracy only has to be finer than the bucket width (rank error
1/accuracy against 1/buckets): buckets then hold about n/buckets rows each.
Raise ``buckets`` for groups of billions of rows to keep each bucket's sort small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carewatch.session import materialize

DEFAULT_BUCKETS = 128
DEFAULT_ACCURACY = 4_000


def _with_bucket(df: DataFrame, value: str, splits: Column, buckets: int) -> DataFrame:
    """Adds ``_bucket`` = number of split points strictly below ``value`` (binary search).

    ``splits`` is sorted ascending; the search runs as log2(buckets) narrow
    projections, so each row costs a few comparisons.  Written without a
    lambda so that ``splits`` may be a scalar subquery.
    """
    out = df.withColumns({"_splits": splits, "_bucket": F.lit(0)})
    step = 1
    while step * 2 <= buckets:
        step *= 2
    while step >= 1:
        probe = F.get(F.col("_splits"), F.col("_bucket") + (step - 1))
        out = out.withColumn("_bucket", F.when(probe < F.col(value), F.col("_bucket") + step).otherwise(F.col("_bucket")))
        step //= 2
    return out.drop("_splits")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL (``GROUP BY`` semantics), keeping one copy of the keys."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(renamed[f"_r_{k}"])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def value_ranks(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    buckets: int = DEFAULT_BUCKETS,
    accuracy: int = DEFAULT_ACCURACY,
    materialized: bool = False,
) -> DataFrame:
    """Per (groups..., value): ``n_less``, ``n_equal`` and group size ``n``. NULL values are ignored.

    Pass ``materialized=True`` when ``df`` already reads a written table.
    """
    groups = list(groups)
    values = df.where(F.col(value).isNotNull()).select(*groups, value)
    values = values if materialized else materialize(values)
    counts = values.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("n_equal"))
    probs = [i / buckets for i in range(1, buckets)]
    if groups:
        splits = values.groupBy(*groups).agg(F.percentile_approx(value, probs, accuracy).alias("_p"))
        bucketed = _with_bucket(join_null_safe(counts, splits, groups, "left"), value, F.col("_p"), buckets).drop("_p")
    else:
        split_points = values.agg(F.percentile_approx(value, probs, accuracy)).scalar()
        bucketed = _with_bucket(counts, value, split_points, buckets)
    per_bucket = bucketed.groupBy(*groups, "_bucket").agg(F.sum("n_equal").alias("_bucket_rows"))
    over_buckets = Window.partitionBy(*groups).orderBy("_bucket")
    per_bucket = per_bucket.withColumns(
        {
            "_before_bucket": F.coalesce(
                F.sum("_bucket_rows").over(over_buckets.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
            "n": F.sum("_bucket_rows").over(Window.partitionBy(*groups)),
        }
    ).drop("_bucket_rows")
    within = Window.partitionBy(*groups, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = join_null_safe(bucketed, per_bucket, [*groups, "_bucket"], "inner").withColumn(
        "n_less", F.col("_before_bucket") + F.coalesce(F.sum("n_equal").over(within), F.lit(0))
    )
    return ranked.select(*groups, value, "n_less", "n_equal", "n")


def exact_percentiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probabilities: Sequence[float],
    buckets: int = DEFAULT_BUCKETS,
    accuracy: int = DEFAULT_ACCURACY,
    materialized: bool = False,
) -> DataFrame:
    """Per group and p: the percentile by linear interpolation at 0-based position p * (n - 1).

    Only the buckets that hold a wanted position are examined value by value:
    bucket counts and their prefix sums locate positions ``floor`` and
    ``ceil`` of p * (n - 1); the rows of those buckets are collapsed to
    (value, count) and ordered.  Returns ``groups..., p, percentile, n``.

    All groups share one set of split points: a sketch per group would make
    Spark sort all rows once a task meets more than a few groups.  Split points
    and bucket counts are written first, as several steps read them and the
    planner can then see that a few buckets need no shuffle of all rows.
    """
    groups = list(groups)
    values = df.where(F.col(value).isNotNull()).select(*groups, value)
    values = values if materialized else materialize(values)
    probs = [i / buckets for i in range(1, buckets)]
    split_points = materialize(values.agg(F.percentile_approx(value, probs, accuracy).alias("_splits"))).scalar()
    bucketed = _with_bucket(values, value, split_points, buckets)
    per_bucket = materialize(bucketed.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_rows")))
    per_bucket = per_bucket.withColumns(
        {
            "_before": F.coalesce(
                F.sum("_rows").over(
                    Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
            "n": F.sum("_rows").over(Window.partitionBy(*groups)),
        }
    )
    p = F.explode(F.array(*[F.lit(float(x)) for x in probabilities])).alias("p")
    wanted = per_bucket.select("*", p).withColumn("_pos", F.col("p") * (F.col("n") - 1))
    lo, hi = F.floor("_pos"), F.ceil("_pos")

    def holds(k: Column) -> Column:
        return (F.col("_before") <= k) & (k < F.col("_before") + F.col("_rows"))

    targets = wanted.where(holds(lo) | holds(hi)).select(*groups, "_bucket", "_before").distinct()
    in_targets = join_null_safe(bucketed, targets, [*groups, "_bucket"], "inner")
    distinct = in_targets.groupBy(*groups, "_bucket", "_before", value).agg(F.count(F.lit(1)).alias("n_equal"))
    within = Window.partitionBy(*groups, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = distinct.withColumn("n_less", F.col("_before") + F.coalesce(F.sum("n_equal").over(within), F.lit(0)))
    pos = wanted.select(*groups, "p", "_pos", "n").distinct()
    cand = join_null_safe(ranked, pos, groups, "inner")

    def covers(k: Column) -> Column:
        return (F.col("n_less") <= k) & (k < F.col("n_less") + F.col("n_equal"))

    picked = cand.where(covers(F.floor("_pos")) | covers(F.ceil("_pos"))).groupBy(*groups, "p").agg(
        F.max(F.when(covers(F.floor("_pos")), F.col(value))).alias("_v_lo"),
        F.max(F.when(covers(F.ceil("_pos")), F.col(value))).alias("_v_hi"),
        F.max("_pos").alias("_pos"),
        F.max("n").alias("n"),
    )
    frac = F.col("_pos") - F.floor("_pos")
    return picked.select(
        *groups, "p", (F.col("_v_lo") + frac * (F.col("_v_hi") - F.col("_v_lo"))).alias("percentile"), "n"
    )


def percentiles_from_ranks(
    ranks: DataFrame, groups: Sequence[str], value: str, probabilities: Sequence[float]
) -> DataFrame:
    """Percentiles (linear interpolation at p * (n - 1)) read off :func:`value_ranks` output."""
    groups = list(groups)
    p = F.explode(F.array(*[F.lit(float(x)) for x in probabilities])).alias("p")
    expanded = ranks.select("*", p).withColumn("_pos", F.col("p") * (F.col("n") - 1))

    def covers(k: Column) -> Column:
        return (F.col("n_less") <= k) & (k < F.col("n_less") + F.col("n_equal"))

    lo, hi = F.floor("_pos"), F.ceil("_pos")
    picked = expanded.where(covers(lo) | covers(hi)).groupBy(*groups, "p").agg(
        F.max(F.when(covers(lo), F.col(value))).alias("_v_lo"),
        F.max(F.when(covers(hi), F.col(value))).alias("_v_hi"),
        F.max("_pos").alias("_pos"),
        F.max("n").alias("n"),
    )
    frac = F.col("_pos") - F.floor("_pos")
    return picked.select(
        *groups, "p", (F.col("_v_lo") + frac * (F.col("_v_hi") - F.col("_v_lo"))).alias("percentile"), "n"
    )


def exact_median(df: DataFrame, groups: Sequence[str], value: str, **kw) -> DataFrame:
    """Middle value, or mean of the two middle values, per group: ``groups..., median``."""
    out = exact_percentiles(df, groups, value, [0.5], **kw)
    return out.select(*groups, F.col("percentile").alias("median"))


def with_mean_rank(df: DataFrame, groups: Sequence[str], value: str, rank_col: str, **kw) -> DataFrame:
    """Adds the 1-based rank of ``value`` within its group, ties given their mean rank."""
    df = materialize(df)  # ranks are joined back on equal values, so both sides must read the same copy
    vr = value_ranks(df, groups, value, **kw).select(
        *groups, value, (F.col("n_less") + (F.col("n_equal") + 1) / 2.0).alias(rank_col)
    )
    return join_null_safe(df, vr, [*groups, value], "left")


def with_min_rank(df: DataFrame, groups: Sequence[str], value: str, **kw) -> DataFrame:
    """Adds ``rank_lt`` (rows in the group with a smaller value) and group size ``n``."""
    df = materialize(df)  # as in with_mean_rank
    vr = value_ranks(df, groups, value, **kw).select(*groups, value, F.col("n_less").alias("rank_lt"), "n")
    return join_null_safe(df, vr, [*groups, value], "left")


def with_row_position(
    df: DataFrame,
    order_value: str,
    tie_breakers: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Adds a 0-based global position ``_position`` in (order_value, tie_breakers...) order, and ``_n``.

    Rows are bucketed by approximate quantiles of ``order_value``; only one
    bucket is ever sorted in a task.  ``order_value`` must be non-NULL.
    """
    probs = [i / buckets for i in range(1, buckets)]
    df = materialize(df)
    split_points = df.agg(F.percentile_approx(order_value, probs, accuracy)).scalar()
    bucketed = _with_bucket(df, order_value, split_points, buckets)
    per_bucket = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(F.lit(0))
    per_bucket = per_bucket.withColumns(
        {
            "_before": F.coalesce(
                F.sum("_rows").over(whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
            "_n": F.sum("_rows").over(whole),
        }
    ).drop("_rows")
    within = Window.partitionBy("_bucket").orderBy(order_value, *tie_breakers)
    return (
        bucketed.join(per_bucket, "_bucket", "inner")
        .withColumn("_position", F.col("_before") + F.row_number().over(within) - 1)
        .drop("_bucket", "_before")
    )
