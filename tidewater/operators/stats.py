"""Column statistics over long or wide frames: summaries, exact quantiles, histograms,
correlations and scaling.  All work is distributed; only fixed-size statistics
rows (one value per column) are brought to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def to_long(df: DataFrame, cols: Sequence[str], name: str = "feature", value: str = "value",
            keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``cols`` into ``(name, value)`` rows (one scan, values cast to double)."""
    pairs = ", ".join(f"'{c}', cast(`{c}` as double)" for c in cols)
    return df.selectExpr(*[f"`{k}`" for k in keep], f"stack({len(cols)}, {pairs}) as ({name}, {value})")


def exact_quantiles(long: DataFrame, group: str, value: str, probs: Sequence[float]) -> DataFrame:
    """Exact quantiles per group by linear interpolation between order statistics.

    Values are range-partitioned on (group, value) and sorted within
    partitions; per-partition counts give each row its global rank, so no
    group is ever gathered into one task or onto the driver.  The ranked
    frame is checkpointed so that every later step sees the same
    partitioning.  Returns ``(group, p, quantile)``.
    """
    v = long.select(group, value).filter(F.col(value).isNotNull())
    ranked = (v.repartitionByRange(F.col(group), F.col(value)).sortWithinPartitions(group, value)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint())
    per_part = ranked.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(group).orderBy("_pid")
    offsets = per_part.withColumns({
        "_before": F.coalesce(F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "_n": F.sum("_c").over(Window.partitionBy(group)),
    })
    rows = ranked.join(offsets, ["_pid", group]).select(
        group, value, (F.col("_before") + F.col("_mid") - F.col("_first")).alias("_rank"), "_n")
    targets = offsets.select(group, "_n").distinct().select(
        group, "_n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p")).withColumns({
            "_pos": (F.col("_n") - 1) * F.col("p")}).withColumns({
            "_lo": F.floor("_pos"), "_hi": F.ceil("_pos")})
    need = targets.select(group, "p", "_pos", "_lo", F.explode(F.array("_lo", "_hi")).alias("_rank"))
    picked = need.join(rows.select(group, "_rank", value), [group, "_rank"])
    agg = picked.groupBy(group, "p", "_pos", "_lo").agg(
        F.max(F.when(F.col("_rank") == F.col("_lo"), F.col(value))).alias("_vlo"),
        F.max(F.when(F.col("_rank") != F.col("_lo"), F.col(value))).alias("_vhi"))
    frac = F.col("_pos") - F.col("_lo")
    q = F.when(F.col("_vhi").isNull(), F.col("_vlo")).otherwise(F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo")))
    return agg.select(group, "p", q.alias("quantile"))


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each column, one row per column."""
    long = to_long(df, cols)
    basic = long.groupBy("feature").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(long, "feature", "value", [0.25, 0.5, 0.75])
    qw = q.groupBy("feature").agg(*[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(n)
                                    for p, n in [(0.25, "q25"), (0.5, "median"), (0.75, "q75")]])
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    return names.join(basic, "feature", "left").join(qw, "feature", "left").select(
        "feature", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min", "q25",
        "median", "q75", "max")


def histograms(df: DataFrame, cols: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width counts per column; every bin is listed, the last one is closed at the maximum."""
    long = to_long(df, cols).filter(F.col("value").isNotNull())
    rng = long.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo")) / width) + 1, F.lit(bins))).cast("int")
    counts = long.join(rng, "feature").groupBy("feature", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("feature", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    lower = F.col("lo") + (F.col("bin") - 1) * width
    upper = F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width)
    return grid.join(counts, ["feature", "bin"], "left").select(
        "feature", F.col("bin").cast("int"), lower.alias("lower"), upper.alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are non-NULL, in one aggregation.

    A constant side or fewer than two rows gives NULL.
    """
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            both = x.isNotNull() & y.isNotNull()
            name = f"c_{i}_{cols.index(b)}"
            cov = F.covar_samp(F.when(both, x), F.when(both, y))
            sx, sy = F.stddev_samp(F.when(both, x)), F.stddev_samp(F.when(both, y))
            aggs.append(F.try_divide(cov, sx * sy).alias(name))
            pairs.append((a, b, name))
    row = df.agg(*aggs)
    entries = []
    for a, b, name in pairs:
        entries.append(f"'{a}', '{b}', {name}")
        if a != b:
            entries.append(f"'{b}', '{a}', {name}")
    corr = F.when(F.col("c").isNull() | F.isnan("c"), F.lit(None)).otherwise(F.col("c"))
    return row.selectExpr(f"stack({len(entries)}, {', '.join(entries)}) as (left, right, c)").select(
        "left", "right", corr.cast("double").alias("correlation"))


def cross_correlations(df: DataFrame, left: Sequence[str], right: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ``left`` with every ``right`` column over the rows where both are non-NULL.

    Always one row per pair ``(left, right, pair_count, correlation)``.  Fewer than two rows, or a side with one value
    in all of them, gives NULL.  The right columns become rows, so one grouping with partial sums does all pairs.
    """
    x = {c: F.col(c).cast("double") for c in left}
    long = df.select(*[x[c].alias(c) for c in left], F.explode(F.array(*[
        F.struct(F.lit(c).alias("right"), F.col(c).cast("double").alias("_y")) for c in right])).alias("_r")).select(
        *left, "_r.right", "_r._y").filter("_y IS NOT NULL")

    def correlation(a: str, b: str) -> Column:
        x, y = F.when(F.col(b).isNotNull(), F.col(a)), F.when(F.col(a).isNotNull(), F.col(b))
        varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        return F.when(varied, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))

    per_right = long.groupBy("right").agg(*[F.struct(
        F.lit(c).alias("left"), F.count(c).alias("pair_count"), correlation(c, "_y").alias("correlation")).alias(c) for c in left])
    found = per_right.select("right", F.inline(F.array(*left)))
    grid = df.sparkSession.createDataFrame([(a, b) for a in left for b in right], "left string, right string")
    return grid.join(found, ["left", "right"], "left").select(
        "left", "right", F.coalesce("pair_count", F.lit(0)).cast("bigint").alias("pair_count"), "correlation")


def column_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, dict[str, float | None]]:
    """Mean, population std, min and max of each column (one row, brought to the driver)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std"),
                 F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max")]
    r = df.agg(*aggs).first().asDict()
    return {c: {k: r[f"{c}__{k}"] for k in ("mean", "std", "min", "max")} for c in cols}


def standardize(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Z-scores with the population standard deviation; a constant column gives 0, NULL stays NULL."""
    s = column_stats(fit_on if fit_on is not None else df, cols)
    out = {}
    for c in cols:
        mean, std = s[c]["mean"], s[c]["std"]
        x = F.col(c).cast("double")
        if mean is None:
            out[c] = x
        elif not std:
            out[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            out[c] = (x - F.lit(mean)) / F.lit(std)
    return df.withColumns(out)


def minmax_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Scale to 0..1 by the column range; a constant column gives 0.5, NULL stays NULL."""
    s = column_stats(df, cols)
    out = {}
    for c in cols:
        lo, hi = s[c]["min"], s[c]["max"]
        x = F.col(c).cast("double")
        if lo is None:
            out[c] = x
        elif hi == lo:
            out[c] = F.when(x.isNotNull(), F.lit(0.5))
        else:
            out[c] = (x - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumns(out)
