"""Data-quality checks.  Each check returns its violating rows; none means pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def not_null(df: DataFrame, col: str) -> DataFrame:
    return df.filter(F.col(col).isNull())


def unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-NULL keys seen more than once, with their count."""
    nn = df
    for c in cols:
        nn = nn.filter(F.col(c).isNotNull())
    return nn.groupBy(*cols).count().filter("count > 1")


def accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def range_violation(col: Column, lo=None, hi=None) -> Column:
    """Predicate of a value outside inclusive, optional bounds; NULL never fails."""
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (col < F.lit(lo))
    if hi is not None:
        cond = cond | (col > F.lit(hi))
    return F.coalesce(cond, F.lit(False))


def accepted_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    return df.filter(range_violation(F.col(col), lo, hi))


def relationships(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Non-NULL foreign keys with no parent row."""
    return child.filter(F.col(col).isNotNull()).join(
        parent.select(F.col(key).alias(col)).distinct(), on=col, how="left_anti"
    )


def violations(df: DataFrame, predicate: Column) -> DataFrame:
    """Free-form rule: rows where ``predicate`` is true."""
    return df.filter(F.coalesce(predicate, F.lit(False)))


def freshness(
    df: DataFrame,
    loaded_at: Column,
    as_of,
    warn_seconds: float,
    error_seconds: float,
    unit_seconds: float,
    label: str,
    age_name: str,
) -> DataFrame:
    """Age of the newest row against ``as_of``: pass, warn or error.

    One row ``(source, newest, <age_name>, status)``; no row at all gives a
    NULL newest and status error.
    """
    newest = df.agg(F.max(loaded_at).alias("newest"))
    age_s = F.timestamp_diff("MICROSECOND", F.col("newest"), F.lit(as_of).cast("timestamp")).cast("double") / 1e6
    return newest.select(
        F.lit(label).alias("source"),
        F.col("newest"),
        (age_s / F.lit(unit_seconds)).alias(age_name),
        F.when(F.col("newest").isNull(), "error")
        .when(age_s <= warn_seconds, "pass")
        .when(age_s <= error_seconds, "warn")
        .otherwise("error")
        .alias("status"),
    )


def count_failures(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Fuse many row checks on one DataFrame into a single aggregation.

    Returns ``(check_name, failures)`` rows, one per check.
    """
    agg = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(name) for name, pred in checks.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in checks)
    return agg.selectExpr(f"stack({len(checks)}, {stack}) as (check_name, failures)")


def quality_report(spark: SparkSession, parts: Sequence[DataFrame]) -> DataFrame:
    """Union ``(check_name, failures)`` frames and add pass/fail status."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "check_name",
        F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )


def count_rows(df: DataFrame, name: str) -> DataFrame:
    """``(check_name, failures)`` for a check expressed as its violating rows."""
    return df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("check_name"), "failures")
