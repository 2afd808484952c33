"""As-of lookups on per-account timelines, without pairing rows within an account.

Spark's DataFrame API has no as-of join. Here the value rows and the probe
rows of an account are unioned into one timeline, sorted once per account, and
running window aggregates give each probe the state on its date. Value tables
are expected to be pre-aggregated to one row per account and day (see
``operators.payments.daily_payments``), so the rows of a busy account are
bounded by the number of days in the data, not by its number of lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof(
    values: DataFrame,
    probes: DataFrame,
    *,
    value_time: str,
    probe_time: str,
    sums: Sequence[str] = (),
    lasts: Sequence[str] = (),
    by: str = "account_id",
) -> DataFrame:
    """Attach to every probe row timeline aggregates of the value rows of its account.

    * ``sums``: running sum of the column over values dated on or before the probe (0 if none).
    * ``lasts``: latest non-null value of the column dated on or before the probe.

    Values on the probe's own date count in both. Probe columns are kept.
    """
    value_cols = list(dict.fromkeys([*sums, *lasts]))
    probe_cols = [c for c in probes.columns if c != by]
    v = values.select(
        F.col(by),
        F.col(value_time).alias("_t"),
        F.lit(0).alias("_kind"),
        *[F.col(c) for c in value_cols],
        *[F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in probe_cols if c not in value_cols],
    )
    p = probes.select(
        F.col(by),
        F.col(probe_time).alias("_t"),
        F.lit(1).alias("_kind"),
        *[F.lit(None).cast(values.schema[c].dataType).alias(c) for c in value_cols if c not in probe_cols],
        *[F.col(c) for c in probe_cols],
    )
    timeline = v.unionByName(p)
    ordered = Window.partitionBy(by).orderBy("_t", "_kind")
    before = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    aggs = {}
    for c in sums:
        aggs[f"sum_{c}"] = F.coalesce(F.sum(c).over(before), F.lit(0))
    for c in lasts:
        aggs[f"last_{c}"] = F.last(c, ignorenulls=True).over(before)
    out = timeline.withColumns(aggs).filter(F.col("_kind") == 1)
    return out.select(by, *probe_cols, *aggs.keys())


def day_number(date: str | Column) -> Column:
    """Days since 1970-01-01, the ordering key of range frames in days."""
    return F.unix_date(date)


def window_sums(
    values: DataFrame,
    keys: DataFrame,
    *,
    value_time: str,
    value_col: str,
    key_time: str,
    frames: dict[str, tuple[int, int]],
    month_before: str | None = None,
    by: str = "account_id",
) -> DataFrame:
    """Sums of ``value_col`` over day ranges around each key row, from one sorted timeline per account.

    ``frames`` maps an output name to ``(lo, hi)``: the sum over values dated
    in ``[key + lo days, key + hi days]``, 0 if none. ``month_before`` names an
    extra output: the sum over values in the key's calendar month dated
    strictly before the key. ``values`` should hold one row per account and
    day; key columns are kept. No key row is paired with any value row, so a
    busy account costs its number of days, not days times keys.
    """
    key_cols = [c for c in keys.columns if c != by]
    v = values.select(
        F.col(by),
        F.col(value_time).alias("_t"),
        F.col(value_col).alias("_v"),
        F.lit(False).alias("_key"),
        *[F.lit(None).cast(keys.schema[c].dataType).alias(c) for c in key_cols],
    )
    k = keys.select(
        F.col(by),
        F.col(key_time).alias("_t"),
        F.lit(None).cast(values.schema[value_col].dataType).alias("_v"),
        F.lit(True).alias("_key"),
        *[F.col(c) for c in key_cols],
    )
    timeline = v.unionByName(k).withColumn("_day", day_number("_t"))
    by_day = Window.partitionBy(by).orderBy("_day")
    sums = {name: F.coalesce(F.sum("_v").over(by_day.rangeBetween(lo, hi)), F.lit(0)) for name, (lo, hi) in frames.items()}
    if month_before is not None:
        # Partitioning by (account, month) is satisfied by the account partitioning: a re-sort, no shuffle.
        in_month = Window.partitionBy(by, F.trunc("_t", "MM")).orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
        sums[month_before] = F.coalesce(F.sum("_v").over(in_month), F.lit(0))
    out = timeline.withColumns(sums).filter(F.col("_key"))
    return out.select(by, *key_cols, *sums.keys())
