"""Exact ranks, quantiles and running sums without pulling a group into one task.

A plain `Window.partitionBy(group).orderBy(value)` sends a whole group to one task, and the
ledger has groups that hold a large share of all rows (the bill-payment hub, the cash
agents, a whole backtest fold). Here the (group, value) rows are range-partitioned on
(group, value) instead, so a hot group is cut into many contiguous slices. Sums inside a
slice come from a window over (slice, group), which is bounded by the slice size; a group
that crosses slices gets the sums of the earlier slices as an offset. Only the first and
the last group of each slice can cross a boundary, so the offset table has at most two
rows per slice and is broadcast with that bound.

The range layout is stored before it is used twice: the sampled range bounds of a
recomputation could differ, and every use must see the same slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.session import stored

_PART = "_slice"
# Quantile sketches err by at most one part in SKETCH_ACCURACY of a group's rows. Groups of up to RANKED_WHOLE values need none.
SKETCH_ACCURACY, RANKED_WHOLE = 1_000, 10_000


def _order_columns(order_cols: list[str], descending: bool) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]


def prefix_sums(df: DataFrame, group_cols: list[str], order_cols: list[str], sum_cols: list[str],
                descending: bool = False, num_slices: int | None = None) -> DataFrame:
    """Add `<c>_before` (sum of c over earlier rows of the group) and `<c>_total` per group.

    Rows are ordered by `order_cols` inside each group (descending if asked). Expect one row
    per (group, order) value: reduce repeated values with a count first, which also keeps
    the ranked table as small as the number of distinct values.
    """
    n = num_slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = _order_columns(order_cols, descending)
    keys = [F.col(c) for c in group_cols]
    ordered = stored(df.repartitionByRange(n, *keys, *order).withColumn(_PART, F.spark_partition_id()), "slices")

    in_slice = Window.partitionBy(_PART, *group_cols).orderBy(*order)
    earlier = in_slice.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(_PART, *group_cols)
    local = ordered
    for c in sum_cols:
        local = (local.withColumn(f"_{c}_local_before", F.coalesce(F.sum(c).over(earlier), F.lit(0)))
                 .withColumn(f"_{c}_local_total", F.sum(c).over(whole)))

    # First and last group of every slice: the only groups that can cross a slice boundary.
    key_struct = F.struct(*keys)
    ends = ordered.groupBy(_PART).agg(F.min(key_struct).alias("_lo"), F.max(key_struct).alias("_hi"))
    boundary_keys = (ends.select(_PART, F.explode(F.array("_lo", "_hi")).alias("_k"))
                     .select(_PART, *[F.col(f"_k.{c}").alias(c) for c in group_cols])
                     .dropDuplicates())
    boundary = (ordered.join(F.broadcast(boundary_keys), [_PART, *group_cols])
                .groupBy(_PART, *group_cols)
                .agg(*[F.sum(c).alias(f"_{c}_slice") for c in sum_cols]))
    by_group = Window.partitionBy(*group_cols).orderBy(_PART)
    before_slices = by_group.rowsBetween(Window.unboundedPreceding, -1)
    offsets = boundary
    for c in sum_cols:
        offsets = (offsets
                   .withColumn(f"_{c}_offset", F.coalesce(F.sum(f"_{c}_slice").over(before_slices), F.lit(0)))
                   .withColumn(f"_{c}_grand", F.sum(f"_{c}_slice").over(Window.partitionBy(*group_cols))))
    offsets = offsets.drop(*[f"_{c}_slice" for c in sum_cols])

    out = local.join(F.broadcast(offsets), [_PART, *group_cols], "left")
    for c in sum_cols:
        out = (out.withColumn(f"{c}_before", F.col(f"_{c}_local_before") + F.coalesce(F.col(f"_{c}_offset"), F.lit(0)))
               .withColumn(f"{c}_total", F.coalesce(F.col(f"_{c}_grand"), F.col(f"_{c}_local_total"))))
    drop = [_PART] + [f"_{c}_{s}" for c in sum_cols for s in ("local_before", "local_total", "offset", "grand")]
    return out.drop(*drop)


def exact_percentile(df: DataFrame, group_cols: list[str], value_col: str, fraction: float,
                     out_col: str, num_slices: int | None = None) -> DataFrame:
    """Per group, the `fraction` quantile of the non-null values with linear interpolation."""
    return exact_percentiles(df, group_cols, value_col, {out_col: fraction}, num_slices)


def exact_percentiles(df: DataFrame, group_cols: list[str], value_col: str, fractions: dict[str, float],
                      num_slices: int | None = None) -> DataFrame:
    """Per group, several quantiles of the non-null values, from one ranking; `fractions` are keyed by output column.

    The value at rank fraction·(k - 1) of the k sorted values (counted from 0), as NumPy's
    default method. Repeated values are counted once per row but ranked as one distinct
    value, so the ranked table has one row per distinct (group, value). Groups whose values
    are all NULL have no row.
    """
    counts = (df.where(F.col(value_col).isNotNull())
              .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_cnt")))
    ranked = prefix_sums(counts, group_cols, [value_col], ["_cnt"], num_slices=num_slices)
    first, last = F.col("_cnt_before"), F.col("_cnt_before") + F.col("_cnt") - 1
    parts, values, near = [], [], F.lit(False)
    for name, fraction in fractions.items():
        pos = F.lit(fraction) * (F.col("_cnt_total") - 1)
        covers_lo, covers_hi = ((first <= rank) & (rank <= last) for rank in (F.floor(pos), F.ceil(pos)))
        near = near | covers_lo | covers_hi
        parts += [F.max(pos).alias(f"_{name}_pos"), F.max(F.when(covers_lo, F.col(value_col))).alias(f"_{name}_lo"),
                  F.max(F.when(covers_hi, F.col(value_col))).alias(f"_{name}_hi")]
        at, lo, hi = (F.col(f"_{name}_{part}") for part in ("pos", "lo", "hi"))
        frac = at - F.floor(at)
        values.append(F.when(frac == 0, lo).when(frac == 0.5, (lo + hi) / 2).otherwise(lo + frac * (hi - lo)).alias(name))
    return ranked.where(near).groupBy(*group_cols).agg(*parts).select(*group_cols, *values)


def exact_column_percentiles(df: DataFrame, group_cols: list[str], value_cols: list[str],
                             fractions: dict[str, float]) -> DataFrame:
    """Per group and column, quantiles as in `exact_percentiles`; `at` is the column's place in `value_cols`.

    For few groups of many rows. Sketches first tell between which values each quantile must lie. Only those values
    are then ranked one by one; all others are just counted, so that few leave their task. `df` is read twice.
    """
    margin = 2.0 / SKETCH_ACCURACY    # twice the sketch's error in rank, on both sides
    ends = [end for q in sorted(fractions.values()) for end in (max(q - margin, 0.0), min(q + margin, 1.0))]
    everything = F.array(F.lit(float("-inf")), *[F.lit(float("inf"))] * (len(ends) - 1))

    def near(name: str) -> Column:
        value = F.nanvl(F.col(name), F.lit(float("inf")))
        return F.when(F.count(name) > RANKED_WHOLE, F.percentile_approx(value, ends, SKETCH_ACCURACY)).otherwise(everything)

    def coarse(value: Column, bounds: Column) -> Column:
        """`value` itself near a quantile, else the closest bound below it (or the first), which keeps the order."""
        out = F.when(value.isNull() | F.isnan(value), value).when(value <= bounds[0], bounds[0])
        for k in range(1, len(ends)):
            out = out.when(value <= bounds[k], value) if k % 2 else out.when(value < bounds[k], bounds[k - 1])
        return out.otherwise(bounds[len(ends) - 1])

    bounds = df.groupBy(*group_cols).agg(F.array(*map(near, value_cols)).alias("_bounds"))
    coarsened = df.join(F.broadcast(bounds), group_cols).select(
        *group_cols, F.posexplode(F.zip_with(F.array(*value_cols), "_bounds", coarse)).alias("at", "value"))
    return exact_percentiles(coarsened, [*group_cols, "at"], "value", fractions)


def exact_median(df: DataFrame, value_col: str, out_col: str = "med",
                 group_cols: list[str] | None = None) -> DataFrame:
    """Median of the non-null values (mean of the two middle ones for an even count)."""
    if group_cols:
        return exact_percentile(df, group_cols, value_col, 0.5, out_col)
    keyed = df.select(F.lit(0).alias("_all"), value_col)
    return exact_percentile(keyed, ["_all"], value_col, 0.5, out_col).select(out_col)
