"""Running totals in value order without putting a whole group in one task.

ROC points, exact AUC and similar statistics need, per group (a model, a
class), sums over all rows ordered by a value. A window partitioned only by
the group would send a whole model to one task. Instead the ordered values
are cut into value ranges at approximate quantiles, running sums are taken
inside each (group, range) in parallel, and the totals of earlier ranges,
one small row per (group, range), are added back as offsets.

The input must hold at most one row per (group, value), which is what an
aggregation by value produces, so the quantile cut points give ranges of
similar size even when one value is very frequent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewgate.session import materialized

# Largest table of cut points or range totals that is broadcast to every task.
MAX_BROADCAST_ROWS = 100_000


# Rows of a group in one range, and the most ranges a group is cut into.
ROWS_PER_RANGE, MAX_RANGES = 200_000, 4_096


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= MAX_BROADCAST_ROWS else df


def running_totals(df: DataFrame, keys: Sequence[str], order: str, sums: Sequence[str],
                   carry: Sequence[str] = (), rows_per_range: int = ROWS_PER_RANGE,
                   tiebreak: Sequence[str] = (), materialize: bool = True) -> DataFrame:
    """Adds ``cum_<c>`` (inclusive running sum in ascending ``order`` within
    ``keys``) for each column of ``sums``, and ``next_<c>`` (the value of the
    following row, null on the last) for each column of ``sums`` and ``carry``.

    Groups are counted first: the largest decides how many ranges each is cut
    into, and cut points and range totals are broadcast only if they are few.
    ``tiebreak`` columns order rows that share an ``order`` value. The input is read
    several times (sizes, cut points, range totals, running sums), so it is
    materialised first unless the caller already did (``materialize``).
    """
    keys = list(keys)
    columns = list(df.columns)
    if materialize:
        df = materialized(df)
    if not keys:
        df = df.withColumn("_all", F.lit(0))
        keys = ["_all"]
    groups, largest = df.groupBy(*keys).count().agg(F.count("*"), F.max("count")).first()
    ranges = min(max(-(-(largest or 0) // rows_per_range), 2), MAX_RANGES)
    probes = [i / ranges for i in range(1, ranges)]
    cuts = df.groupBy(*keys).agg(
        F.percentile_approx(order, probes, 10_000).alias("_cuts"))
    ranged = df.join(_maybe_broadcast(cuts, groups), keys)
    ranged = ranged.withColumn(
        "_range", F.size(F.filter(F.col("_cuts"), lambda c: c < F.col(order)))).drop("_cuts")

    in_range = Window.partitionBy(*keys, "_range").orderBy(order, *tiebreak)
    running = in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = list(sums) + [c for c in carry if c not in sums]
    local = ranged.select(
        "*",
        *[F.sum(c).over(running).alias(f"_local_{c}") for c in sums],
        *[F.lead(c).over(in_range).alias(f"_lead_{c}") for c in carried],
    )

    # One row per (group, range): its totals and its first row's values.
    per_range = ranged.groupBy(*keys, "_range").agg(
        *[F.sum(c).alias(f"_tot_{c}") for c in sums],
        F.min_by(F.struct(*[F.col(c).alias(c) for c in carried]),
                 F.struct(order, *tiebreak)).alias("_first"),
    )
    across = Window.partitionBy(*keys).orderBy("_range")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *keys, "_range",
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums],
        F.lead("_first").over(across).alias("_next_first"),
    )
    out = local.join(_maybe_broadcast(offsets, groups * ranges), keys + ["_range"])
    return out.select(
        *columns,
        *[(F.col(f"_local_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sums],
        *[F.coalesce(F.col(f"_lead_{c}"), F.col(f"_next_first.{c}")).alias(f"next_{c}") for c in carried],
    )
