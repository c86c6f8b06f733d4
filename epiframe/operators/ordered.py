"""Row-ordered changes and trailing means over large groups, split by day.

The trend reports difference and smooth *raw* rows within a whole country,
ordered by day and then by further columns.  One country may hold a large
share of all rows, and a window partitioned by country alone would put all
of them in one task.  Because the ordering starts with the day, the country
can be cut into day buckets that are contiguous in that order: each bucket
is processed as its own window partition, after receiving a copy of the
``width`` rows that precede it (its *halo*).  With the halo in front, the
lag and the trailing frame of every real row see exactly the rows they would
see in one country-wide window, so results are identical.

How the halo is found without touching the whole country at once:

1. ``tails``: the last ``width`` rows of every (country, day) bucket, a
   row-number filter that Spark evaluates partially before the shuffle.
   Its size is ``width`` x buckets, independent of rows per bucket.
2. Over the tails of one country in order, the ``width`` rows ending at a
   bucket's last row are the rows that precede the *next* bucket, whose
   first row follows it.  They are collected with a bounded row frame and
   tagged with that next bucket.
3. Halo rows are unioned in front of their bucket; the final window runs per
   (country, day) and halo rows are dropped afterwards.

One day may itself hold a large share of a country's rows, or all its rows may be undated.
``split="rows"`` therefore cuts the whole order into ranges of about equal size, wherever that falls,
and lets each range be a bucket.  It costs a second shuffle and a scan that samples the order, so
``split="day"`` stays the default for tables whose days fit a task.

Where groups are many and small, such as places, a day holds hardly a row of one, and the halo
outweighs the rows it serves.  ``split="large"`` cuts only groups of more than ``large`` rows by day
and leaves the others whole.  It counts the rows of each group first, which reads the group columns
once more but shuffles only counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HALO = "_halo"
_BUCKET = "_bucket"
_RANK = "_tail_rank"
_ROW = "_row"


def _asc(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def _desc(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).desc_nulls_first() for c in cols]


def ordered_changes(df: DataFrame, group: Sequence[str], order: Sequence[str],
                    changes: dict[str, str], means: dict[str, str], width: int = 7,
                    split: str | None = "day", between: dict[str, Column] | None = None,
                    position: str | None = None, large: int = 100_000) -> DataFrame:
    """Add lag differences and trailing means in a per-group row order.

    ``order`` lists the ordering columns, ascending with NULLs last; its first
    column is the day.  ``split`` cuts groups into buckets by ``day`` or by ``rows``, or only those
    of more than ``large`` rows by day (``large``); None keeps each group in one task.  ``changes`` maps
    an output name to the column it differences (value minus the previous
    row's value, NULL on a group's first row or when either is NULL);
    ``means`` maps an output name to a change it averages over the current
    row and up to ``width - 1`` earlier rows, skipping NULLs.  ``between``
    adds columns after the changes and before the means (a mean may average
    one of them).  ``position`` names an optional output column whose values
    increase along the order within a group (day first, NULL day last).
    """
    between = between or {}
    group, order = list(group), list(order)
    if split not in ("day", "rows", "large", None):
        raise ValueError(f"unknown split {split!r}")
    if split is None:
        return _windowed(df, group, order, changes, means, width, between, position)

    day = order[0]
    if split == "large":
        whole, cut = by_size(df, group, large)
        # Without a day, the whole group is one bucket.
        whole = whole.withColumn(_BUCKET, F.lit(None).cast(df.schema[day].dataType))
        out = _windowed(whole, [*group, _BUCKET], order, changes, means, width, between, position)
        return out.drop(_BUCKET).unionByName(
            ordered_changes(cut, group, order, changes, means, width, "day", between, position))
    if split == "rows":
        # The row number parts rows that agree in every other column, so that even copies spread over ranges.
        df, order = df.withColumn(_ROW, F.monotonically_increasing_id()), [*order, _ROW]
        df = df.repartitionByRange(*_asc([*group, *order])).withColumn(_BUCKET, F.spark_partition_id())
    else:
        df = df.withColumn(_BUCKET, F.col(day))
    rest = order if split == "rows" else order[1:]
    cols = [c for c in df.columns if c != _BUCKET]
    # One hash exchange on (group, day) serves both the tails and the final
    # window; the small halo is exchanged the same way so that the union
    # keeps that partitioning.
    base = df.repartition(*group, _BUCKET)

    # 1. The last `width` rows of each (group, day) bucket.
    bucket_w = Window.partitionBy(*group, _BUCKET).orderBy(*_desc(order))
    tails = (base.select("*", F.row_number().over(bucket_w).alias(_RANK))
             .where(F.col(_RANK) <= width))

    # 2. Rows preceding the next bucket: a bounded frame over the tails of a
    #    group, read at each bucket's last row, tagged with the next bucket.
    #    ``lead`` runs in the same window as the frame, so rows that tie in
    #    the order (exact copies) are seen in one consistent sequence.
    over_tails = Window.partitionBy(*group).orderBy(*_asc([_BUCKET, *rest]))
    payload = F.struct(*[F.col(c) for c in cols if c not in group])
    gathered = tails.select(
        *group, _BUCKET,
        F.collect_list(payload).over(over_tails.rowsBetween(1 - width, Window.currentRow))
        .alias("_rows"),
        F.lead(F.struct(F.col(_BUCKET).alias("b"))).over(over_tails).alias("_next"))
    starts_next = F.col("_next").isNotNull() & ~F.col("_next.b").eqNullSafe(F.col(_BUCKET))
    # Group columns are re-aliased: a union keeps every alias in its first
    # child that produces one of that child's output columns, so passing them
    # through would pin an alias deep in the tails plan and make its exchange
    # differ from the base's, which would then be computed twice.
    halo = (gathered.where(starts_next)
            .select(*group, F.col("_next.b").alias(_BUCKET), F.explode("_rows").alias("_r"))
            .select(*[F.col(c).alias(c) if c in group else F.col(f"_r.{c}").alias(c)
                      for c in cols],
                    _BUCKET, F.lit(True).alias(_HALO)))

    # 3. One window per (group, day) bucket with its halo in front.
    # The halo goes first: the left side of a union keeps aliases that fix
    # the output attributes, and keeping the base off that side lets both
    # uses of the base plan the same exchange, which is then shared.
    both = (halo.repartition(*group, _BUCKET)
            .unionByName(base.withColumn(_HALO, F.lit(False))))
    out = _windowed(both, [*group, _BUCKET], order, changes, means, width, between, position)
    return out.where(~F.col(_HALO)).drop(_HALO, _BUCKET, _ROW)


def by_size(df: DataFrame, group: Sequence[str], large: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """Rows of groups of up to ``large`` rows, and those of larger groups."""
    names = [f"_large_{c}" for c in group]
    # One row per ``large`` rows of the table at most, so the list stays small enough to broadcast.
    found = F.broadcast(df.groupBy(*group).count().where(F.col("count") > large)
                        .select(*[F.col(c).alias(n) for c, n in zip(group, names)]))
    same = [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(group, names)]
    return df.join(found, same, "left_anti"), df.join(found, same, "left_semi")


def _windowed(df: DataFrame, partition: list[str], order: list[str],
              changes: dict[str, str], means: dict[str, str], width: int,
              between: dict[str, Column], position: str | None) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*_asc(order))
    frame = w.rowsBetween(1 - width, Window.currentRow)
    extra = []
    if position:
        day = F.col(order[0])
        bucket = [F.col(_BUCKET)] if _BUCKET in partition else []
        extra = [F.struct(day.isNull().alias("undated"), day.alias("day"), *bucket,
                          F.row_number().over(w).alias("n")).alias(position)]
    with_changes = df.select("*", *[(F.col(src) - F.lag(src).over(w)).alias(name)
                                    for name, src in changes.items()], *extra)
    if between:
        with_changes = with_changes.withColumns(between)
    return with_changes.select("*", *[F.avg(src).over(frame).alias(name)
                                      for name, src in means.items()])
