"""Grouping by folded labels, bucketing, ranking, paging and packing results for charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import fold


def count_by_label(df: DataFrame, label: str, out: str | None = None,
                   measure: str = "ticket_count", extra: Sequence[Column] = ()) -> DataFrame:
    """Rows per folded ``label``; the group shows its smallest raw text.

    Spellings that differ only in case, accents or trailing spaces fall in one group. NULL labels
    form one group shown as NULL. The aggregation combines map-side, so a label holding a third
    of all rows costs no more than any other.
    """
    name = out or label
    return (df.groupBy(fold(label).alias("_key"))
            .agg(F.min(label).alias(name), F.count("*").alias(measure), *extra)
            .drop("_key"))


def bucket_column(value: Column | str, buckets: Sequence[tuple[int | None, str]]
                  ) -> tuple[Column, Column]:
    """(bucket_order, bucket) for a value: the first bucket whose upper bound holds it."""
    v = F.col(value) if isinstance(value, str) else value
    order = label = None
    for i, (upper, text) in enumerate(buckets, start=1):
        if upper is None:
            order = F.lit(i) if order is None else order.otherwise(F.lit(i))
            label = F.lit(text) if label is None else label.otherwise(F.lit(text))
            break
        cond = v <= F.lit(upper)
        order = F.when(cond, F.lit(i)) if order is None else order.when(cond, F.lit(i))
        label = F.when(cond, F.lit(text)) if label is None else label.when(cond, F.lit(text))
    return order.cast("long"), label


def bucket_histogram(df: DataFrame, value: Column | str,
                     buckets: Sequence[tuple[int | None, str]], out: str = "n") -> DataFrame:
    """Rows per bucket; empty buckets are absent. Ordered by bucket position."""
    order, label = bucket_column(value, buckets)
    return (df.groupBy(order.alias("bucket_order"), label.alias("bucket"))
            .agg(F.count("*").alias(out)).orderBy("bucket_order"))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows of an ordering (planned as a bounded top-k, not a full sort)."""
    return df.orderBy(*order).limit(k)


def paginate(df: DataFrame, order: Sequence[Column], page: int, size: int) -> DataFrame:
    """Page ``page`` (1-based) of ``size`` rows of an ordering; empty past the end."""
    page = max(1, int(page))
    return df.orderBy(*order).offset((page - 1) * size).limit(size)


def to_series(df: DataFrame, order: Sequence[Column], label: str, value: str,
              extra: str | None = None) -> DataFrame:
    """Packs a small report into one row of parallel arrays in the report's row order.

    The report is first reduced to a handful of rows (a top-k or a histogram); its rows are then
    gathered into one sorted array, which is only safe for such bounded results. ``order`` are
    ascending sort keys (negate a count to sort it descending).
    """
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order)]
    item = F.struct(*fields, F.col(label).cast("string").alias("label"),
                    F.col(value).cast("long").alias("value"),
                    (F.col(extra).cast("long") if extra else F.lit(None).cast("long"))
                    .alias("extra"))
    packed = df.agg(F.array_sort(F.collect_list(item)).alias("items"))
    return packed.select(
        F.transform("items", lambda x: x["label"]).alias("labels"),
        F.transform("items", lambda x: x["value"]).alias("values"),
        (F.transform("items", lambda x: x["extra"]) if extra
         else F.lit(None).cast("array<bigint>")).alias("extra"),
    )
