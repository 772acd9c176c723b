"""Running totals over a whole sorted table, without gathering it in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.stored import stored


def running_total(df: DataFrame, order: list[str], value: str, into: str) -> DataFrame:
    """``df`` with ``into``: the sum of ``value`` (long, not null) over all rows before this one.

    Rows are range-partitioned and sorted by ``order``, each partition adds up its own rows, and
    the partitions' totals (one row each) give every partition its start. End ``order`` with a
    unique column, so that equal keys can be split and reruns agree.
    """
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id()).withColumn(into, F.lit(0).cast("long")))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            values = batch.column(value).to_numpy(zero_copy_only=False)
            sums = before + np.cumsum(values, dtype=np.int64)
            columns = dict(zip(batch.schema.names, batch.columns))
            columns[into] = pa.array(sums - values, pa.int64())
            before = int(sums[-1]) if len(sums) else before
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    local = stored(ranged.mapInArrow(add_up, ranged.schema), "running-totals")
    totals = local.groupBy("_part").agg(F.sum(value).alias("_total"))
    before = F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = totals.select("_part", F.coalesce(before, F.lit(0)).alias("_start"))
    return (local.join(starts, "_part")
            .withColumn(into, F.col(into) + F.col("_start")).drop("_part", "_start"))
