"""Sharding along a Hilbert curve through several metadata dimensions.

Each dimension is quantised into cells of about equal weight, the cells' position on a Hilbert
curve orders the documents, and the order is cut into runs of near-equal bytes. Neighbours on the
curve are close in every dimension, so a shard spans a narrow range of each and a reader that
filters on any of them can skip most shards and most row groups.

Copies of a text share one place on the curve and stay in one shard, unless they alone hold more
than ``1 / SPREAD`` of a shard: such a group is spread over its stretch of the curve by id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cohortlens.llm.numbering import running_total
from cohortlens.llm.stored import stored

BITS = 5
SPREAD = 64


def hilbert_index(axes: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of points given as rows of coordinates below ``2**bits``.

    Works from the highest bit down: the point's orthant gives the next digits of the index, and
    the axes are reflected and exchanged into that orthant's own orientation.
    """
    x = np.array(axes, np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(dims):
            upper = (x[axis] >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[axis] ^= swap
    for axis in range(1, dims):  # Gray code across the axes
        x[axis] ^= x[axis - 1]
    carry = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        carry ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= carry
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(dims):
            index = index << 1 | (x[axis] >> level & 1)
    return index


@F.pandas_udf(LongType())
def _curve(cells: pd.Series) -> pd.Series:
    return pd.Series(hilbert_index(np.stack(cells), BITS)) if len(cells) else pd.Series([], dtype="int64")


def _label_cells(groups: DataFrame, name: str) -> DataFrame:
    """Add a cell for a label column: the share of bytes held by labels sorted before it."""
    labels = groups.groupBy(name).agg(F.sum("group_bytes").alias("_b"))
    order = Window.orderBy(F.col(name).asc_nulls_last())
    before = F.sum("_b").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_b")
    share = before / F.sum("_b").over(Window.partitionBy(F.lit(1)))
    cells = labels.select(F.col(name).alias("_label"),
                          F.floor(share * 2**BITS).cast("int").alias(f"_cell_{name}"))
    return groups.join(cells, groups[name].eqNullSafe(cells["_label"]), "left").drop("_label")


def _size_cell(groups: DataFrame, name: str) -> Column:
    """A cell for a number column: how many of its quantiles lie below the value."""
    steps = [i / 2**BITS for i in range(1, 2**BITS)]
    cuts = groups.agg(F.percentile_approx(name, steps, 10_000)).first()[0] or []
    return sum((F.when(F.col(name) > cut, 1).otherwise(0) for cut in cuts), F.lit(0)).cast("int")


def hilbert_shards(docs: DataFrame, shards: int = 8, doc_id: str = "doc_id", text: str = "text",
                   labels: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """One row per document: its shard, its place in the shard and its place on the curve.

    Dimensions are the text's size and the label columns (each of few distinct values). Returns
    ``doc_id``, ``size`` (UTF-8 bytes of the text and one more; a null text has none), ``text_crc32``,
    ``shard``, ``slot`` (from 0 without gaps) and ``curve``. Shards have near-equal bytes. Repeated
    rows each get a slot, other columns are ignored, and an empty table gives an empty result.
    """
    content = F.col(text)
    slim = stored(docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.coalesce(F.octet_length(content), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(content, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(content.isNull(), content).alias("text_key"),
        *[F.col(c).alias(f"label_{i}") for i, c in enumerate(labels)]), "document-sizes")
    names = [f"label_{i}" for i in range(len(labels))]
    copies = slim.groupBy("text_key", "text_crc32").agg(
        F.sum("size").alias("group_bytes"), F.min("size").alias("_one"),
        *[F.min(n).alias(n) for n in names])
    copies = stored(copies, "equal-texts")
    total = copies.agg(F.sum("group_bytes")).first()[0] or 1
    cells = copies.withColumn("_cell_size", _size_cell(copies, "_one"))
    for n in names:
        cells = _label_cells(cells, n)
    placed = cells.select("text_key", "text_crc32", "group_bytes", _curve(
        F.array("_cell_size", *[f"_cell_{n}" for n in names])).alias("curve"))
    placed = running_total(placed, ["curve", "text_key", "text_crc32"], "group_bytes", "start")

    spread = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    large = F.col("group_bytes") * SPREAD * shards > total
    at = F.col("start") + F.when(large, spread * F.col("group_bytes")).otherwise(0)
    shard = F.least(F.floor(at * shards / total), F.lit(shards - 1)).cast("int")
    rows = (slim.join(placed, ["text_key", "text_crc32"])
            .select("doc_id", "size", "text_crc32", shard.alias("shard"), "curve", "text_key",
                    F.lit(1).cast("long").alias("_row")))
    rows = running_total(rows, ["shard", "curve", "text_key", "doc_id"], "_row", "slot")
    first = rows.groupBy("shard").agg(F.min("slot").alias("_first"))
    return rows.join(F.broadcast(first), "shard").select(  # one row a shard
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") - F.col("_first")).alias("slot"), "curve")
