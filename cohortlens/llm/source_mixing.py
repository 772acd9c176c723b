"""Mixing sources to target weights by balanced (cube method) sampling.

Every source gets a target number of words. A document of a source is taken a whole number of times
plus once more with the remaining fraction as its probability. The cube method settles these
probabilities to 0 or 1 while keeping two totals: the flight moves along a direction in which
neither the number of documents nor the number of words changes, until one more document is
settled. Blocks of documents fly in parallel; each leaves at most two unsettled, which meet in
fewer blocks on the next level, until one small landing problem per source is left.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.stored import stored, unused_name

BLOCK = 4096
LANDING = 12
_SURE = 1e-9


def word_count(text: Column) -> Column:
    """Number of longest runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Target words per source: (source, source_size, target).

    ``sizes`` has ``source`` and ``size``. Sources in code point order, null last, take the
    ``weights`` in turn and share ``total`` times all words; no target exceeds ``most`` times its
    source, and what lies above is shared again by weight. All uncapped sources end at the same
    words per weight, found from running sums over the sources in the order in which they fill up.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (place % len(weights) + 1).cast("int"))
    table = per_source.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * most)
    table = table.withColumn("_full", F.col("_cap") / F.col("_weight"))
    filling = Window.orderBy("_full", F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(whole) * total - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0)))
             / F.sum("_weight").over(later))
    table = table.withColumn("_level", level)
    # The first source that doesn't fill up sets the level for itself and all after it.
    common = F.min(F.when(F.col("_level") <= F.col("_full"), F.struct("_full", "_level"))).over(whole)
    return table.select("source", "source_size", F.coalesce(
        F.least(F.col("_cap"), common["_level"] * F.col("_weight")), F.col("_cap")).alias("target"))


def cube_flight(chance: np.ndarray, size: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Settle all but at most two of the inclusion probabilities, keeping the number of documents
    and of words taken on expectation exactly the same."""
    p = chance.tolist()
    words = size.tolist()
    coins = iter(draw.random(len(p) + 1).tolist())
    held: list[int] = []
    for unit in range(len(p)):
        if _SURE < p[unit] < 1 - _SURE:
            held.append(unit)
        if len(held) < 3:
            continue
        a, b, c = held
        way = words[b] - words[c], words[c] - words[a], words[a] - words[b]
        if not any(way):
            way = 1, -1, 0
        ahead = min((1 - p[k]) / w if w > 0 else -p[k] / w for k, w in zip(held, way) if w)
        back = min(p[k] / w if w > 0 else (p[k] - 1) / w for k, w in zip(held, way) if w)
        move = ahead if next(coins) * (ahead + back) < back else -back
        for k, w in zip(held, way):
            p[k] = min(1.0, max(0.0, p[k] + move * w))
        left = [k for k in held if _SURE < p[k] < 1 - _SURE]
        if len(left) == 3:  # rounding kept the settled one off its bound
            near = min(left, key=lambda k: min(p[k], 1 - p[k]))
            p[near] = float(round(p[near]))
            left.remove(near)
        held = left
    return np.array(p)


def landing(p: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Settle the last few probabilities by the choice that comes closest to the expected words,
    then to the expected number of documents."""
    open_ = np.flatnonzero((p > _SURE) & (p < 1 - _SURE))
    picks = np.array(list(itertools.product((0.0, 1.0), repeat=len(open_))))
    words = np.abs(picks @ size[open_] - p[open_] @ size[open_])
    documents = np.abs(picks.sum(1) - p[open_].sum())
    p = p.copy()
    p[open_] = picks[np.lexsort((documents, np.round(words)))[0]]
    return np.round(p)


def _last_flight(p: np.ndarray, size: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Fly all but a few documents of graded sizes, which leave the landing enough choice."""
    kept = np.unique(np.geomspace(1, len(p), LANDING).astype(int)) - 1
    flying = np.setdiff1d(np.arange(len(p)), kept)
    p = p.copy()
    p[flying] = cube_flight(p[flying], size[flying], draw)
    return landing(p, size)


def _flight(seed: list[int], last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The flight of one block, in an order and with draws that depend only on its documents."""
    def fly(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["size", "doc_id"], ascending=False).drop(columns="_block")
        size = part["size"].to_numpy(np.float64)
        salt = int(part["doc_id"].fillna(-1).astype("int64").sum()) & 0xFFFFFFFF
        settle = _last_flight if last else cube_flight
        part["chance"] = settle(part["chance"].to_numpy(), size, np.random.default_rng([*seed, salt]))
        return part

    return fly


def balanced_copies(docs: DataFrame, seed: int = 7, block: int = BLOCK, **rule) -> DataFrame:
    """How often each document is taken: (doc_id, source, size, source_size, target, copies).

    ``docs`` has ``doc_id``, ``source`` and ``size``; rows that share both keys count as one
    document. Further arguments go to ``source_targets``. Reruns over the same documents agree. A source
    without words has target 0, and its documents are never taken.
    """
    docs = stored(docs.groupBy("doc_id", "source").agg(F.sum("size").alias("size")), "document-words")
    targets = stored(source_targets(docs, **rule), "source-targets")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    right = targets.withColumnRenamed("source", "_source")
    rows = (docs.join(right, docs["source"].eqNullSafe(right["_source"])).drop("_source")
            .withColumn("copies", F.floor(rate + _SURE).cast("long"))
            .withColumn("chance", F.greatest(F.lit(0.0), rate - F.col("copies"))))
    keys, schema = ["source", "_block"], rows.schema
    settled, level = [], 0
    while True:
        counts = rows.where(F.col("chance").between(_SURE, 1 - _SURE)).groupBy("source").count()
        most = counts.agg(F.max("count")).first()[0] or 0
        last = most <= block
        blocks = 1 if last else -(-most // (block // 2))

        spread = F.pmod(F.xxhash64("doc_id", F.lit(seed + level)), F.lit(blocks))
        moving = F.col("chance").between(_SURE, 1 - _SURE)
        settled.append(rows.where(~moving))
        if not most:
            break
        rows = stored(rows.where(moving).withColumn("_block", spread).groupBy(keys)
                      .applyInPandas(_flight([seed, level], last), schema), f"level-{level}")
        level += 1
    whole = settled[0]
    for part in settled[1:]:
        whole = whole.unionByName(part)
    return whole.select("doc_id", "source", "size", "source_size", "target",
                        (F.col("copies") + F.round("chance").cast("long")).alias("copies"))


def mixed_documents(docs: DataFrame, **rule) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken (possibly never), with its columns as
    they are. Null and blank texts have no words; rows that share ``doc_id`` and ``source`` count as one
    document and are taken together."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    copies = (balanced_copies(sized, **rule).where("copies > 0")
              .select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "copies"))
    match = docs["doc_id"].eqNullSafe(copies["_id"]) & docs["source"].eqNullSafe(copies["_source"])
    time = unused_name(docs, "_time")
    times = F.explode(F.sequence(F.lit(1), copies["copies"])).alias(time)
    return docs.join(copies, match).select(*[docs[c] for c in docs.columns], times).drop(time)
