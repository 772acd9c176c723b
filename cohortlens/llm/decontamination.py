"""Finding benchmark items inside training documents with a BM25 index and block-max WAND.

The roles of a search engine are swapped: the few test items are indexed and every passage of every
training document is a query. Terms are pairs of neighbouring words. A match must reach a fixed part
of the score that the item gives itself, and that threshold is what makes the search cheap: a
passage whose terms' greatest possible scores don't add up to it is passed over without looking
at any item, and WAND skips items and whole blocks of postings by the same kind of bound. What is
found is then verified in stretches of about the item's own length: one of them must reach the
threshold and hold enough of the item's question and enough of its answer, or nearly all of the item.
So pairs that are scattered over a document don't add up to a match.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text_arrays import (SLICE_BYTES, byte_span_hashes, lower_ascii, slices, span_hashes, text_bytes,
                                        word_bounds)
from cohortlens.llm.stored import stored

THRESHOLD = 0.5
QUESTION_SHARE = 0.6
ANSWER_SHARE = 0.5
WHOLE_SHARE = 0.9
# One changed word takes two pairs, which can be most of a shorter answer.
JUDGED_ANSWER = 4
SHORT_ANSWER_WHOLE_SHARE = 0.75
POSTING_BLOCK = 32
ITEM_BYTES_AT_ONCE = 16 << 20
# Words put into a copy may lengthen it by a quarter.
ADDED_PART = 4
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75
_PLAIN = np.ones(256, bool)
_PLAIN[:128] = [chr(c).isalnum() for c in range(128)]
_SENTENCE = re.compile(r"(?<=[.?!:])\s+")
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_FOUND = "doc_id long, item_id long, score double, question_share double, answer_share double, word int"


def word_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word with the next one, and the text it is in; a lone word stands for itself.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case.
    """
    data, offsets = text_bytes(texts)
    data = np.where(_PLAIN[data], lower_ascii(data), np.uint8(32))
    starts, ends, text = word_bounds(data, offsets)
    word = byte_span_hashes(data, starts, ends)
    at = np.arange(len(word))
    last = np.append(text[1:] != text[:-1], True)[:len(word)]
    lone = last & np.append(True, text[1:] != text[:-1])[:len(word)]
    use = ~last | lone
    return span_hashes(word, at[use], np.minimum(at[use] + 2 - lone[use], len(word))), text[use]


def question_and_answer(text: str) -> tuple[str, str]:
    """The last sentence of an item is its answer; of a single sentence, the last third."""
    parts = _SENTENCE.split(text.strip())
    if len(parts) > 1:
        return " ".join(parts[:-1]), parts[-1]
    words = text.split()
    cut = len(words) - max(1, len(words) // 3)
    return " ".join(words[:cut]), " ".join(words[cut:])


class Frequencies(NamedTuple):
    """Figures of a whole benchmark: items, mean number of word pairs, and items that hold a term."""

    items: int
    mean: float
    terms: np.ndarray
    held: np.ndarray


class ItemIndex:
    """Inverted index over benchmark items; an item's weights add up to 1.

    ``whole`` has the figures of the benchmark that the items are a part of; by default they are all of it.
    """

    def __init__(self, ids: list[int], texts: list[str], whole: Frequencies | None = None):
        self.ids = ids
        pairs = _by_text(*word_pairs(pa.array(texts, pa.string())), len(texts))
        answers = [max(1, len(_WORD.findall(question_and_answer(t)[1]))) for t in texts]
        # A pair belongs to the answer if its second word does.
        self.question = [set(p[:-n]) for p, n in zip(pairs, answers)]
        self.answer = [set(p[-n:]) for p, n in zip(pairs, answers)]
        terms = [Counter(p) for p in pairs]
        length = [len(p) for p in pairs]
        if whole is None:
            count, mean = len(terms), sum(length) / max(1, len(length))
            held = Counter(term for t in terms for term in t)
        else:
            count, mean, held = whole.items, whole.mean, dict(zip(whole.terms.tolist(), whole.held.tolist()))
        self.weights: list[dict[int, float]] = []
        postings: dict[int, list[tuple[int, float]]] = {}
        for item, counts in enumerate(terms):
            norm = _SATURATION * (1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * length[item] / max(1e-9, mean))
            score = {term: math.log(1 + (count - held[term] + 0.5) / (held[term] + 0.5))
                     * n * (_SATURATION + 1) / (n + norm) for term, n in counts.items()}
            total = sum(score.values())
            self.weights.append({term: s / total for term, s in score.items()})
            for term, s in self.weights[item].items():
                postings.setdefault(term, []).append((item, s))
        self.postings = postings
        self.holders = {t: [item for item, _ in p] for t, p in postings.items()}
        self.most = {t: max(s for _, s in p) for t, p in postings.items()}
        self.block_most = {t: [max(s for _, s in p[i:i + POSTING_BLOCK]) for i in range(0, len(p), POSTING_BLOCK)]
                           for t, p in postings.items()}
        self.terms = np.array(sorted(postings), np.uint64)
        self.bounds = np.array([self.most[t] for t in self.terms.tolist()])
        self.stretch = [n + n // ADDED_PART + 2 for n in length]
        self.longest = max(self.stretch, default=1)

    def search(self, query: list[int], threshold: float) -> list[tuple[int, float]]:
        """All items that reach ``threshold`` for the distinct terms of ``query`` (block-max WAND)."""
        lists = [[0, t, self.holders[t]] for t in query]
        found = []
        while True:
            lists = sorted((x for x in lists if x[0] < len(x[2])), key=lambda x: x[2][x[0]])
            bound, pivot = 0.0, None
            for at, term, holders in lists:
                bound += self.most[term]
                if bound >= threshold:
                    pivot = holders[at]
                    break
            if pivot is None:
                return found
            for entry in lists:  # up to the pivot, or the first item behind it
                if entry[2][entry[0]] >= pivot:
                    break
                entry[0] = bisect_left(entry[2], pivot, entry[0])
            heads = [(x, x[2][x[0]]) for x in lists if x[0] < len(x[2])]
            at_pivot = [x for x, head in heads if head == pivot]
            following = pivot + 1
            if sum(self.block_most[t][at // POSTING_BLOCK] for at, t, _ in at_pivot) >= threshold:
                score = sum(self.weights[pivot][t] for _, t, _ in at_pivot)
                if score >= threshold:
                    found.append((pivot, score))
            else:  # nor can any item up to the end of a block or the head of another list
                ends = [holders[min(len(holders), (at // POSTING_BLOCK + 1) * POSTING_BLOCK) - 1] + 1 for at, _, holders in at_pivot]
                following = min(ends + [head for _, head in heads if head > pivot])
            for entry in at_pivot:
                entry[0] = bisect_left(entry[2], following, entry[0])

    def verified(self, item: int, terms: list[int], places: list[int]) -> tuple[float, float, float, int] | None:
        """(score, question share, answer share, place) of the best stretch that holds the item, if any.

        ``terms`` are those of a passage that the index knows, at ``places``.
        """
        weights, question, answer = self.weights[item], self.question[item], self.answer[item]
        most = WHOLE_SHARE if len(answer) >= JUDGED_ANSWER else SHORT_ANSWER_WHOLE_SHARE
        hits = [(term, place) for term, place in zip(terms, places) if term in weights]
        held: Counter[int] = Counter()
        score, asked, answered, first, best = 0.0, 0, 0, 0, None

        def change(term: int, by: int) -> None:
            nonlocal score, asked, answered
            score += by * weights[term]
            asked += by * (term in question)
            answered += by * (term in answer)

        for term, place in hits:
            while hits[first][1] <= place - self.stretch[item]:
                gone = hits[first][0]
                held[gone] -= 1
                if not held[gone]:
                    del held[gone]
                    change(gone, -1)
                first += 1
            held[term] += 1
            if held[term] > 1:
                continue
            change(term, 1)
            if score < THRESHOLD - 1e-9 or best and score <= best[0] + 1e-9:
                continue
            shares = asked / len(question) if question else 1.0, answered / len(answer) if answer else 1.0
            if len(held) / len(weights) >= most or shares[0] >= QUESTION_SHARE and shares[1] >= ANSWER_SHARE:
                best = (score, *shares, hits[first][1])
        return best

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, float, float, float, int]]:
        """(text, item, score, question share, answer share, first term) of verified stretches.

        Passages overlap by half and are twice as long as the longest stretch, so every stretch lies
        whole in one of them.
        """
        pair, text = word_pairs(texts)
        if not len(pair) or not len(self.terms):
            return
        at = np.minimum(np.searchsorted(self.terms, pair), len(self.terms) - 1)
        known = self.terms[at] == pair
        sums = np.concatenate([[0.0], np.cumsum(np.where(known, self.bounds[at], 0.0))])
        count = np.bincount(text, minlength=len(texts))
        begin = np.cumsum(count) - count
        passages = np.maximum(1, -(-count // self.longest) - 1) * (count > 0)
        owner = np.repeat(np.arange(len(texts)), passages)
        rank = np.arange(len(owner)) - np.repeat(np.cumsum(passages) - passages, passages)
        start = begin[owner] + rank * self.longest
        stop = np.minimum(start + 2 * self.longest, (begin + count)[owner])
        for p in np.flatnonzero(sums[stop] - sums[start] >= THRESHOLD - 1e-6).tolist():
            places = int(start[p]) + np.flatnonzero(known[start[p]:stop[p]])
            terms = pair[places].tolist()
            places = (places - begin[owner[p]]).tolist()
            for item, _ in self.search(sorted(set(terms)), THRESHOLD - 1e-9):
                match = self.verified(item, terms, places)
                if match:
                    yield int(owner[p]), item, *match


def _by_text(terms: np.ndarray, text: np.ndarray, n: int) -> list[list[int]]:
    return [part.tolist() for part in np.split(terms, np.cumsum(np.bincount(text, minlength=n))[:-1])] if n else []


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct terms of every item, with how often it has them."""
    for batch in batches:
        for part in slices(batch):
            terms, text = word_pairs(part.column("text"))
            order = np.lexsort((terms, text))
            terms, text = terms[order], text[order]
            first = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (text[1:] != text[:-1]))[:len(terms)])
            yield pa.RecordBatch.from_arrays(
                [part.column("part").take(pa.array(text[first])), pa.array(terms[first].view(np.int64)),
                 pa.array(np.diff(np.append(first, len(terms))))], names=["part", "term", "times"])


def _item_parts(items: DataFrame) -> Iterator[tuple[list[int], list[str], Frequencies]]:
    """Items in parts of bounded size, each with the whole benchmark's figures for its terms.

    Null texts and blank ones can't leak.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("trim(text) != ''").distinct()
    size, count = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    parts = max(1, math.ceil(size / ITEM_BYTES_AT_ONCE))
    items = stored(items.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(parts)).cast("int")), "items")
    terms = stored(items.select("part", "text").mapInArrow(_item_terms, "part int, term long, times long"), "terms")
    mean = (terms.agg(F.sum("times")).first()[0] or 0) / max(1, count)
    held = terms.groupBy("term").agg(F.count("*").alias("held"))
    for k in range(parts):
        rows = items.where(F.col("part") == k).orderBy("item_id", "text").collect()
        own = terms.where(F.col("part") == k).select("term").distinct().join(held, "term").toPandas()
        yield [r["item_id"] for r in rows], [r["text"] for r in rows], Frequencies(
            count, mean, own["term"].to_numpy(np.int64).view(np.uint64), own["held"].to_numpy(np.int64))


def contaminated_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark items found in documents: the best passage for each pair of them.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Returns ``doc_id``,
    ``item_id``, ``score`` (1: the item itself), ``question_share``, ``answer_share`` and ``word``
    (where the stretch that holds it begins). Null and empty texts match nothing. A large benchmark is taken in
    parts, each in a pass of its own.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = docs.sparkSession.createDataFrame([], _FOUND)
    for part in _item_parts(items):
        found = found.union(docs.mapInArrow(_search_batches(docs, part), _FOUND))
    best = F.max_by(F.struct("score", "question_share", "answer_share", "word"), F.struct("score", -F.col("word")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def _search_batches(docs: DataFrame, part: tuple[list[int], list[str], Frequencies]):
    shared = docs.sparkSession.sparkContext.broadcast(part)  # texts of ITEM_BYTES_AT_ONCE and their terms

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(*shared.value)
        for batch in batches:
            for part in slices(batch, max_bytes=SLICE_BYTES // 2):
                rows = list(index.matches(part.column("text")))
                if rows:
                    row, item, *values = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(row)), pa.array([index.ids[i] for i in item], pa.int64()),
                         *map(pa.array, values[:3]), pa.array(values[3], pa.int32())],
                        names=["doc_id", "item_id", "score", "question_share", "answer_share", "word"])

    return run


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item; all columns stay as they are."""
    schema = docs.schema
    for items_part in _item_parts(items):
        shared = docs.sparkSession.sparkContext.broadcast(items_part)  # texts of ITEM_BYTES_AT_ONCE and their terms

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(*shared.value)
            for batch in batches:
                for part in slices(batch, max_bytes=SLICE_BYTES // 2):
                    keep = np.ones(len(part), bool)
                    keep[[m[0] for m in index.matches(part.column("text"))]] = False
                    yield part.filter(pa.array(keep))

        docs = docs.mapInArrow(run, schema)
    return docs
