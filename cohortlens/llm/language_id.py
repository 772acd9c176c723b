"""Language of texts by a linear-chain conditional random field over words.

Every word gets a score per language from its affixes, its byte trigrams and a hashed lexicon, and
neighbouring words share evidence through learned transitions, so a text that switches language is
labelled piece by piece. Forward-backward gives each word's probabilities; a text's language is the
one with the largest expected share of its words.

The sums run over many texts at once: word sequences are cut into lanes of equal length, the
product of each lane's transfer matrices links the lanes of one text, and all lanes then advance
together. With many languages these products would cost more than they save, and the lanes of a text
are linked by walking through them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cohortlens.llm.text_arrays import SLICE_BYTES, byte_span_hashes, lower_ascii, slices, text_bytes, word_bounds

UNKNOWN = "und"
TABLE_BITS = 16
LANE = 64
SEGMENT = 32
FEW_LABELS = 16
AT_ONCE = 1 << 21  # numbers in an array that grows with words and labels
SAMPLED_WORDS = 2000


@dataclass
class Model:
    """Labels, one weight per hashed feature and label, and log transition weights."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of all words end to end, where each word's begin, and each word's text.

    A word has a feature for each byte with its two neighbours (white space at the ends, which makes
    the outer ones affixes), for its first and last three bytes, and for the whole word.
    """
    data, offsets = text_bytes(texts)
    data = lower_ascii(data)
    starts, ends, text = word_bounds(data, offsets)
    if not len(starts):
        return np.empty(0, np.int64), starts, text
    padded = np.full(len(data) + 2, 32, np.int64)
    padded[1:-1] = data
    width = ends - starts
    before, after = padded[:-2].copy(), padded[2:].copy()
    before[starts], after[ends - 1] = 32, 32
    grams = ((before * 0x9E3779B1 + padded[1:-1] * 0x85EBCA77 + after * 0xC2B2AE3D) >> 7) & ((1 << TABLE_BITS) - 1)
    first = np.cumsum(width + 3) - width - 3
    features = np.empty(int((width + 3).sum()), np.int64)
    inner = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
    features[np.repeat(first + 3, width) + inner] = grams[np.repeat(starts, width) + inner]
    whole = [(starts, np.minimum(ends, starts + 3)), (np.maximum(starts, ends - 3), ends), (starts, ends)]
    for i, (a, b) in enumerate(whole):
        hashed = byte_span_hashes(data, a, b) >> np.uint64(64 - TABLE_BITS)
        features[first + i] = hashed.astype(np.int64) ^ (i + 1) * 0x2F0B & ((1 << TABLE_BITS) - 1)
    return features, first, text


def word_scores(weights: np.ndarray, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each word's sum of weights per label."""
    ends = np.append(first, len(features))
    cuts = np.searchsorted(first, np.arange(0, len(features), max(1, AT_ONCE // weights.shape[1])))
    cuts = np.unique(np.append(cuts, len(first))).tolist()
    return np.concatenate([np.add.reduceat(weights[features[ends[a]:ends[b]]], first[a:b] - first[a], 0)
                           for a, b in zip(cuts, cuts[1:])])


def _scaled(x: np.ndarray, axes: tuple[int, ...]) -> np.ndarray:
    return x / x.max(axes, keepdims=True)


def word_probabilities(scores: np.ndarray, text: np.ndarray, transitions: np.ndarray
                       ) -> tuple[np.ndarray, np.ndarray]:
    """Each word's label probabilities, and the expected transitions summed over all texts."""
    labels = scores.shape[1]
    count = np.bincount(text)
    count = count[count > 0]
    lanes = -(-count // LANE)
    first = np.cumsum(lanes) - lanes
    rank = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    lane, step = np.repeat(first, count) + rank // LANE, rank % LANE
    emit = np.ones((LANE, lanes.sum(), labels))
    emit[step, lane] = np.exp(scores - scores.max(1, keepdims=True))
    real = np.zeros((LANE, lanes.sum()), bool)
    real[step, lane] = True
    move = np.exp(transitions)

    entry = np.full((lanes.sum(), labels), 1 / labels)
    leave = np.ones_like(entry)
    if lanes.max() > 1 and labels > FEW_LABELS:
        for k in range(1, lanes.max()):
            at = first[lanes > k] + k
            back = (first + lanes - 1 - k)[lanes > k]
            into, out_of = entry[at - 1], leave[back + 1]
            for t in range(LANE):
                into = _scaled((into @ move) * emit[t, at - 1], (1,))
                u = LANE - 1 - t
                out_of = np.where(real[u, back + 1][:, None], _scaled((emit[u, back + 1] * out_of) @ move.T, (1,)), out_of)
            entry[at], leave[back] = into, out_of
    elif lanes.max() > 1:
        product = np.broadcast_to(np.eye(labels), (lanes.sum(), labels, labels))
        for t in range(LANE):
            ahead = _scaled((product @ move) * emit[t][:, None], (1, 2))
            product = np.where(real[t][:, None, None], ahead, product)
        for k in range(1, lanes.max()):
            at = first[lanes > k] + k
            entry[at] = _scaled((entry[at - 1][:, None] @ product[at - 1])[:, 0], (1,))
            back = (first + lanes - 1 - k)[lanes > k]
            leave[back] = _scaled((product[back + 1] @ leave[back + 1][:, :, None])[:, :, 0], (1,))

    ahead = np.empty_like(emit)
    now = entry
    for t in range(LANE):
        now = np.where(real[t][:, None], _scaled((now @ move) * emit[t], (1,)), now)
        ahead[t] = now
    out = np.empty_like(emit)
    pairs = np.zeros((labels, labels))
    now = leave
    for t in range(LANE - 1, -1, -1):
        out[t] = ahead[t] * now
        before = ahead[t - 1] if t else entry
        behind = emit[t] * now
        total = ((before @ move) * behind).sum(1)
        pairs += move * ((before * (real[t] / total)[:, None]).T @ behind)
        now = np.where(real[t][:, None], _scaled(behind @ move.T, (1,)), now)
    found = out[step, lane]
    return found / found.sum(1, keepdims=True), pairs


def train(texts: list[str], langs: list[str], sequences: int = 2500, rounds: int = 60,
          seed: int = 5) -> Model:
    """Fit the field by gradient steps on its conditional likelihood.

    Training sequences join two runs of words drawn from anywhere in two random texts, so the
    transitions see both staying in a language and switching. There are at least 25 for each language.
    """
    labels = sorted(set(langs))
    model = Model(labels, np.zeros((1 << TABLE_BITS, len(labels))), np.zeros((len(labels),) * 2))
    draw = np.random.default_rng(seed)
    words = [t.split() for t in texts]
    usable = [i for i, w in enumerate(words) if w]
    if len(labels) < 2 or not usable:
        return model
    by_label = {lang: [] for lang in labels}
    for i in usable:
        by_label[langs[i]].append(i)
    by_label = [group for group in by_label.values() if group]
    number = {lang: k for k, lang in enumerate(labels)}
    joined, truth = [], []
    for _ in range(max(sequences, 25 * len(by_label))):
        parts, spoken = [], []
        for group in draw.integers(0, len(by_label), 2):
            chosen = by_label[group][draw.integers(len(by_label[group]))]
            at = draw.integers(0, max(1, len(words[chosen]) - SEGMENT + 1))
            part = words[chosen][at:at + SEGMENT]
            parts += part
            spoken += [number[langs[chosen]]] * len(part)
        joined.append(" ".join(parts))
        truth.append(spoken)
    seen = np.zeros_like(model.transitions)
    runs = []
    step = max(1, AT_ONCE // (2 * SEGMENT * len(labels)))
    for k in range(0, len(joined), step):
        features, first, text = word_features(pa.array(joined[k:k + step]))
        right = np.array([x for spoken in truth[k:k + step] for x in spoken])
        follows = text[1:] == text[:-1]
        np.add.at(seen, (right[:-1][follows], right[1:][follows]), 1)
        runs.append((features, first, text, right, np.append(True, ~follows)))
    memory, moved = np.full(model.weights.shape, 1e-6), np.full(seen.shape, 1e-6)
    for _ in range(rounds):
        pull, turn = np.zeros(model.weights.shape[::-1]), seen - 0.05 * model.transitions
        for features, first, text, right, begin in runs:
            found, pairs = word_probabilities(word_scores(model.weights, features, first), text, model.transitions)
            turn -= pairs - found[begin].sum(0) / len(labels)  # without the step into a text's first word
            error = -found
            error[np.arange(len(right)), right] += 1
            width = np.diff(np.append(first, len(features)))
            for k in range(len(labels)):
                pull[k] += np.bincount(features, np.repeat(error[:, k], width), 1 << TABLE_BITS)
        slope = pull.T - 0.05 * model.weights
        memory += slope**2
        model.weights += 0.3 * slope / np.sqrt(memory)
        moved += turn**2
        model.transitions += 0.3 * turn / np.sqrt(moved)
    return model


def fit(labelled: DataFrame, documents_per_language: int = 400) -> Model:
    """Train on a sample of ``labelled`` (doc_id, text, lang), of about ``documents_per_language``
    documents of every language that occurs. The sample is drawn by a hash of the id, so reruns agree;
    rows without text or language are left out. Of a document with more than SAMPLED_WORDS words a run of
    so many is taken, from a place that the hash names."""
    rows = labelled.where("lang is not null and text is not null")
    counts = rows.groupBy("lang").count()
    share = F.lit(float(documents_per_language)) / F.col("count")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    words = F.split("text", r"\s+")
    start = F.floor(F.greatest(F.lit(0), F.size(words) - SAMPLED_WORDS) * F.pmod(draw * 1009, F.lit(1.0))) + 1
    text = F.when(F.size(words) > SAMPLED_WORDS, F.array_join(F.slice(words, start.cast("int"), SAMPLED_WORDS), " "))
    sample = (rows.join(F.broadcast(counts), "lang").where(draw < share)
              .select("doc_id", F.coalesce(text, "text").alias("text"), "lang"))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = pa.Table.from_batches(parts, drawn).sort_by([(name, "ascending") for name in ("lang", "doc_id", "text")])
        model = train(part["text"].to_pylist(), part["lang"].to_pylist())
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.labels], pa.list_(pa.string())), *(pa.array([x.tobytes()]) for x in (model.weights, model.transitions))],
            names=["labels", "weights", "transitions"])

    drawn = to_arrow_schema(sample.schema)
    # The bounded sample meets in one task, which leaves the submitting process its memory.
    made = sample.repartition(1).mapInArrow(run, "labels array<string>, weights binary, transitions binary").first()
    labels = list(made["labels"]) if made else []
    if not labels:
        return train([], [])
    weights, transitions = (np.frombuffer(made[name]).reshape(-1, len(labels)) for name in ("weights", "transitions"))
    return Model(labels, weights, transitions)


def with_language(docs: DataFrame, model: Model, text: str = "text", into: str = "lang_pred",
                  score: str = "score") -> DataFrame:
    """``docs`` with the language of the whole text and its expected share of the words.

    A null text or one without any letter gets ``und`` and 0. Columns already called ``into`` or
    ``score`` are replaced; repeated rows stay.
    """
    docs = docs.drop(into, score)
    schema = docs.withColumn(into, F.lit("")).withColumn(score, F.lit(0.0)).schema
    # 2**TABLE_BITS weights a language
    shared = docs.sparkSession.sparkContext.broadcast((model.labels, model.weights.astype(np.float32), model.transitions))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value)
        room = SLICE_BYTES // 4 * FEW_LABELS // max(FEW_LABELS, len(model.labels))
        most_texts = max(1, AT_ONCE // (4 * LANE * max(1, len(model.labels))))  # each has a lane at least
        for batch in batches:
            for part in (s.slice(k, most_texts) for s in slices(batch, text, room) for k in range(0, len(s), most_texts)):
                features, first, owner = word_features(part.column(text))
                share = np.zeros((len(part), max(1, len(model.labels))))
                if len(first) and model.labels:
                    scores = word_scores(model.weights, features, first).astype(np.float64)
                    found, _ = word_probabilities(scores, owner, model.transitions)
                    share = np.stack([np.bincount(owner, f, len(part)) for f in found.T], 1)
                    share /= np.maximum(1, np.bincount(owner, minlength=len(part)))[:, None]
                best = share.argmax(1)
                spelled = [bool(t) and bool(model.labels) and any(map(str.isalpha, t))
                           for t in part.column(text).to_pylist()]
                langs = [model.labels[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), spelled)]
                sure = np.where(spelled, np.clip(share.max(1), 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(langs, pa.string()), pa.array(sure)],
                                                 names=[*part.schema.names, into, score])

    return docs.mapInArrow(run, schema)
