"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say which documents are toxic. Words of toxic documents that keep coming back in new
surroundings there, and hardly ever elsewhere, are taken as labelled toxic tokens; a word counts
by itself and by its beginnings, so that inflected forms are known too. On these tokens a chain
of two tags per word is fitted. Forward and backward passes give each word's probability of being
toxic; together they give the document's score, and words above one half give its spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.grams import text_buffer
from tessera.llm.ordinal import fit_ordinal

# Labelled documents of each kind the model is fitted on, at most.
FIT_DOCUMENTS = 2500
# A toxic feature has at least so many different words before it, and so many times as many per document as in clean ones.
LEAST_SURROUNDINGS = 8
LEAST_RATIO = 10.0
# Features kept at most, the most frequent first.
FEATURES = 20_000
# Bytes of a word's beginnings that count as features.
BEGINNINGS = (4, 5, 6)
# Words per chain, and bytes worked on at once.
CHAIN = 64
WINDOW = 1 << 20

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint64) + np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), 32, 0).astype(np.uint64) + np.uint64(1)
_BASE = 1099511628211
_POWERS = np.cumprod(np.full(WINDOW + 1, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(WINDOW + 1, pow(_BASE, -1, 1 << 64), np.uint64))


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes with weights, the chain's potentials, and how a document's strength and length become a score."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray
    slopes: np.ndarray
    threshold: float


@dataclass(frozen=True)
class Words:
    """Words in order: the row each belongs to, its bytes in the buffer, and one hash per feature kind."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: list[np.ndarray]


def _words(data: np.ndarray, offsets: np.ndarray) -> Iterator[Words]:
    """All words of a text buffer, in blocks that end between words (a longer word is cut)."""
    a = 0
    while a < len(data):
        b = min(a + WINDOW, len(data))
        inside = _WORD[data[a:b]]
        if b < len(data) and not inside.all():
            b = a + len(inside) - int(np.argmin(inside[::-1]))
            inside = inside[:b - a]
        edges = offsets[np.searchsorted(offsets, a, "right"):np.searchsorted(offsets, b, "left")] - a
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_LOWER[data[a:b]] * _POWERS[:b - a])))
        hashes = []
        for size in (None, *BEGINNINGS):
            stop = end if size is None else np.minimum(start + size, end)
            value = (sums[stop] - sums[start]) * _INVERSES[start] + np.uint64(size or 0)
            hashes.append((value ^ (value >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15))
        yield Words(np.searchsorted(offsets, start + a, "right") - 1, start + a, end + a, hashes)
        a = b


def _chains(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For words in order: the chain of each and its place there. Rows never share a chain."""
    fresh = np.concatenate(([True], rows[1:] != rows[:-1]))[:len(rows)]
    number = np.arange(len(rows)) - np.maximum.accumulate(np.where(fresh, np.arange(len(rows)), 0))
    return np.cumsum(number % CHAIN == 0) - 1, number % CHAIN


def _marginals(emission: np.ndarray, chain: np.ndarray, place: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of the toxic tag, and the summed probabilities of each move between tags.

    Passes run over all chains at once, as odds of toxic to clean."""
    count = int(chain[-1]) + 1 if len(chain) else 0
    odds, there = np.ones((CHAIN, count)), np.zeros((CHAIN, count), bool)
    odds[place, chain], there[place, chain] = np.exp(np.clip(emission, -40, 40)), True
    (cc, ct), (tc, tt) = np.exp(moves)
    forward, backward, total = odds.copy(), np.ones_like(odds), np.zeros((2, 2))
    for i in range(1, CHAIN):
        forward[i] = odds[i] * (forward[i - 1] * tt + ct) / (forward[i - 1] * tc + cc)
    for i in range(CHAIN - 1, 0, -1):
        ahead = odds[i] * backward[i]
        backward[i - 1] = np.where(there[i], (tt * ahead + tc) / (ct * ahead + cc), 1.0)
        pair = np.array([[np.full(count, cc), ct * ahead], [tc * forward[i - 1], tt * ahead * forward[i - 1]]])
        total += (pair / pair.sum(axis=(0, 1)) * there[i]).sum(axis=2)
    toxic = (forward * backward)[place, chain]
    return toxic / (1 + toxic), total


def _strength(probability: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    return np.bincount(row, -np.log1p(-np.minimum(probability, 1 - 1e-9)), rows)


def _document_features(strength: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A document's evidence and length, on log scales: the same evidence says less in a longer text."""
    return np.stack((np.log(strength + 1e-2), np.log1p(words) / 4), axis=1)


def _known(words: Words, features: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature kind: the words that have a known feature, and which one."""
    near = np.zeros(1 << 20, bool)
    near[features >> np.uint64(44)] = True
    for hashes in words.hashes:
        some = np.flatnonzero(near[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(features, hashes[some]), len(features) - 1)
        same = features[at] == hashes[some]
        yield some[same], at[same]


def fit_toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 toxic: str = "toxic", per_label: int = FIT_DOCUMENTS) -> ToxicityModel | None:
    """Fits on at most ``per_label`` toxic and as many clean documents, drawn by a hash of their id.

    Labels without a key or a value are left out. Without labels of both kinds, or without words
    that tell them apart, there is no model."""
    told = labels.select(F.col(key).alias("_key"), (F.col(toxic) > 0).cast("int").alias("_toxic")).dropna()
    counts = {r["_toxic"]: r["count"] for r in told.groupBy("_toxic").count().collect()}
    if len(counts) < 2:
        return None
    draw = (F.xxhash64("_key"), F.col("_key"))
    chosen = told.filter("_toxic = 1").orderBy(*draw).limit(per_label).union(told.filter("_toxic = 0").orderBy(*draw).limit(per_label))
    sample = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key").select("_toxic", "_text")

    def surroundings(batches):
        for batch in batches:
            kind = batch.column("_toxic").to_numpy()
            for words in _words(*text_buffer(batch.column("_text"))):
                before = np.concatenate((np.zeros(1, np.uint64), words.hashes[0]))[:len(words.row)]
                found = np.concatenate([np.stack((h, before, kind[words.row].astype(np.uint64)), axis=1) for h in words.hashes])
                found = np.unique(found, axis=0) if len(found) < 1 << 16 else found
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0].view(np.int64)), pa.array(found[:, 1].view(np.int64)),
                                                  pa.array(found[:, 2].astype(np.int32))], ["feature", "before", "toxic"])

    seen = sample.mapInArrow(surroundings, "feature long, before long, toxic int").groupBy("feature", "before").agg(
        F.max("toxic").alias("toxic"), F.min("toxic").alias("only"))
    per_clean = min(counts[1], per_label) / min(counts[0], per_label)
    told_apart = (seen.groupBy("feature").agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("only")).alias("in_clean"))
                  .filter((F.col("in_toxic") >= LEAST_SURROUNDINGS) & (F.col("in_toxic") >= LEAST_RATIO * per_clean * F.col("in_clean")))
                  .orderBy(F.desc("in_toxic"), "feature").limit(FEATURES))
    features = np.sort(np.array([r["feature"] for r in told_apart.collect()], np.int64).view(np.uint64))
    if not len(features):
        return None

    def tokens(batches):
        for batch in batches:
            rows: dict[str, list] = {"words": np.zeros(batch.num_rows, np.int64), "place": [], "row": [], "feature": []}
            for words in _words(*text_buffer(batch.column("_text"))):
                first = np.searchsorted(words.row, words.row)
                number = np.arange(len(words.row)) - first + rows["words"][words.row]
                for some, at in _known(words, features):
                    rows["row"].append(words.row[some])
                    rows["place"].append(number[some])
                    rows["feature"].append(at)
                rows["words"] += np.bincount(words.row, minlength=batch.num_rows)
            row, place, feature = (np.concatenate([*rows[c], np.zeros(0, np.int64)]).astype(np.int64) for c in ("row", "place", "feature"))
            order = np.argsort(row, kind="stable")
            cuts = np.searchsorted(row[order], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_toxic"), pa.array(rows["words"]), pa.ListArray.from_arrays(cuts, pa.array(place[order])),
                 pa.ListArray.from_arrays(cuts, pa.array(feature[order]))], ["toxic", "words", "place", "feature"])

    found = sample.mapInArrow(tokens, "toxic int, words long, place array<long>, feature array<long>").toArrow()
    return _fit_chain(found, features, counts)


def _fit_chain(found: pa.Table, features: np.ndarray, counts: dict[int, int], steps: int = 80) -> ToxicityModel:
    """Fits weights and potentials to the labelled tokens by Adam steps, then the score to the documents' labels."""
    toxic, words = found["toxic"].to_numpy(), found["words"].to_numpy()
    begin = np.concatenate(([0], np.cumsum(words)))
    row = np.repeat(np.arange(len(words)), words)
    places, known = found["place"].combine_chunks(), found["feature"].combine_chunks().flatten().to_numpy()
    owner = np.repeat(np.arange(len(words)), places.value_lengths().to_numpy())
    token = begin[owner] + places.flatten().to_numpy()
    tag = np.zeros(len(row))
    tag[token[toxic[owner] == 1]] = 1
    chain, place = _chains(row)
    moved = np.zeros((2, 2))
    follows = np.flatnonzero(place[1:] > 0)
    np.add.at(moved, (tag[follows].astype(int), tag[follows + 1].astype(int)), 1)
    params = np.concatenate((np.full(len(features), 1.0), [-3.0], np.zeros(4)))
    m, v = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, bias, moves = params[:len(features)], params[len(features)], params[-4:].reshape(2, 2)
        p, expected = _marginals(bias + np.bincount(token, weights[known], len(row)), chain, place, moves)
        wrong = p - tag
        gradient = np.concatenate((np.bincount(known, wrong[token], len(features)), [wrong.sum()], (expected - moved).ravel()))
        gradient += 0.1 * params
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient ** 2
        params = params - 0.2 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
    weights, bias, moves = params[:len(features)], float(params[len(features)]), params[-4:].reshape(2, 2)
    p, _ = _marginals(bias + np.bincount(token, weights[known], len(row)), chain, place, moves)
    known_of = _document_features(_strength(p, row, len(words)), words)
    fitted = fit_ordinal([np.arange(2)] * len(words), list(known_of), toxic.tolist(), 2, steps=1000)
    drawn = np.bincount(toxic, minlength=2) + 0.5
    shift = np.log(drawn[1] / drawn[0]) - np.log(counts[1] / counts[0])
    return ToxicityModel(features, weights, bias, moves, fitted.weights, (fitted.thresholds or [0.0])[0] + shift)


def _spans(words: Words, toxic: np.ndarray, data: np.ndarray, offsets: np.ndarray, into: list[list]) -> None:
    """Adds runs of neighbouring toxic words to their rows, as code points from the text's start."""
    last = -2
    for i in np.flatnonzero(toxic):
        row = words.row[i]
        start, end = (int(np.count_nonzero((data[offsets[row]:at] & 0xC0) != 0x80)) for at in (words.start[i], words.end[i]))
        if last == i - 1 and words.row[last] == row:
            into[row][-1]["end"] = end
        else:
            into[row].append({"start": start, "end": end})
        last = i


def toxicity(model: ToxicityModel | None, text: Column) -> Column:
    """``score`` (0 to 1) and ``spans`` (``start``, ``end`` in code points) of each whole text.

    A null text counts as empty; an empty text has the score of one without toxic words. Without a
    model every score is 0 and there are no spans."""
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("struct<score: double, spans: array<struct<start: long, end: long>>>")
    def judge(texts: pa.Array) -> pa.Array:
        found: list[list] = [[] for _ in range(len(texts))]
        score = np.zeros(len(texts))
        if model is not None:
            data, offsets = text_buffer(texts)
            strength, count = np.zeros(len(texts)), np.zeros(len(texts))
            for words in _words(data, offsets):
                emission = np.full(len(words.row), model.bias)
                for some, at in _known(words, model.features):
                    np.add.at(emission, some, model.weights[at])
                p, _ = _marginals(emission, *_chains(words.row), model.moves)
                strength += _strength(p, words.row, len(texts))
                count += np.bincount(words.row, minlength=len(texts))
                _spans(words, p >= 0.5, data, offsets, found)
            score = 1 / (1 + np.exp(model.threshold - _document_features(strength, count) @ model.slopes))
        return pa.StructArray.from_arrays([pa.array(score), pa.array(found, spans)], ["score", "spans"])

    return judge(text)
