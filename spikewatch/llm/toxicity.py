"""Toxic passages: highest-scoring segments of token log-odds, calibrated by extreme values."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikewatch.llm.wordhash import SpanHasher, Words, mix, word_slices

SAMPLE_ROWS = 8000
PRIOR_DOCS = 20.0
LEAST_Z = 4.0  # of some 100,000 stems tried, a handful pass by chance
STEMS = range(4, 11)


@dataclass
class Model:
    """Log-odds of word stems, and what a document's passages say about its label."""

    stems: np.ndarray    # sorted hashes
    scores: np.ndarray   # log-odds of each, above 0
    gap: float           # score of every other word, below 0
    scale: float         # how fast chance segments get rarer with their score
    intercept: float
    slope: float

    def word_scores(self, words: Words) -> np.ndarray:
        """The largest log-odds among each word's stems, or ``gap``."""
        out = np.full(len(words.starts), self.gap)
        if not len(self.stems):
            return out
        maybe = np.zeros(1 << 16, dtype=bool)
        maybe[self.stems & np.uint64(0xFFFF)] = True
        for at, hashes in stem_hashes(words):
            near = np.flatnonzero(maybe[hashes & np.uint64(0xFFFF)])
            place = np.minimum(np.searchsorted(self.stems, hashes[near]), len(self.stems) - 1)
            hit = self.stems[place] == hashes[near]
            np.maximum.at(out, at[near[hit]], self.scores[place[hit]])
        return out

    def evidence(self, words: Words) -> Iterator[tuple[float, list[tuple[int, int, float]]]]:
        """For each row, its evidence and its toxic passages as (first word, end, score).

        By chance a text of n words holds about ``n * exp(-scale * s)`` segments
        that score s or more. A segment counts by how far it exceeds that.
        """
        scores = self.word_scores(words)
        hits = np.flatnonzero(scores > 0)
        bounds = np.searchsorted(hits, words.first)
        for row in range(len(words.first) - 1):
            a, b = bounds[row], bounds[row + 1]
            if a == b:
                yield 0.0, []
                continue
            first, n = int(words.first[row]), int(words.first[row + 1] - words.first[row])
            found = segments((hits[a:b] - first).tolist(), scores[hits[a:b]].tolist(), self.gap)
            over = [self.scale * s - math.log(n) for _, _, s in found]
            yield (sum(max(x, 0.0) + math.log1p(math.exp(-abs(x))) for x in over),
                   [f for f, x in zip(found, over) if x > 0])

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.intercept + self.slope * evidence)))


def stem_hashes(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The first 4, 5, ... 10 bytes of the words that have them: (positions of the words, hashes)."""
    hasher = SpanHasher(words.data, fold_case=True)
    length = words.ends - words.starts
    for stem in STEMS:
        at = np.flatnonzero(length >= stem)
        yield at, hasher(words.starts[at], words.starts[at] + stem)


def segments(positions: list[int], scores: list[float], gap: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, as (first, end, score), in one pass.

    Words at ``positions`` have positive ``scores`` and all others have ``gap``.
    A segment is kept with the running total before it and at its end. A new
    one joins with the nearest earlier segment that starts lower, if the total
    at its end is higher than at that one's end.
    """
    kept: list[tuple[int, int, float, float]] = []
    total, last = 0.0, -1
    for at, score in zip(positions, scores):
        total += gap * (at - last - 1)
        first, end, low, high = at, at + 1, total, total + score
        total, last = high, at
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= low:
                j -= 1
            if j < 0 or kept[j][3] >= high:
                kept.append((first, end, low, high))
                break
            first, low = kept[j][0], kept[j][2]
            del kept[j:]
    return [(first, end, high - low) for first, end, low, high in kept]


def stem_log_odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Stems found in surely more toxic than clean documents: (sorted hashes, log-odds).

    ``toxic`` and ``clean`` hold one hash for each document that has the stem.
    The prior gives both classes the stem's overall rate, with the weight of
    ``PRIOR_DOCS`` documents.
    """
    stems, in_toxic = np.unique(toxic, return_counts=True)
    found, counts = np.unique(clean[np.isin(clean, stems)], return_counts=True)
    in_clean = np.zeros(len(stems))
    in_clean[np.searchsorted(stems, found)] = counts
    prior = PRIOR_DOCS * (in_toxic + in_clean) / max(1, n_toxic + n_clean)
    a, b = in_toxic + prior, in_clean + prior
    odds = np.log(a / (n_toxic + PRIOR_DOCS - a)) - np.log(b / (n_clean + PRIOR_DOCS - b))
    sure = odds / np.sqrt(1 / a + 1 / b) > LEAST_Z
    return stems[sure], odds[sure]


def chance_scale(scores: np.ndarray) -> float:
    """The positive root x of mean(exp(x * score)) = 1 over the words of clean texts."""
    values, counts = np.unique(scores, return_counts=True)
    share = counts / counts.sum()
    low, high = 1e-3, 5.0
    if values[-1] <= 0 or share @ np.exp(high * values) < 1:
        return 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if share @ np.exp(middle * values) < 1 else (low, middle)
    return low


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of P(y = 1 | x), by Newton's method with a weak pull towards 0."""
    design, beta = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (y - p) - 0.01 * beta
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -3, 3)
    return float(beta[0]), float(beta[1])


def fit_texts(batches: list[pa.RecordBatch]) -> Model:
    """A model from batches of (text, label)."""
    stems, labels, slices = ([], []), [], []
    for batch in batches:
        label = batch.column(1).to_numpy(zero_copy_only=False).astype(int)
        labels.append(label)
        for words in word_slices(batch.column(0)):
            slices.append(words)
            owner = words.owner
            for at, hashes in stem_hashes(words):
                _, once = np.unique(hashes ^ mix(owner[at].astype(np.uint64) + np.uint64(1)), return_index=True)
                is_toxic = label[words.row + owner[at[once]]] == 1
                stems[1].append(hashes[once][is_toxic])
                stems[0].append(hashes[once][~is_toxic])
    label = np.concatenate([np.zeros(0, int), *labels])
    n_toxic, n_clean = int((label == 1).sum()), int((label == 0).sum())
    if not n_toxic or not n_clean:
        share = (n_toxic + 0.5) / (len(label) + 1) if len(label) else 1e-3
        return Model(np.zeros(0, np.uint64), np.zeros(0), -1.0, 1.0, math.log(share / (1 - share)), 0.0)
    known, odds = stem_log_odds(np.concatenate(stems[1]), np.concatenate(stems[0]), n_toxic, n_clean)
    model = Model(known, odds, -1.0, 1.0, 0.0, 0.0)
    owners = np.concatenate([[0], np.cumsum([len(w.first) - 1 for w in slices])])
    scored = [(model.word_scores(w), label[owners[i] + w.owner]) for i, w in enumerate(slices)]
    scores, of = np.concatenate([s for s, _ in scored]), np.concatenate([x for _, x in scored])
    rate = [(float((scores[of == y] > 0).sum()) + 0.5) / (float((of == y).sum()) + 1) for y in (0, 1)]
    # By chance alone a clean text must lose more than it gains, or any long text would be one passage.
    gained = scores[(of == 0) & (scores > 0)].sum() / max(1, int(((of == 0) & (scores <= 0)).sum()))
    model.gap = min(-1e-3, math.log((1 - rate[1]) / (1 - rate[0])), -1.5 * float(gained))
    scores[scores < 0] = model.gap
    model.scale = chance_scale(scores[of == 0])
    evidence = np.array([e for w in slices for e, _ in model.evidence(w)])
    model.intercept, model.slope = logistic(evidence, label.astype(float))
    return model


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learn from the texts of at most ``sample_rows`` labelled documents, drawn by a hash of their key.

    Labels other than 0 and 1 are left out. With labels of one kind, or none,
    every text gets that kind's share as its probability. The sample is
    bounded, so one task learns from it.
    """
    chosen = (labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").cast("int").alias("label"))
              .where("label in (0, 1) and key is not null").dropDuplicates(["key"])
              .orderBy(F.xxhash64("key"), "key").limit(sample_rows))
    sample = (docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
              .join(F.broadcast(chosen), "key").select("text", "label").repartition(1))

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(vars(fit_texts(list(batches))))])], names=["model"])

    models = sample.mapInArrow(learn, "model binary").collect()
    return Model(**pickle.loads(models[0]["model"])) if models else fit_texts([])


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1, and ``toxic_passages``, (first word, end, score) each.

    Null and empty texts hold no passage and get the score of such texts. Rows
    are scored one by one, so repeated rows and tied scores make no difference.
    Other columns are passed on; columns that have the name of an added one are
    replaced.
    """
    kept = docs.drop("toxicity", "toxic_passages")
    passage = T.StructType([T.StructField("first", T.LongType()), T.StructField("end", T.LongType()),
                            T.StructField("score", T.DoubleType())])
    schema = T.StructType([*kept.schema.fields, T.StructField("toxicity", T.DoubleType()),
                           T.StructField("toxic_passages", T.ArrayType(passage))])
    place = kept.columns.index(text)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            found = [x for words in word_slices(batch.column(place)) for x in model.evidence(words)]
            toxicity = model.probability(np.array([e for e, _ in found], dtype=float))
            passages = [[{"first": a, "end": b, "score": s} for a, b, s in p] for _, p in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(toxicity), pa.array(passages, kind)],
                                             names=schema.names)

    return kept.mapInArrow(judge, schema)
