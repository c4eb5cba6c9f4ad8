"""Toxic documents by a string kernel that sees through gaps and inserted characters.

The gap-weighted subsequence kernel (Lodhi et al., 2002) compares two words by
the letter triples they share in order, each weighted down by the length it
spans. Word beginnings that set the labelled toxic texts apart serve as
Nyström landmarks, so one landmark stands for all inflected forms. A document is
described by its closest word to each landmark, whitened by the landmarks' own
kernel matrix, and a linear support vector machine (Spark ML) separates the classes.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewise.llm.hashing import Runs, Texts, chunks, windows
from settlewise.session import cut_lineage

CHANCE = 1e-6          # bound on the probability that a stem no likelier in toxic texts has a landmark's counts
LIKELIER = 4           # times as often as clean texts, toxic ones hold a landmark
POWER = 4              # of the scaled kernel, itself a kernel: words merely alike count for little
MAX_LABELLED = 10_000  # labelled documents used to choose landmarks and fit
CLOSE = 0.4            # value from which a word counts as a landmark's, with an inserted letter or so
COUNTS = 2             # numbers that describe a text beside its values for the landmarks
SPACED = 2             # letters of the words that may be parts of one written with spaces
SHINGLE = 5            # words; texts with the same smallest hash of so many count once
DECAY = np.float32(0.7)
WIDTH = 24             # letters compared at once; longer words are covered by overlapping pieces
AT_ONCE = 4096         # words compared at once
KEPT_VALUES = 4_000_000  # kernel values a worker keeps, one for each word and landmark
NOT_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def subsequence_kernel(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    """Sum over common subsequences of three bytes of DECAY ** (span in the word + span in the landmark)."""
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for at in range(0, len(words), AT_ONCE):
        part = words[at:at + AT_ONCE]
        width = max(map(len, part))
        places = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in part), np.uint8).reshape(-1, width).T.copy()
        for i, landmark in enumerate(landmarks):
            letters = np.frombuffer(landmark, np.uint8)[:, None]
            # Weights of the common single bytes and pairs up to each place of the landmark.
            one = np.zeros((len(landmark), len(part)), np.float32)
            two = np.zeros_like(one)
            for column in places:
                single = (column == letters) * (DECAY * DECAY)
                pair = single.copy()
                pair[0] = 0
                out[at:at + len(part), i] += (pair[1:] * two[:-1]).sum(axis=0)
                pair[1:] *= one[:-1]
                for place in range(1, len(landmark)):
                    single[place] += DECAY * single[place - 1]
                    pair[place] += DECAY * pair[place - 1]
                one = DECAY * one + single
                two = DECAY * two + pair
    return out


class WordKernel:
    """How far words hold each landmark (0 to 1); a worker keeps the values of recent words."""

    def __init__(self, landmarks: tuple[bytes, ...]):
        self.landmarks = list(landmarks)
        self.scale = np.diag(subsequence_kernel(self.landmarks, self.landmarks)).clip(1e-12)
        self.clear()

    def clear(self) -> None:
        self.rows: dict[bytes, int] = {b"": 0}
        self.values = np.zeros((1, len(self.landmarks)), np.float32)

    def compare(self, words: list[bytes]) -> np.ndarray:
        """One row for each word, the largest value of its overlapping pieces of WIDTH letters."""
        pieces, owner = [], []
        for i, word in enumerate(words):
            for at in range(0, max(len(word) - WIDTH // 2, 1), WIDTH // 2):
                pieces.append(word[at:at + WIDTH])
                owner.append(i)
        values = np.empty((len(pieces), len(self.landmarks)), np.float32)
        order = sorted(range(len(pieces)), key=lambda i: len(pieces[i]))  # words of like length together
        for at in range(0, len(order), AT_ONCE):
            part = [pieces[i] for i in order[at:at + AT_ONCE]]
            values[order[at:at + AT_ONCE]] = (subsequence_kernel(part, self.landmarks) / self.scale).clip(0, 1) ** POWER
        return np.maximum.reduceat(values, np.flatnonzero(np.diff(owner, prepend=-1)))

    def _known(self, words: list[bytes]) -> np.ndarray:
        """The rows of ``self.values`` that hold the words' values; new words are compared first."""
        if len(self.rows) * len(self.landmarks) > KEPT_VALUES:
            self.clear()
        new = list(set(words).difference(self.rows))
        if new:
            self.rows.update(zip(new, range(len(self.values), len(self.values) + len(new))))
            self.values = np.concatenate([self.values, self.compare(new)])
        return np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))

    def closest(self, column: pa.Array) -> np.ndarray:
        """What each text holds of the landmarks: COUNTS columns follow one for each landmark.

        A landmark's column is the largest value of the text's words. Then come the number of words close to any
        landmark and their share of all words, both as logarithms. A text without words has zeros.
        """
        texts = Texts(column)
        out = np.zeros((len(texts), len(self.landmarks) + COUNTS), np.float32)
        if not len(texts.starts):
            return out
        _, example, which = np.unique(texts.word_hashes(), return_index=True, return_inverse=True)
        raw = texts.data.tobytes()
        words = [raw[s:e].translate(LOWER, NOT_LETTERS)
                 for s, e in zip(texts.starts[example].tolist(), texts.ends[example].tolist())]
        rows = self._known(words)[which]
        filled = np.flatnonzero(np.diff(texts.first))
        first = texts.first[:-1][filled]
        for j in range(len(self.landmarks)):
            out[filled, j] = np.maximum.reduceat(self.values[:, j][rows], first)
        close = np.zeros(len(texts))
        close[filled] = np.add.reduceat(self.values.max(axis=1)[rows] >= CLOSE, first, dtype=np.float64)

        short = np.fromiter((len(w) <= SPACED for w in words), bool, len(words))[which]
        joined, owner = spaced_words(words, which, short, texts.first)
        if joined:
            values = self.compare(joined)
            np.maximum.at(out[:, :-COUNTS], owner, values)
            np.add.at(close, owner, values.max(axis=1) >= CLOSE)
        out[:, -2] = np.log1p(close)
        out[:, -1] = np.log1p(100 * close / np.maximum(np.diff(texts.first), 1))
        return out


def spaced_words(words: list[bytes], which: np.ndarray, short: np.ndarray, first: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Runs of three or more neighbouring short words, each run joined to one word, and the texts they are in.

    Word i of all texts is ``words[which[i]]``, and text t has the words first[t] to first[t + 1].
    """
    change = np.ones(len(short) + 1, bool)
    change[1:-1] = short[1:] != short[:-1]
    change[first] = True
    bounds = np.flatnonzero(change)
    runs = np.flatnonzero(short[bounds[:-1]] & (np.diff(bounds) >= 3))
    joined = [b"".join([words[w] for w in which[s:e].tolist()]) for s, e in zip(bounds[runs], bounds[runs + 1])]
    return joined, np.searchsorted(first, bounds[runs], "right") - 1


@functools.lru_cache(maxsize=1)
def _word_kernel(landmarks: tuple[bytes, ...]) -> WordKernel:
    return WordKernel(landmarks)


@dataclass(frozen=True)
class ToxicityModel:
    """Landmarks, the matrix that whitens their kernel values, and the separating plane (none: all are clean)."""

    landmarks: tuple[bytes, ...] = ()
    whiten: np.ndarray | None = None
    weights: np.ndarray | None = None
    intercept: float = 0.0


def _described(closest: np.ndarray, whiten: np.ndarray) -> np.ndarray:
    return np.column_stack([closest[:, :-COUNTS] @ whiten, closest[:, -COUNTS:]])


def _features(landmarks: tuple[bytes, ...], whiten: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = _word_kernel(landmarks)
        for batch in chunks(batches, "text"):
            values = _described(kernel.closest(batch.column("text")), whiten)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(list(values.astype(float)), pa.list_(pa.float64()))],
                ["label", "features"])

    return run


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(stem, toxic, clean): documents of each class with a word that begins so."""
    for batch in chunks(batches, "text"):
        counts = Counter(), Counter()
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            words = {w.translate(LOWER, NOT_LETTERS).decode() for w in set((text or "").encode().split())}
            counts[int(label)].update({w[:n] for w in words for n in range(3, min(len(w), WIDTH) + 1)})
        stems = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(stems, pa.string()), pa.array([counts[1][w] for w in stems], pa.int64()),
             pa.array([counts[0][w] for w in stems], pa.int64())], ["stem", "toxic", "clean"])


def _smallest_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(shingle, text, label): the smallest hash of SHINGLE neighbouring words; without so many, of all words."""
    for batch in chunks(batches, "text"):
        texts = Texts(batch.column("text"), lower=True)
        runs = Runs(texts.word_hashes())
        low, before = windows(texts, SHINGLE)
        smallest = runs.hashes(texts.first[:-1], texts.first[1:])
        long = np.flatnonzero(np.diff(before))
        if len(long):
            smallest[long] = np.minimum.reduceat(runs.hashes(low, low + SHINGLE), before[:-1][long])
        yield pa.RecordBatch.from_arrays([pa.array(smallest.view(np.int64)), batch.column("text"), batch.column("label")],
                                         ["shingle", "text", "label"])


def _landmarks(known: DataFrame) -> tuple[bytes, ...]:
    """All stems that toxic texts hold LIKELIER times as often as clean ones, and more often than chance explains.

    Each stem is tested by its own counts alone (a likelihood ratio, which
    bounds the binomial tail), so a small language's insults count beside a
    large one's. Of stems that begin one another, the one whose shares of both classes
    lie farthest apart stands for all.
    Near copies mostly share their smallest shingle and then count once, or any rare word of theirs would pass.
    """
    texts = cut_lineage(known.mapInArrow(_smallest_shingle, "shingle long, text string, label double")
                        .groupBy("shingle", "label").agg(F.min("text").alias("text")))
    n = {row["label"]: row["count"] for row in texts.groupBy("label").count().collect()}
    n_toxic, n_clean = n[1.0], n[0.0]
    both = F.col("toxic") + F.col("clean")
    surprise = sum(F.when(F.col(name) > 0, F.col(name) * F.log(F.col(name) * (n_toxic + n_clean) / (both * of)))
                   .otherwise(0.0) for name, of in (("toxic", n_toxic), ("clean", n_clean)))
    best = (texts.mapInArrow(_stem_counts, "stem string, toxic long, clean long")
            .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .filter((F.col("toxic") * n_clean >= LIKELIER * F.col("clean") * n_toxic) & (surprise >= -math.log(CHANCE)))
            .orderBy(F.desc(F.col("toxic") / n_toxic - F.col("clean") / n_clean), F.desc(F.length("stem")), "stem")
            .select("stem").collect())
    chosen: list[str] = []
    for row in best:
        if not any(row["stem"].startswith(c) or c.startswith(row["stem"]) for c in chosen):
            chosen.append(row["stem"])
    return tuple(c.encode() for c in chosen)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) of documents (doc_id, text).

    Up to ``max_labelled`` labels are used, chosen by a hash of doc_id. Null or
    other labels, labels of unknown documents and null texts are left out.
    Without examples of both classes the model calls everything clean.
    """
    chosen = (labels.filter("toxic in (0, 1) and doc_id is not null")
              .select(F.col("doc_id").cast("long"), F.col("toxic").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    # At most max_labelled rows of 16 bytes, so every task can hold them.
    known = cut_lineage(docs.filter("text is not null").select(F.col("doc_id").cast("long"), "text")
                        .join(F.broadcast(chosen), "doc_id").select("text", "label"))
    n = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    if len(n) < 2:
        return ToxicityModel()
    landmarks = _landmarks(known)
    if not landmarks:
        return ToxicityModel()
    own = subsequence_kernel(list(landmarks), list(landmarks)).astype(float)
    own = (own / np.sqrt(np.outer(np.diag(own), np.diag(own)))) ** POWER
    values, vectors = np.linalg.eigh(own + 0.01 * np.eye(len(own)))
    whiten = vectors / np.sqrt(values) @ vectors.T
    rows = known.mapInArrow(_features(landmarks, whiten), "label double, features array<double>")
    # Halfway between equal documents and equal classes.
    weight = F.when(F.col("label") == 1, max(1.0, (n[0.0] / n[1.0]) ** 0.5)).otherwise(1.0)
    training = cut_lineage(rows.select("label", array_to_vector("features").alias("features"), weight.alias("weight")))
    fitted = LinearSVC(weightCol="weight", regParam=0.0001, maxIter=50).fit(training)
    return ToxicityModel(landmarks, whiten, fitted.coefficients.toArray(), float(fitted.intercept))


def _scores(column: pa.Array, model: ToxicityModel) -> list[float]:
    if not model.landmarks:
        return [0.0] * len(column)
    closest = _word_kernel(model.landmarks).closest(column)
    margins = _described(closest, model.whiten) @ model.weights + model.intercept
    return [1 / (1 + math.exp(-min(max(m, -500), 500))) for m in margins.tolist()]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` (doc_id, text) with ``score`` from 0 to 1 and ``toxic``, true from 0.5 on.

    Whole texts are judged, by their words alone. Null and empty texts have no
    words and get the score of a text unlike any landmark. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            scores = pa.array(_scores(batch.column("text"), model), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, score double").withColumn("toxic", F.col("score") >= 0.5))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` with all their columns, but for those whose ``text`` is toxic."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            yield batch.filter(pa.array([score < 0.5 for score in _scores(batch.column("text"), model)]))

    return docs.mapInArrow(run, docs.schema)
