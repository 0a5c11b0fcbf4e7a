"""Score text quality with a factorisation machine.

Features are the different words of a text (hashed), bins of its form
statistics, and the length that its metadata states. Every pair of features
interacts through short factor vectors. The sum over all pairs is taken as
half of (square of the sum - sum of the squares), so a score takes time in
proportion to the number of features.

The model is fitted on about ``MOST_LABELLED`` labelled documents, chosen
by a hash of their ids, and has a fixed size. It then scores every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.text_statistics import describe
from riskframe.llm.texts import WordHashes, Windows, hashed_sample, map_texts, read_corpus, shared_bucket, utf8

MOST_LABELLED = 8_000
WORD_SLOTS = 1 << 16
BINS = 16
FACTORS = 6
FORMS = (("n_symbols", "word_chars", 4.0), ("n_capitals", "word_chars", 1.0), ("n_marks", "n_words", 1.0),
         ("n_digits", "word_chars", 4.0), ("n_repeat_words", "n_words", 1.0), ("n_dup_lines", "n_lines", 1.0),
         ("word_chars", "n_words", 1 / 16))
SLOTS = WORD_SLOTS + BINS * (len(FORMS) + 1) + 64
HELD_OUT = 5


def _sum_rows(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of consecutive rows of each text; every text has at least one."""
    return np.add.reduceat(values, starts[:-1], axis=0)


def features(texts: list[bytes], stated: list[int | None], memory: WordHashes,
             windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots and values of all texts joined, and where each text starts.

    Every text has its form bins, so an empty one has features too. Words
    share a total square of 1, so long texts do not drown their form.
    """
    counts = describe(texts, memory, windows)
    found = [np.fromiter((memory[w] for w in set(t.split())), np.uint64) for t in texts]
    form = np.empty((len(texts), len(FORMS) + 2), np.int64)
    for i, (a, b, factor) in enumerate(FORMS):
        share = np.clip(counts[a] * factor / np.maximum(counts[b], 1), 0, 1)
        form[:, i] = WORD_SLOTS + i * BINS + np.ceil(np.sqrt(share) * (BINS - 1)).astype(np.int64)
    after = WORD_SLOTS + len(FORMS) * BINS
    form[:, -2] = after + np.minimum(np.log2(counts["n_words"] + 1).astype(np.int64), BINS - 1)
    form[:, -1] = after + BINS + np.array([0 if n is None or n < 0 else min(63, 1 + int(n).bit_length())
                                           for n in stated], np.int64)
    slots, values = [], []
    for words, bins in zip(found, form):
        slots += [(words % np.uint64(WORD_SLOTS)).astype(np.int64), bins]
        values += [np.full(len(words), 1 / max(1.0, len(words)) ** 0.5, np.float32),
                   np.full(len(bins), 0.5, np.float32)]
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(w) + form.shape[1] for w in found], out=starts[1:])
    return np.concatenate(slots), np.concatenate(values), starts


@dataclass
class Machine:
    """Bias, linear weights and factor vectors of all slots."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def margin(self, slots: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text and the sums of its factors."""
        part = self.factors[slots] * values[:, None]
        sums = _sum_rows(part, starts)
        pairs = (sums ** 2 - _sum_rows(part ** 2, starts)).sum(axis=1) / 2
        return self.bias + _sum_rows(self.linear[slots] * values, starts) + pairs, sums

    def score(self, slots: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(slots, values, starts)[0], -30, 30)))


def fit(slots: np.ndarray, values: np.ndarray, starts: np.ndarray, good: np.ndarray, epochs: int = 6,
        batch: int = 128, rate: float = 0.1, decay: float = 1e-5, seed: int = 0) -> Machine:
    """Logistic loss, AdaGrad steps. Both classes weigh alike if one is rare."""
    random = np.random.default_rng(seed)
    model = Machine(0.0, np.zeros(SLOTS, np.float32), random.normal(0, 0.01, (SLOTS, FACTORS)).astype(np.float32))
    seen_linear, seen_factors, seen_bias = np.full(SLOTS, 1e-6), np.full((SLOTS, FACTORS), 1e-6), 1e-6
    for _ in range(epochs if 0 < good.sum() < len(good) else 0):
        order = random.permutation(len(good))
        for first in range(0, len(order), batch):
            rows = order[first:first + batch]
            spans = [slice(starts[r], starts[r + 1]) for r in rows]
            x = np.concatenate([values[s] for s in spans])
            at = np.concatenate([slots[s] for s in spans])
            lengths = np.diff(starts)[rows]
            edges = np.concatenate([[0], np.cumsum(lengths)])
            margin, sums = model.margin(at, x, edges)
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - good[rows]
            used, place = np.unique(at, return_inverse=True)
            spread = np.repeat(error, lengths)
            step = np.bincount(place, spread * x) / len(rows) + decay * model.linear[used]
            seen_linear[used] += step ** 2
            model.linear[used] -= rate * step / np.sqrt(seen_linear[used])
            pull = (spread * x)[:, None] * (np.repeat(sums, lengths, axis=0) - model.factors[at] * x[:, None])
            for f in range(FACTORS):
                step = np.bincount(place, pull[:, f]) / len(rows) + decay * model.factors[used, f]
                seen_factors[used, f] += step ** 2
                model.factors[used, f] -= rate * step / np.sqrt(seen_factors[used, f])
            seen_bias += error.mean() ** 2
            model.bias -= rate * error.mean() / seen_bias ** 0.5
    return model


def labelled_features(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED):
    """Features and labels of a bounded sample of labelled documents, without those held out."""
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull()
                          & (shared_bucket("doc_id", HELD_OUT) != 0))
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    # About ``most`` short rows, so this side may always be broadcast.
    sample = F.broadcast(hashed_sample(known, "doc_id", most))
    known = docs.select("doc_id", "text", "n_chars").join(sample, "doc_id")

    def work(batches):
        memory, windows = WordHashes(), Windows()
        for batch in batches:
            slots, values, starts = features(utf8(batch.column("text")), batch.column("n_chars").to_pylist(),
                                             memory, windows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality").cast(pa.int64()),
                 pa.array([slots[a:b].astype("<i4").tobytes() for a, b in zip(starts, starts[1:])], pa.binary()),
                 pa.array([values[a:b].tobytes() for a, b in zip(starts, starts[1:])], pa.binary())],
                ["doc_id", "quality", "slots", "x"])

    rows = map_texts(known, work, "doc_id bigint, quality bigint, slots binary, x binary").toPandas()
    rows = rows.sort_values(["doc_id", "slots"])
    starts = np.concatenate([[0], np.cumsum(rows["slots"].map(len).to_numpy(np.int64) // 4)])
    return (np.frombuffer(b"".join(rows["slots"]), "<i4").astype(np.int64), np.frombuffer(b"".join(rows["x"]), np.float32),
            starts, rows["quality"].to_numpy() == 1)


def score_documents(docs: DataFrame, model: Machine) -> DataFrame:
    """doc_id and score (0 to 1) of every document; NULL texts are scored as empty ones."""
    session = docs.sparkSession
    shared = session.sparkContext.broadcast((model.bias, model.linear, model.factors))

    def work(batches):
        known, memory, windows = Machine(*shared.value), WordHashes(), Windows()
        for batch in batches:
            found = features(utf8(batch.column("text")), batch.column("n_chars").to_pylist(), memory, windows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(known.score(*found).astype(np.float64))], ["doc_id", "score"])

    return map_texts(docs.select("doc_id", "text", "n_chars"), work, "doc_id bigint, score double")


def quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document from a model that never saw the held-out fifth."""
    docs = read_corpus(spark, data_dir)
    model = fit(*labelled_features(docs, read_corpus(spark, data_dir, "labels")))
    return score_documents(docs, model).select(
        "doc_id", F.coalesce(shared_bucket("doc_id", HELD_OUT) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
