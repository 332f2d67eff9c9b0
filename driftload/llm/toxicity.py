"""Find toxic documents by comparing two language models: one of toxic text, one of ordinary text.

Both are Kneser-Ney models of the letters of a word, so inflected and compound forms of an insult are known by their stem. Each
class has its own counts of a letter after all those before it. What a class hasn't seen is left to shorter sequences, whose
counts both classes share, so a rare word is hardly evidence for either.

A word's evidence is the difference of its two log-likelihoods. A document is judged by its three strongest words and by all
strong evidence over its length, since a long text holds more words that look toxic by chance.

Letters are counted in Spark. The labelled documents learned from are limited in number, and so is the model,
which every task holds. A quarter of them isn't counted but used to turn evidence into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.llm.text import BASE, mix, slices, text_bytes

# Bytes of a letter sequence, the predicted one included. Nearly all words fit in whole.
SPAN = 12
# Labelled documents that are learned from at most, chosen by a hash of their id.
TRAINING_ROWS = 10_000
# One in so many labelled documents is kept for the probabilities.
CALIBRATION_SHARE = 4
# Bytes of one text whose words are taken at a time, and words held before they are looked up.
PIECE_BYTES = 1 << 22
HELD_WORDS = 1 << 19
# Words that are strong evidence are this much likelier in toxic text, as a log ratio; the strongest of them count by themselves.
STRONG = 3.0
STRONGEST = 3
# Words added to every length, so that a few words don't say as much as many.
SHORT = 20

_SPACE = 0x20
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else _SPACE for b in range(256))


def words_of(column: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The lower-cased words of a text column and the row of each, in groups of bounded size. A null text has none."""
    words, rows, counts = [], [], []
    for row, text in enumerate(column):
        plain = str(text.as_py() or b"", "utf-8", "replace").lower().encode().translate(_WORD_BYTES)
        begin = 0
        while begin < len(plain):
            end = plain.find(b" ", begin + PIECE_BYTES)
            end = len(plain) if end < 0 else end
            found = plain[begin:end].split()
            words += found
            rows.append(row)
            counts.append(len(found))
            begin = end
            if len(words) >= HELD_WORDS:
                yield pa.array(words, pa.binary()), np.repeat(rows, counts)
                words, rows, counts = [], [], []
    if words:
        yield pa.array(words, pa.binary()), np.repeat(rows, counts)


class Letters:
    """Every letter of some words, and the end of each word, with the letters before it in the same word.

    ``sequence`` and ``context`` are hashes of the last ``SPAN`` bytes with and without the letter itself; ``starts`` tells where each word begins.
    """

    def __init__(self, words: pa.Array):
        data, offsets = text_bytes(words)
        n, pad = np.diff(offsets), SPAN - 1
        at = np.concatenate([[0], np.cumsum(n + pad + 1)])
        self.padded = np.zeros(at[-1], np.uint8)
        self.padded[at[1:] - 1] = _SPACE
        self.padded[np.arange(len(data)) + np.repeat(pad + at[:-1] - offsets[:-1], n)] = data
        is_letter = np.ones(len(self.padded), bool)
        is_letter[(at[:-1, None] + np.arange(pad)).reshape(-1)] = False
        self.places, self.starts = np.flatnonzero(is_letter), at[:-1] - np.arange(len(n)) * pad
        self.sequence, self.context = hashes(lambda back: self.padded[self.places - back], SPAN)

    def windows(self, which: np.ndarray) -> np.ndarray:
        """The ``SPAN`` bytes up to some of the letters, the last first, a row for each."""
        return np.stack([self.padded[self.places[which] - back] for back in range(SPAN)], axis=1)


def hashes(byte: Callable[[int], np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of ``size`` bytes, of which ``byte`` gives the one so many places back, and of the same without the last."""
    before = np.zeros(len(byte(0)), np.uint64)
    for back in range(size - 1, 0, -1):
        before = before * np.uint64(BASE) + byte(back) + np.uint64(1)
    return mix(before * np.uint64(BASE) + byte(0) + np.uint64(1)), mix(before)


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sums of their values, a row for each kind of value."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(values[:, order], first, axis=1) if len(keys) else values


def looked_up(known: np.ndarray, values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of keys among sorted known ones, zero where unknown; and which are known."""
    if not len(known):
        return np.zeros((*values.shape[:-1], len(keys))), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[..., at], 0), known[at] == keys


def discount(counts: np.ndarray) -> float:
    """What Kneser-Ney smoothing takes off every count."""
    once, twice = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
    return once / (once + 2 * twice) if once and twice else 0.5


def backoff(windows: np.ndarray) -> np.ndarray:
    """Each sequence's last byte after all but the first byte before it, by how many longer sequences hold it in either class."""
    levels, level = [], windows
    for size in range(SPAN - 1, 0, -1):
        keys, _ = hashes(lambda back: level[:, back], size)
        keys, at, wider = np.unique(keys, return_index=True, return_counts=True)
        level = level[at]
        levels.append((size, keys, wider, level))
    shorter, p = np.zeros(0, np.uint64), np.zeros(0)
    for size, keys, wider, level in reversed(levels):
        _, before = hashes(lambda back: level[:, back], size)
        (total, kinds), _ = looked_up(*summed(before, np.stack([wider, np.ones_like(wider)])), before)
        below = looked_up(shorter, p, hashes(lambda back: level[:, back], size - 1)[0])[0] if size > 1 else 1 / 256
        d = discount(wider)
        shorter, p = keys, (np.maximum(wider - d, 0) + d * kinds * below) / total
    return looked_up(shorter, p, hashes(lambda back: windows[:, back], SPAN - 1)[0])[0]


@dataclass
class Comparison:
    """By how much toxic text is likelier than ordinary text, as a log ratio: per known sequence, and per known context for all others."""

    sequences: np.ndarray
    ratios: np.ndarray
    contexts: np.ndarray
    context_ratios: np.ndarray
    weights: np.ndarray
    longest: float = 0.0

    def of_words(self, words: pa.Array) -> np.ndarray:
        """The difference of each word's two log-likelihoods."""
        letters = Letters(words)
        ratio, known = looked_up(self.sequences, self.ratios, letters.sequence)
        ratio[~known] = looked_up(self.contexts, self.context_ratios, letters.context[~known])[0]
        return np.add.reduceat(ratio, letters.starts) if len(words) else ratio

    def probability(self, measures: np.ndarray) -> np.ndarray:
        """From a document's ``MEASURES``. Texts longer than any that weights were fitted to count as long as the longest of them."""
        measures = np.minimum(measures, [np.inf, np.inf, self.longest])
        return 1 / (1 + np.exp(-np.clip(measures @ self.weights[:-1] + self.weights[-1], -30, 30)))


def compare(windows: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray) -> Comparison:
    """Both models, from each distinct sequence's bytes and its counts in the two classes."""
    keys, before = hashes(lambda back: windows[:, back], SPAN)
    shared, seen, left = backoff(windows), [], []
    for counts in (ordinary, toxic):
        d = discount(counts)
        contexts, sums = summed(before, np.stack([counts, counts > 0]).astype(np.int64))
        (total, kinds), _ = looked_up(contexts, sums, before)
        freed = np.where(total > 0, d * kinds / np.maximum(total, 1), 1)
        seen.append(np.log(np.maximum(counts - d, 0) / np.maximum(total, 1) + freed * shared))
        left.append(np.log(np.where(sums[0] > 0, d * sums[1] / np.maximum(sums[0], 1), 1)))
    order = np.argsort(keys)
    return Comparison(keys[order], (seen[1] - seen[0])[order].astype(np.float32), contexts, (left[1] - left[0]).astype(np.float32), np.zeros(4))


def fitted(measures: np.ndarray, is_toxic: np.ndarray, steps: int = 50, ridge: float = 1e-3) -> np.ndarray:
    """The weights of a logistic regression, by Newton's method. With one class only they say its smoothed share."""
    y = is_toxic.astype(float)
    if not 0 < y.sum() < len(y):
        rate = (y.sum() + 0.5) / (len(y) + 1) if len(y) else 0.1
        return np.array([0.0] * measures.shape[1] + [np.log(rate / (1 - rate))])
    centre, scale = measures.mean(axis=0), measures.std(axis=0) + 1e-9
    x = np.concatenate([(measures - centre) / scale, np.ones((len(y), 1))], axis=1)
    pull = np.array([ridge] * measures.shape[1] + [1e-9])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x / len(y) + np.diag(pull), x.T @ (p - y) / len(y) + pull * w)
    return np.append(w[:-1] / scale, w[-1] - (w[:-1] / scale) @ centre)


def learn(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> Comparison:
    """A comparison learned from at most ``most_rows`` documents of ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Labels without an id or a value are left out; of differing labels for one id the toxic one holds.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).alias("_toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    is_kept = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(CALIBRATION_SHARE)) == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            is_toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for words, rows in words_of(batch.column(0)):
                distinct = words.dictionary_encode()
                number, own = distinct.indices.to_numpy(), is_toxic[rows]
                letters = Letters(distinct.dictionary)
                _, first, same = np.unique(letters.sequence, return_index=True, return_inverse=True)
                lengths = np.diff(np.append(letters.starts, len(letters.sequence)))
                counts = [np.bincount(same, np.repeat(np.bincount(number[w], minlength=len(distinct.dictionary)), lengths)).astype(np.int64) for w in (~own, own)]
                ends = pa.array(np.arange(len(first) + 1, dtype=np.int32) * SPAN)
                windows = pa.Array.from_buffers(pa.binary(), len(first), [None, ends.buffers()[1], pa.py_buffer(letters.windows(first).tobytes())])
                yield pa.RecordBatch.from_arrays([windows, *map(pa.array, counts)], ["window", "ordinary", "toxic"])

    counted = texts.where(~is_kept).select("text", "_toxic").mapInArrow(count, "window binary, ordinary bigint, toxic bigint")
    sums = counted.groupBy("window").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toArrow()
    windows = text_bytes(sums["window"].combine_chunks())[0].reshape(-1, SPAN)
    model = compare(windows, sums["ordinary"].to_numpy(), sums["toxic"].to_numpy())
    kept = evidence(texts.where(is_kept), model, ["_toxic"]).select("_toxic", *MEASURES).toArrow()
    measures = np.stack([kept[m].to_numpy() for m in MEASURES], axis=1)
    model.weights, model.longest = fitted(measures, kept["_toxic"].to_numpy()), float(measures[:, 2].max(initial=0))
    return model


MEASURES = ["strongest", "density", "length"]


def evidence(docs: DataFrame, model: Comparison, keys: list[str]) -> DataFrame:
    """``keys`` of every row, the evidence in its text, its most toxic ``word`` and its ``probability``.

    ``strongest`` is the mean of the three highest log ratios of a word, ``density`` what strong ones exceed ``STRONG`` by over the number of words,
    ``length`` the logarithm of that number.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, len(keys)):
            n = len(batch)
            top, excess, count, which = np.zeros((n, STRONGEST)), np.zeros(n), np.zeros(n), np.full(n, None, object)
            for words, rows in words_of(batch.column(len(keys))):
                distinct = words.dictionary_encode()
                number = distinct.indices.to_numpy()
                ratio = np.maximum(shared.value.of_words(distinct.dictionary), 0)[number]
                excess += np.bincount(rows, np.maximum(ratio - STRONG, 0), n)
                count += np.bincount(rows, minlength=n)
                order = np.lexsort((-ratio, rows))
                row, first = np.unique(rows[order], return_index=True)
                better = ratio[order[first]] > top[row, 0]
                which[row[better]] = [str(distinct.dictionary[i].as_py(), "utf-8", "replace") for i in number[order[first[better]]].tolist()]
                best = [np.where(first + i < np.append(first[1:], len(order)), ratio[order[np.minimum(first + i, len(order) - 1)]], 0) for i in range(STRONGEST)]
                top[row] = -np.sort(-np.concatenate([top[row], np.stack(best, axis=1)], axis=1))[:, :STRONGEST]
            measures = np.stack([top.mean(axis=1), excess / (count + SHORT), np.log(count + SHORT)], axis=1)
            columns = [*map(pa.array, measures.T), pa.array(which, pa.string()), pa.array(shared.value.probability(measures))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*keys, *MEASURES, "word", "probability"])

    narrow = docs.select(*keys, F.col("text").cast("binary").alias("text"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in narrow.schema.fields[:-1]]
    return narrow.mapInArrow(run, ", ".join([*fields, *(f"{m} double" for m in MEASURES), "word string, probability double"]))


def rate(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> DataFrame:
    """``(doc_id, strongest, density, length, word, probability)`` for every row of ``docs``: how likely it is toxic, and its most toxic word.

    Only texts are judged. Null and empty texts have no word and the lowest probability. Repeated rows each get a result.
    Without labels of both kinds all documents get the same probability.
    """
    return evidence(docs, learn(docs, labels, most_rows), ["doc_id"])


def document_toxicity(spark: SparkSession, folder: str, least: float = 0.7) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the labels; ``predicted`` is 1 from ``least`` on."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    rated = rate(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    return rated.select("doc_id", held_out.alias("held_out"), F.col("probability").alias("score"), (F.col("probability") >= least).cast("int").alias("predicted"), "word")
