"""Decide which documents are fit for training, from their text and from the site they come from.

Two linear models, fitted on labelled documents, give each document's evidence: one for good text,
one for toxic text. Their inputs are which words occur and a few measures of the text's form. A
hierarchical empirical Bayes step then adds what is known about the document's host and path: the share of good
documents among a path's other documents is shrunk towards that of its host, and the host's
towards that of the corpus. How strongly is estimated from how much hosts, and paths within hosts, differ. Sites with few
documents thus follow the corpus. All sums come from grouped aggregation over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.llm.text import ALPHANUMERIC, slices, text_bytes, word_hashes
from driftload.session import written

# Word presence goes to this many weights by hash.
WORD_WEIGHTS = 1 << 18
# Labelled documents that a fit uses at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
# Words in fewer training documents than this get no weight.
LEAST_DOCUMENTS = 5
FORM_MEASURES = 8
# Probabilities are kept this far from 0 and 1.
MARGIN = 1e-4


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every text: the weights its distinct words go to, row bounds of these, and measures of form."""
    data, offsets = text_bytes(column)
    words, bounds = word_hashes(data, offsets, ALPHANUMERIC)
    row = np.repeat(np.arange(len(column), dtype=np.int64), np.diff(bounds))
    pairs = np.unique(row * WORD_WEIGHTS + (words % np.uint64(WORD_WEIGHTS)).astype(np.int64))
    slots = (pairs % WORD_WEIGHTS).astype(np.int32)
    slot_bounds = np.searchsorted(pairs, np.arange(len(column) + 1) * WORD_WEIGHTS)
    size, count = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(bounds), 1)

    def share(is_counted: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(is_counted[data], dtype=np.int64)])
        return (total[offsets[1:]] - total[offsets[:-1]]) / size

    byte = np.arange(256)
    upper, digit = (byte >= 65) & (byte <= 90), (byte >= 48) & (byte <= 57)
    letter = upper | (byte >= 97) & (byte <= 122) | (byte >= 128)
    mark = np.isin(byte, list(b".,;:'\"-()?"))
    symbol = ~letter & ~digit & ~mark & (byte > 32)
    again = np.zeros(len(words) + 1, np.int64)
    again[2:] = np.cumsum(words[1:] == words[:-1])
    form = np.stack(
        [np.log1p(np.diff(bounds)), share(upper), share(digit), share(mark), share(symbol), np.diff(slot_bounds) / count, np.diff(again[bounds]) / count, np.minimum(size / count, 50)], axis=1
    )
    return slots, slot_bounds, form


@dataclass
class LinearModel:
    """A logistic regression over word presence and form."""

    weights: np.ndarray
    form: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    bias: float

    def log_odds(self, slots: np.ndarray, bounds: np.ndarray, form: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(self.weights[slots])])
        return total[bounds[1:]] - total[bounds[:-1]] + (form - self.mean) / self.scale @ self.form + self.bias


def fit(slots: np.ndarray, bounds: np.ndarray, form: np.ndarray, label: np.ndarray, steps: int = 150, rate: float = 0.1, decay: float = 2e-4) -> LinearModel:
    """Fit a model to 0/1 labels by full gradient steps with a rate of its own for each weight (Adam)."""
    row = np.repeat(np.arange(len(label)), np.diff(bounds))
    common = np.bincount(slots, minlength=WORD_WEIGHTS) >= LEAST_DOCUMENTS
    row, slots = row[common[slots]], slots[common[slots]]
    mean, scale = form.mean(axis=0), form.std(axis=0) + 1e-6
    x = (form - mean) / scale
    at = np.zeros(WORD_WEIGHTS + x.shape[1] + 1)
    first, second = np.zeros_like(at), np.zeros_like(at)
    for t in range(1, steps + 1):
        z = np.bincount(row, at[slots], len(label)) + x @ at[WORD_WEIGHTS:-1] + at[-1]
        gap = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - label) / len(label)
        step = np.concatenate([np.bincount(slots, gap[row], WORD_WEIGHTS), x.T @ gap, [gap.sum()]])
        step[:-1] += decay * at[:-1] / 10
        first = 0.9 * first + 0.1 * step
        second = 0.99 * second + 0.01 * step**2
        at -= rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-5)
    return LinearModel(at[:WORD_WEIGHTS], at[WORD_WEIGHTS:-1], mean, scale, at[-1])


def fit_on_labels(docs: DataFrame, labels: DataFrame, targets: list[str], most_rows: int = TRAINING_ROWS) -> dict[str, LinearModel]:
    """A model for each 0/1 label column, from at most ``most_rows`` labelled documents.

    Rows with a null id or label are left out. Without labelled documents a model says even odds.
    """
    known = labels.dropna(subset=["doc_id", *targets]).select("doc_id", *targets).dropDuplicates(["doc_id"])
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            slots, bounds, form = features(batch.column(0))
            rows = [slots[s:e].tobytes() for s, e in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array([f.tobytes() for f in form], pa.binary()), *batch.columns[1:]], ["slots", "form", *targets])

    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select(F.col("text").cast("binary"), *(F.col(t).cast("int").alias(t) for t in targets))
    rows = texts.mapInArrow(run, ", ".join(["slots binary", "form binary", *(f"`{t}` int" for t in targets)])).toArrow()
    bounds = np.concatenate([[0], np.cumsum([len(x.as_py()) // 4 for x in rows["slots"]], dtype=np.int64)]).astype(np.int64)
    slots = np.frombuffer(b"".join(x.as_py() for x in rows["slots"]), np.int32)
    form = np.frombuffer(b"".join(x.as_py() for x in rows["form"]), np.float64).reshape(-1, FORM_MEASURES)
    if not len(rows):
        none = np.zeros(FORM_MEASURES)
        return {t: LinearModel(np.zeros(WORD_WEIGHTS), none, none, none + 1, 0.0) for t in targets}
    return {t: fit(slots, bounds, form, rows[t].to_numpy()) for t in targets}


def evidence(docs: DataFrame, models: dict[str, LinearModel], keys: list[str]) -> DataFrame:
    """``keys`` and, for each model, its probability for the document's text; a null text is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, len(keys)):
            x = features(batch.column(len(keys)))
            odds = [1 / (1 + np.exp(-np.clip(m.log_odds(*x), -30, 30))) for m in shared.value.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array(np.clip(p, MARGIN, 1 - MARGIN)) for p in odds)], [*keys, *models])

    narrow = docs.select(*keys, F.col("text").cast("binary").alias("text"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in narrow.schema.fields[:-1]]
    return narrow.mapInArrow(run, ", ".join([*fields, *(f"`{t}` double" for t in models)]))


def prior_strength(groups: DataFrame, mean: float) -> float:
    """How many documents' worth of belief a group's parent deserves, by the method of moments.

    ``groups`` has ``n`` documents, their ``total`` probability, its ``squares``, and ``parent``, the parent's
    mean. The less groups differ beyond chance, the stronger the parent.
    """
    rate = F.col("total") / F.col("n")
    noise = (F.col("squares") / F.col("n") - rate * rate) / F.col("n")
    between = groups.agg(F.avg((rate - F.col("parent")) ** 2 - noise)).first()[0]
    spread = max(mean * (1 - mean), MARGIN)
    return float(np.clip(spread / max(between or 0.0, spread / 1000) - 1, 1, 1000))


def site_posteriors(scored: DataFrame, score: str, host: str, path: str) -> tuple[DataFrame, float, float]:
    """``(host, path, n, total, prior)`` of every path, the strength of that prior, and the corpus mean.

    ``prior`` is the host's share of good documents, shrunk towards the corpus mean.
    """
    p = F.col(score)
    sums = [F.count("*").alias("n"), F.sum(p).alias("total"), F.sum(p * p).alias("squares")]
    paths = written(scored.groupBy(host, path).agg(*sums), "path-sums")
    hosts = paths.groupBy(host).agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares")))
    n, total = hosts.agg(F.sum("n"), F.sum("total")).first()
    mean = total / n if n else 0.5
    strength = prior_strength(hosts.withColumn("parent", F.lit(mean)), mean)
    priors = hosts.select(F.col(host).alias("_host"), ((F.col("total") + strength * mean) / (F.col("n") + strength)).alias("parent"))
    nested = paths.join(priors, F.col(host).eqNullSafe(F.col("_host"))).drop("_host")
    return nested.withColumnRenamed("parent", "prior"), prior_strength(nested, mean), mean


def classify(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", most_rows: int = TRAINING_ROWS, least_quality: float = 0.5, most_toxicity: float = 0.5) -> DataFrame:
    """``(doc_id, text_quality, site_quality, quality, toxicity, keep)`` for every row of ``docs``.

    ``text_quality`` is the text's own evidence, ``site_quality`` the share of good documents expected from the
    rest of its host and path, ``quality`` both combined. ``keep`` is false for documents below
    ``least_quality`` or above ``most_toxicity``. Hosts and paths that are null form sites of their own. Repeated
    rows each get a result. Without labels everything has even odds and is kept.
    """
    models = fit_on_labels(docs, labels, ["quality", "toxic"], most_rows)
    narrow = docs.select("doc_id", F.col(host).cast("string").alias("host"), F.col(path).cast("string").alias("path"), "text")
    scored = written(evidence(narrow, models, ["doc_id", "host", "path"]), "document-evidence")
    sites, strength, mean = site_posteriors(scored, "quality", "host", "path")
    others = sites.select(F.col("host").alias("_host"), F.col("path").alias("_path"), "n", "total", "prior")
    joined = scored.join(others, F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path")))
    site = (F.col("total") - F.col("text_quality") + F.lit(strength) * F.col("prior")) / (F.col("n") - 1 + F.lit(strength))
    base = min(max(mean, MARGIN), 1 - MARGIN)
    odds = log_odds(F.col("text_quality")) + log_odds(F.col("site_quality")) - F.lit(float(np.log(base / (1 - base))))
    return (
        joined.withColumnsRenamed({"quality": "text_quality", "toxic": "toxicity"})
        .withColumn("site_quality", F.least(F.greatest(site, F.lit(MARGIN)), F.lit(1 - MARGIN)))
        .withColumn("quality", 1 / (1 + F.exp(-odds)))
        .select("doc_id", "text_quality", "site_quality", "quality", "toxicity", ((F.col("quality") >= least_quality) & (F.col("toxicity") <= most_toxicity)).alias("keep"))
    )


def log_odds(p: F.Column) -> F.Column:
    return F.log(p / (1 - p))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality and toxicity, and whether it is fit for training."""
    return classify(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))


def drop_unfit(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the classifier keeps. Rows without an id stay."""
    found = classify(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.join(found.where("NOT keep").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
