"""Mine hard negatives: rows of another label that score nearly as high as an anchor's own positives.

Vectors are stored with angles to fixed reference directions. Two vectors' angle lies between the difference and the sum of
their angles to one direction. The cosines of both, times the norms, are bounds of the inner product. In many dimensions all
directions lie near a right angle, where such bounds say nothing, so a vector is cut into parts of two components. Each part
has its angle to the nearest of ``DIRECTIONS`` directions, and the parts' bounds are added up. Only rows whose bounds reach into an
anchor's window of scores are scored, in whole numbers.

Blocks of anchors meet blocks of rows, so memory doesn't grow with either.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftload.session import written

DIRECTIONS = 16
# Rows and anchors of a block, on average, and anchors compared at a time.
ROWS = 8192
ANCHORS = 32768
TILE = 128
# Share of two norms' product by which bounds are widened, well above any rounding error.
ROUNDING = 1e-9

INDEXED = "id bigint, label string, vector array<double>, direction array<tinyint>, angle array<double>"
STEP = 2 * math.pi / DIRECTIONS


def pairs(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The norm and the direction, as an angle, of every part of two components; an odd last one is joined by a zero."""
    if vectors.shape[1] % 2:
        vectors = np.concatenate([vectors, np.zeros((len(vectors), 1))], axis=1)
    return np.hypot(vectors[:, ::2], vectors[:, 1::2]), np.arctan2(vectors[:, 1::2], vectors[:, ::2])


def index(vectors: DataFrame, id_column: str, label_column: str, vector_column: str, scale: int) -> DataFrame:
    """Each usable row with its whole-number vector, and of every part the nearest reference direction and the angle to it, written.

    Of rows with one id the least label and vector count.
    """
    x = F.col("vector")
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    rows = (
        vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("string").alias("label"), F.col(vector_column).cast("array<double>").alias("vector"))
        .where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0")
        .where(whole)
        .groupBy("id")
        .agg(F.min(F.struct("label", "vector")).alias("row"))
        .select("id", "row.label", F.transform("row.vector", lambda v: F.floor(v * F.lit(float(scale))).cast("double")).alias("vector"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            flat, ends = batch.column(2).flatten().to_numpy(), batch.column(2).offsets.to_numpy()
            sizes = np.diff(ends)
            directions, angles = [None] * len(batch), [None] * len(batch)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                _, angle = pairs(flat[(ends[at] - ends[0])[:, None] + np.arange(size)])
                nearest = np.round(angle / STEP)
                for i, d, a in zip(at.tolist(), (nearest % DIRECTIONS).astype(np.int8), np.abs(angle - nearest * STEP), strict=True):
                    directions[i], angles[i] = d, a
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(directions, pa.list_(pa.int8())), pa.array(angles, pa.list_(pa.float64()))], ["id", "label", "vector", "direction", "angle"])

    return written(rows.mapInArrow(run, INDEXED), "vector-angles")


class Block:
    """Rows of one length and their stored angles, laid out so that matrix products give the bounds."""

    def __init__(self, table: pa.Table):
        self.ids, self.labels = table["id"].to_numpy(), table["label"].to_numpy()

        def matrix(name: str) -> np.ndarray:
            return table[name].combine_chunks().flatten().to_numpy().reshape(len(table), -1)

        self.vectors, angle, direction = matrix("vector"), matrix("angle"), matrix("direction")
        norm, _ = pairs(self.vectors)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        along, across = np.zeros((2, len(table), norm.shape[1], DIRECTIONS))
        place = direction[:, :, None].astype(np.int64)
        np.put_along_axis(along, place, (norm * np.cos(angle))[:, :, None], axis=2)
        np.put_along_axis(across, place, (norm * np.sin(angle))[:, :, None], axis=2)
        self.along, self.across = along.reshape(len(table), -1), across.reshape(len(table), -1)

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that each row can have with each anchor.

        The cosines of a difference and of a sum of angles are ``cos a cos b`` plus and minus ``sin a sin b``.
        """
        norm, angle = pairs(anchors)
        to_all = angle[:, :, None] - np.arange(DIRECTIONS) * STEP
        middle = (norm[:, :, None] * np.cos(to_all)).reshape(len(anchors), -1) @ self.along.T
        spread = (norm[:, :, None] * np.abs(np.sin(to_all))).reshape(len(anchors), -1) @ self.across.T
        spread += ROUNDING * np.linalg.norm(anchors, axis=1)[:, None] * self.norms + ROUNDING
        return middle - spread, middle + spread

    def scores(self, anchor: np.ndarray, at: np.ndarray) -> np.ndarray:
        return (self.vectors[at].astype(np.int64) * anchor.astype(np.int64)).sum(axis=1)


def kth(values: np.ndarray, k: int) -> float:
    """The k-th greatest value, or less than any if there are fewer."""
    return np.partition(values, len(values) - k)[-k] if len(values) >= k else -np.inf


def first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def blocks_of(total: int, size: int) -> int:
    return max(1, math.ceil(total / size))


def positives_in(anchors: pa.Table, rows: pa.Table, k: int) -> Iterator[tuple]:
    """``(anchor, row, score)`` for each anchor's k best of the block's rows with its label."""
    block, (ids, labels, vectors) = Block(rows), anchored(anchors)
    for s in range(0, len(ids), TILE):
        low, high = block.bounds(vectors[s : s + TILE])
        for i in range(len(low)):
            same = np.flatnonzero((block.labels == labels[s + i]) & (block.ids != ids[s + i]))
            near = same[high[i, same] >= kth(low[i, same], k)]
            scores = block.scores(vectors[s + i], near)
            for j in first(block.ids[near], scores, k).tolist():
                yield ids[s + i], block.ids[near[j]], scores[j]


def negatives_in(anchors: pa.Table, rows: pa.Table, k: int, least: int, most: int) -> Iterator[tuple]:
    """``(anchor, positive, row, score of the positive, score)`` for the k best of the block's rows in each positive's window."""
    block, (ids, labels, vectors) = Block(rows), anchored(anchors)
    positives = anchors["positives"].to_pylist()
    for s in range(0, len(ids), TILE):
        low, high = block.bounds(vectors[s : s + TILE])
        for i in range(len(low)):
            other = np.flatnonzero(block.labels != labels[s + i])
            lo, hi = low[i, other], high[i, other]
            for positive in positives[s + i]:
                bottom, top = least * positive["score"] / 100, most * positive["score"] / 100
                sure = (lo >= bottom) & (hi <= top)  # k of these leave no place for what can only score less
                near = other[(hi >= max(bottom - 1, kth(lo[sure], k))) & (lo <= top + 1)]
                scores = block.scores(vectors[s + i], near)
                inside = (100 * scores >= least * positive["score"]) & (100 * scores <= most * positive["score"])
                near, scores = near[inside], scores[inside]
                for j in first(block.ids[near], scores, k).tolist():
                    yield ids[s + i], positive["id"], block.ids[near[j]], positive["score"], scores[j]


def anchored(anchors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = anchors["vector"].combine_chunks().flatten().to_numpy().reshape(len(anchors), -1)
    return anchors["id"].to_numpy(), anchors["label"].to_numpy(), vectors


def mine(
    vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100, scale: int = 256,
    id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Anchors are the rows where ``is_anchor``, a condition on ``id``, holds. An anchor's positives are the rows of its label with the
    highest inner products. For each, the rows of other labels scoring from ``least`` to ``most`` percent of the positive's
    score are its negatives, the highest first. Ties go to the smaller id. Components x count as ``floor(scale * x)``. Rows without an id or
    a label, and vectors that are null, empty or hold null or non-finite components, take no part. Vectors are compared with vectors of their length.
    """
    rows = index(vectors, id_column, label_column, vector_column, scale)
    total, asked = rows.agg(F.count("*"), F.count_if(F.expr(is_anchor))).first()
    across, down = blocks_of(total, ROWS), blocks_of(asked, ANCHORS)
    spread, keys = F.xxhash64("id"), ["length", "a", "b"]
    # Both sides' block numbers are ints, as groups of equal keys but other types lie in different partitions and never meet.
    dealt_rows = rows.withColumns({"length": F.size("vector"), "b": F.pmod(spread, F.lit(across)).cast("int"), "a": F.explode(F.sequence(F.lit(0), F.lit(down - 1)))})

    def met(anchors: DataFrame, compare, names: list[str]) -> DataFrame:
        dealt = anchors.withColumns({"length": F.size("vector"), "a": F.pmod(spread, F.lit(down)).cast("int"), "b": F.explode(F.sequence(F.lit(0), F.lit(across - 1)))})

        def run(asking: pa.Table, there: pa.Table) -> pa.Table:
            found = list(compare(asking, there)) if len(asking) and len(there) else []
            return pa.Table.from_arrays([pa.array([r[i] for r in found], pa.int64()) for i in range(len(names))], names)

        return dealt.groupBy(*keys).cogroup(dealt_rows.groupBy(*keys)).applyInArrow(run, ", ".join(f"{n} bigint" for n in names))

    anchors = rows.where(is_anchor).select("id", "label", "vector")
    near = met(anchors, lambda a, r: positives_in(a, r, positives), ["id", "positive", "score"])
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "positive"))).where(F.col("rank") <= positives)
    chosen = ranked.groupBy("id").agg(F.collect_list(F.struct(F.col("positive").alias("id"), "score")).alias("positives"))
    with_positives = written(anchors.join(chosen, "id"), "anchors")
    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    found = met(with_positives, lambda a, r: negatives_in(a, r, negatives, least, most), names)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
