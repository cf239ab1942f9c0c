"""Mine hard negatives: rows of another label that an anchor resembles nearly as much as its positives.

Every row's angles to a few reference directions are stored. Two rows' angles
to the same direction bound the angle between them (triangle inequality on the
sphere), and with the rows' norms its cosine bounds their score. Only rows
whose bounds overlap what an anchor still looks for are scored, in whole
numbers. The anchors are a stated set of queries; they meet all rows block by
block, and a task only passes on the best few it found for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.workspace import Workspace

REFERENCES = 8
# Anchors that one pass over the rows serves: some 50 MB in the driver and in each worker.
PASS_ANCHORS = 50_000
# Rows and searches that are scored against each other at a time.
ROWS, SEARCHES = 512, 2048
# What rounding may take from a stored angle.
_SLACK = 1e-5
_NONE = np.iinfo(np.int64).min // 2

_RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
# What a task passes on. `positive` numbers the searches of a pass.
_HIT = "anchor_id bigint, positive bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


@dataclass
class _Rows:
    """Whole-number vectors with their norms and angles."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> _Rows:
        table = pa.table(batch)
        return cls(table["id"].to_numpy(), table["label"].to_numpy(), _matrix(table["vector"]), table["norm"].to_numpy(),
                   _matrix(table["angles"]))

    def take(self, index) -> _Rows:
        return _Rows(self.ids[index], self.labels[index], self.vectors[index], self.norms[index], self.angles[index])

    def first_of_equals(self, n: int) -> _Rows:
        """Of rows with equal vectors and labels, those with the n smallest ids: no search takes more."""
        whole = np.ascontiguousarray(np.column_stack([self.labels, self.vectors]))
        same = np.unique(whole.view(f"V{whole.shape[1] * 8}").ravel(), return_inverse=True)[1]
        order = np.lexsort((self.ids, same))
        return self.take(np.sort(order[_place(same[order]) < n]))


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as rows."""
    flat = lists.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(lists), len(flat) // max(1, len(lists)))


def _place(groups: np.ndarray) -> np.ndarray:
    """Place of each entry among the equal neighbours it stands with, from 0."""
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])) if len(groups) else np.empty(0, np.int64)
    return np.arange(len(groups)) - np.repeat(starts, np.diff(np.append(starts, len(groups))))


def score_bounds(anchors: _Rows, rows: _Rows) -> tuple[np.ndarray, np.ndarray]:
    """What any of `rows` can score with each anchor at least and at most."""
    low, high = rows.angles.min(axis=0), rows.angles.max(axis=0)
    least = np.maximum(anchors.angles - high, low - anchors.angles).max(axis=1) - _SLACK
    most = np.minimum(anchors.angles + high, 2 * np.pi - anchors.angles - low).min(axis=1) + _SLACK
    cosines = np.cos(np.clip([most, least], 0, np.pi))
    norms = np.where(cosines < 0, [[rows.norms.max()], [rows.norms.min()]], [[rows.norms.min()], [rows.norms.max()]])
    low_score, high_score = anchors.norms * cosines * norms
    room = 1 + anchors.norms * rows.norms.max() * 1e-12
    return low_score - room, high_score + room


@dataclass
class _Searches:
    """For each search: its anchor (place in `anchors`), the scores it accepts, and the best `k` found so far."""

    anchors: _Rows
    anchor: np.ndarray
    floor: np.ndarray
    ceiling: np.ndarray
    same_label: bool
    k: int
    found: tuple[np.ndarray, ...] = field(default_factory=lambda: tuple(np.empty(0, np.int64) for _ in range(3)))

    def offer(self, rows: _Rows) -> None:
        """Score the rows that may still be among some search's best."""
        low, high = score_bounds(self.anchors, rows)
        open_ = np.flatnonzero((high[self.anchor] >= self.floor) & (low[self.anchor] <= self.ceiling))
        # Whole numbers below 2**53 are exact in doubles, which multiply faster.
        exact = self.anchors.norms.max(initial=0) * rows.norms.max() < 2 ** 52
        vectors = rows.vectors.astype(np.float64 if exact else np.int64)
        for start in range(0, len(open_), SEARCHES):
            search = open_[start:start + SEARCHES]
            anchor, at = np.unique(self.anchor[search], return_inverse=True)
            scores = (self.anchors.vectors[anchor].astype(vectors.dtype) @ vectors.T).astype(np.int64)
            fits = ((self.anchors.labels[anchor][:, None] == rows.labels) == self.same_label) & (
                self.anchors.ids[anchor][:, None] != rows.ids)
            scores = np.where(fits, scores, 2 * _NONE)[at]
            i, j = np.nonzero((scores >= self.floor[search][:, None]) & (scores <= self.ceiling[search][:, None]))
            self._keep(search[i], scores[i, j], rows.ids[j])

    def _keep(self, search: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        search, score, ids = (np.concatenate(pair) for pair in zip(self.found, (search, score, ids)))
        order = np.lexsort((ids, -score, search))
        place = _place(search[order])
        best = order[place < self.k]
        self.found = search[best], score[best], ids[best]
        # A full search only takes what reaches its last place.
        last = order[place == self.k - 1]
        self.floor[search[last]] = score[last]


def _search(rows: DataFrame, anchors: _Rows, same_label: bool, k: int, positives: tuple[np.ndarray, ...] | None,
            percent: tuple[int, int] = (0, 0)) -> DataFrame:
    """Each task's best `k` rows per anchor, or per positive (anchor, id, score) within `percent` of its score."""
    if positives is None:
        anchor = np.arange(len(anchors.ids))
        about = anchor, np.zeros_like(anchor), np.zeros_like(anchor)
        floor, ceiling = np.full(len(anchor), _NONE), np.full(len(anchor), -_NONE)
    else:
        about = anchor, _, score = positives
        low, high = percent
        # Divided first, so that no product leaves 64 bits.
        whole, rest = np.divmod(score, 100)
        floor, ceiling = whole * low - (-rest * low // 100), whole * high + rest * high // 100

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = _Searches(anchors, anchor, floor.copy(), ceiling, same_label, k)
        for batch in batches:
            block = _Rows.of(batch).first_of_equals(k + 1)
            for start in range(0, len(block.ids), ROWS):
                searches.offer(block.take(slice(start, start + ROWS)))
        search, score, ids = searches.found
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (anchors.ids[anchor[search]], search, about[1][search], about[2][search], ids, score)],
            names=["anchor_id", "positive", "positive_id", "positive_score", "id", "score"])

    best = Window.partitionBy("positive").orderBy(F.desc("score"), "id")
    return rows.mapInArrow(run, _HIT).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def prepare(vectors: DataFrame, work: Workspace, scale: int, anchor: Column, id_col: str, vector_col: str,
            label_col: str) -> DataFrame:
    """Land (id, label, vector, norm, angles, anchor): whole-number vectors, ordered by their nearest direction."""
    x = F.col("vector")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
                          F.coalesce(anchor, F.lit(False)).alias("anchor"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & ~bad)
    rows = rows.withColumn("vector", F.transform(x, lambda v: F.floor(v * scale)))
    square = F.aggregate(x, F.lit(0.0), lambda total, v: total + v.cast("double") * v.cast("double"))
    rows = work.land(rows.withColumn("norm", F.sqrt(square)).where(F.col("norm") < 2.0 ** 31), "whole")
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    rows = rows.withColumn("vector", F.concat(x, F.array_repeat(F.lit(0).cast("bigint"), F.lit(max(size, 1)) - F.size(x))))
    picked = rows.where("norm > 0").orderBy(F.xxhash64("id"), "vector").limit(REFERENCES).select("vector").collect()
    directions = np.array([r.vector for r in picked] or [[1] * max(size, 1)], dtype=np.float64).T
    directions /= np.linalg.norm(directions, axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table(batch)
            norm = table["norm"].to_numpy()
            cosines = _matrix(table["vector"]) @ directions / np.maximum(norm, 1e-9)[:, None]
            angles = np.arccos(np.clip(cosines, -1, 1))
            lists = pa.ListArray.from_arrays(np.arange(len(norm) + 1, dtype=np.int32) * angles.shape[1], angles.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "angles"])

    angled = rows.mapInArrow(run, "id bigint, label bigint, anchor boolean, vector array<bigint>, norm double, angles array<double>")
    nearest = F.array_min("angles")
    return work.land(angled.sortWithinPartitions(F.array_position("angles", nearest), nearest), "angled")


def mine(vectors: DataFrame, anchor: Column, *, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95),
         scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its first `positives`, the first `negatives` of another label.

    Components are multiplied by `scale` and rounded down; a score is the inner
    product. Higher scores come first, ties by the smaller id. A positive shares
    the anchor's label. A negative scores from `percent[0]` to `percent[1]` per
    cent of the positive; with a negative score, none does.

    Rows take no part if their id, label or vector is null, if a component is
    null or not finite, or if a norm of 2**31 or more could push scores beyond
    64 bits. Short vectors are filled up with zeros. An id that repeats is never
    its own partner; of such anchors the least label and vector stands, while
    other repeated rows count each. An empty table gives an empty result; other
    columns are ignored. Returns anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.
    """
    work = Workspace(vectors.sparkSession, "hard-negatives")
    rows = prepare(vectors, work, scale, anchor, id_col, vector_col, label_col)
    passes = -(-rows.where("anchor").count() // PASS_ANCHORS)
    if not passes:
        return vectors.sparkSession.createDataFrame([], _RESULT)
    results = []
    for number in range(passes):
        # About PASS_ANCHORS rows, however many there are in all.
        some = rows.where(F.col("anchor") & (F.pmod(F.xxhash64("id"), F.lit(passes)) == number))
        one = some.groupBy("id").agg(F.min(F.struct("label", "vector", "norm", "angles")).alias("of")).select("id", "of.*")
        anchors = _Rows.of(one.toArrow())
        near = _search(rows, anchors, True, positives, None).select("positive", "id", "score").toArrow()
        hits = _search(rows, anchors, False, negatives, tuple(near[c].to_numpy() for c in ("positive", "id", "score")), percent)
        results.append(work.land(hits.select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")), f"pass{number}"))
    return reduce(DataFrame.unionAll, results)
