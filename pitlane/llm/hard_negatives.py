"""Mining hard negatives: vectors of another label that an anchor scores nearly as high as one of its positives.

Scores are exact integer inner products, computed by Kronecker packing. Biased so that none is negative, the same component
of several vectors goes into separate bit fields of one wide integer. Multiplying that by the anchor's component and adding
up over the components gives all their scores at once, each in its own field. The wide integers live in doubles, which
are exact up to 2 ** 53, so that one matrix product serves many anchors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.vectors import best_first, is_finite, matrix, one_per_id
from pitlane.plans.storage import cut_lineage

#: Anchors and vectors that meet in one task, and scores held at once.
ANCHOR_BLOCK, VECTOR_BLOCK, SCORES = 4096, 32768, 1 << 22
#: Larger components count as this, so that every score fits into 64 bits (up to 1,024 components).
LARGEST = 1 << 26
_EXACT_BITS = 53


def packed_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` with those of ``b``; both hold integers from 0 on."""
    width = int(a.shape[1] * int(a.max()) * int(b.max())).bit_length() or 1
    fields = _EXACT_BITS // width
    if not fields:  # too wide even for one field: split the larger numbers in halves
        if b.max() > a.max():
            return packed_products(b, a).T
        half = int(a.max()).bit_length() // 2
        return (packed_products(a >> half, b) << half) + packed_products(a & ((1 << half) - 1), b)
    rows = -(-len(b) // fields)
    packed = np.zeros((rows, b.shape[1]), np.int64)
    for field in range(fields):
        part = b[field * rows : (field + 1) * rows]
        packed[: len(part)] += part << (width * field)
    wide = (a.astype(np.float64) @ packed.T.astype(np.float64)).astype(np.int64)
    return np.concatenate([(wide >> (width * field)) & ((1 << width) - 1) for field in range(fields)], 1)[:, : len(b)]


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer rows of either sign: packed with a bias, which is then taken out again."""
    a, b = a.astype(np.int64), b.astype(np.int64)
    low_a, low_b = int(a.min()), int(b.min())
    a, b = a - low_a, b - low_b
    return packed_products(a, b) + low_b * a.sum(1)[:, None] + low_a * b.sum(1) + a.shape[1] * low_a * low_b


def _first(group: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Positions of each group's first ``most`` entries: highest score first, ties by the smaller id."""
    order = np.lexsort((ids, -score, group))
    group = group[order]
    return order[np.arange(len(order)) - np.searchsorted(group, group) < most]


def _scan(anchors: pa.Table, vectors: pa.Table, pick: Callable) -> pa.Table:
    """Score a block of anchors against a block of vectors, some anchors at a time; ``pick`` returns columns of found pairs."""
    if not len(anchors) or not len(vectors):
        return None
    a, b, ids, label = matrix(anchors["parts"]), matrix(vectors["parts"]), vectors["vec_id"].to_numpy(), vectors["label"].to_numpy()
    step = max(1, SCORES // len(b))
    return [pick(anchors.slice(i, step), exact_scores(a[i : i + step], b), ids, label) for i in range(0, len(a), step)]


def _table(schema: list[str], found: list | None) -> pa.Table:
    columns = zip(*found) if found else [[np.zeros(0, np.int64)]] * len(schema)
    return pa.table({name: np.concatenate(parts) for name, parts in zip(schema, columns)})


def _find_positives(most: int) -> Callable:
    def pick(anchors: pa.Table, scores: np.ndarray, ids: np.ndarray, label: np.ndarray) -> tuple:
        own = anchors["vec_id"].to_numpy()
        few = min(most, len(ids) - 1)  # one more than wanted, as the anchor itself may be among them
        edge = np.partition(scores, len(ids) - 1 - few, axis=1)[:, len(ids) - 1 - few]
        row, column = np.nonzero((scores >= edge[:, None]) & (own[:, None] != ids))
        best = _first(row, scores[row, column], ids[column], most)
        row, column = row[best], column[best]
        return own[row], ids[column], scores[row, column]

    return lambda anchors, vectors: _table(["anchor_id", "vec_id", "score"], _scan(anchors, vectors, pick))


def _find_negatives(most: int, percent: int) -> Callable:
    def pick(anchors: pa.Table, scores: np.ndarray, ids: np.ndarray, label: np.ndarray) -> tuple:
        own, own_label = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        lists = anchors["positives"].combine_chunks()
        owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        positive, high = (lists.flatten().field(name).to_numpy() for name in ("vec_id", "score"))
        hundreds, rest = np.divmod(high, 100)
        low = high - hundreds * (100 - percent) - rest * (100 - percent) // 100  # the least n with 100 * n >= percent * high
        least = np.full(len(own), np.iinfo(np.int64).max)
        np.minimum.at(least, owner, low)
        row, column = np.nonzero((scores >= least[:, None]) & (own_label[:, None] != label))
        score, at = scores[row, column], np.searchsorted(row, np.arange(len(own) + 1))
        pairs, entries = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, anchor in enumerate(owner):
            mine = np.arange(at[anchor], at[anchor + 1])
            mine = mine[(score[mine] >= low[i]) & (score[mine] <= high[i])]
            mine = mine[np.lexsort((ids[column[mine]], -score[mine]))[:most]]
            pairs.append(np.full(len(mine), i))
            entries.append(mine)
        pairs, entries = np.concatenate(pairs), np.concatenate(entries)
        return own[owner[pairs]], positive[pairs], high[pairs], ids[column[entries]], score[entries]

    return lambda anchors, vectors: _table(["anchor_id", "positive_id", "positive_score", "vec_id", "score"], _scan(anchors, vectors, pick))


def _meet(anchors: DataFrame, vectors: DataFrame, keys: list[str], blocks: tuple[int, int], find: Callable, schema: str) -> DataFrame:
    """Bring every block of anchors together with every block of vectors that has the same ``keys``."""
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumns({"i": block(blocks[0]), "j": every(blocks[1])}).groupBy(*keys, "i", "j")
    right = vectors.withColumns({"j": block(blocks[1]), "i": every(blocks[0])}).groupBy(*keys, "i", "j")
    return left.cogroup(right).applyInArrow(find, schema)


def mine_hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    Both tables have ``vec_id``, ``embedding`` and ``label``; other columns are ignored. A component x counts as ``floor(scale * x)``, and a
    score is an integer inner product. An anchor's positives are the best-scored other vectors of its label. Negatives have another
    label and ``percent`` to 100 % of the positive's score, so a positive with a score below 0 has none. Higher scores come first, ties by the
    smaller id. An anchor without positives, or a positive without negatives, gives no row.

    Rows without id, label or vector take no part, nor do empty vectors and those with a component that is NULL or not finite. Vectors of
    different lengths never meet. Rows that share an id count as one. Anchors meet all vectors in blocks of bounded size, so a
    label of any size is spread over tasks.
    """

    def prepared(rows: DataFrame) -> DataFrame:
        parts = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
        sound = rows.where(F.col("label").isNotNull() & is_finite("embedding")).select("vec_id", F.xxhash64("label").alias("label"), parts.alias("parts"))
        return cut_lineage(one_per_id(sound, "label", "parts").withColumn("length", F.size("parts")), "scored-vectors")

    anchors, vectors = prepared(anchors), prepared(vectors)
    blocks = max(1, -(-anchors.count() // ANCHOR_BLOCK)), max(1, -(-vectors.count() // VECTOR_BLOCK))
    same_label = _meet(anchors, vectors, ["length", "label"], blocks, _find_positives(positives), "anchor_id long, vec_id long, score long")
    chosen = best_first(same_label, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    schema = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
    near = _meet(anchors.join(cut_lineage(chosen, "positives"), "vec_id"), vectors, ["length"], blocks, _find_negatives(negatives, percent), schema)
    return best_first(near, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
