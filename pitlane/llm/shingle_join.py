"""Joining documents whose sets of word shingles have a high Jaccard similarity.

Signature trees do the comparing: every node holds the OR of its documents' token bitmaps and the range of
their sizes, and joining a tree with itself leaves out a pair of nodes as soon as its largest possible overlap
is too small. The trees are used twice. First over short sketches, in cells of documents with a small shingle
hash in common; that puts documents with promising partners into groups. Then over the whole sets, once per
group, which decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.components import connected_components, local_components
from pitlane.llm.words import distinct, find_words, hash_spans, pieces, shingles
from pitlane.plans.storage import cut_lineage

#: Smallest shingle hashes that name a document's cells, and those that make its sketch. Of the k smallest hashes of
#: the union of two sets, each is shared with a chance of their similarity s. A pair at the limit thus misses all cells
#: with a chance of (1 - s) ** 16, and has fewer than SKETCH_SHARED of 32 in common about as rarely.
CELL_HASHES, SKETCH = 16, 32
#: A cell or group with more documents or shingles is split into blocks.
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 2_000_000
#: One in so many sets of a block visits all blocks of its cell.
VISITORS = 32
_FAN_OUT = 8
_PAIR_BYTES = 1 << 24


@dataclass(frozen=True)
class Jaccard:
    """Link documents whose shingles of ``width`` words have ``100 * intersection >= percent * union``."""

    width: int = 5
    percent: int = 80

    def overlap(self, sizes: np.ndarray) -> np.ndarray:
        """The least intersection of two sets whose sizes add up to this."""
        return -(-self.percent * sizes // (100 + self.percent))

    def sketch_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """The least number of hashes that two sketches share; a linked pair shares fewer once in 10 ** 10 times."""
        shared, missed = 0, 0.0
        while (missed := missed + comb(SKETCH, shared) * (self.percent / 100) ** shared * (1 - self.percent / 100) ** (SKETCH - shared)) < 1e-10:
            shared += 1
        return np.minimum(shared, self.overlap(sizes))


def _sets(column: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows from, to; their sorted distinct shingle hashes; where each row's begin, and the end."""
    for row, to, texts in pieces(column):
        words = find_words(texts)
        hashes = hash_spans(texts.data, words.start, words.end, lower=True)
        yield row, to, *distinct(*shingles(hashes, words.first, width))


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    running = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=running[1:])
    return (running[at[1:]] - running[at[:-1]]).view(np.int64)


def _lists(values: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values.view(np.int64)))


def _row_id() -> Column:
    """Names a row by its id and text, as an id may be NULL or stand for several texts."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def shingle_profiles(docs: DataFrame, width: int) -> DataFrame:
    """Per document its number of distinct shingles, a fingerprint of their set, and its smallest hashes."""

    def smallest(values: np.ndarray, at: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        few = np.minimum(np.diff(at), most)
        ends = np.concatenate([[0], np.cumsum(few)])
        return values[np.arange(ends[-1]) + np.repeat(at[:-1] - ends[:-1], few)], ends

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, to, values, at in _sets(batch["text"], width):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][row:to], batch["row_id"][row:to], pa.array(np.diff(at)), pa.array(_sums(values, at)), pa.array(_sums(values * values, at)), _lists(*smallest(values, at, SKETCH))],
                    ["doc_id", "row_id", "n_shingles", "print_a", "print_b", "sketch"],
                )

    return docs.select(F.col("doc_id").cast("long"), _row_id().alias("row_id"), "text").mapInArrow(profile, "doc_id long, row_id long, n_shingles long, print_a long, print_b long, sketch array<long>")


def similar(values: np.ndarray, at: np.ndarray, sizes: np.ndarray, side: np.ndarray, rule: Jaccard, needed: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of token lists (positions) with enough tokens in common, found by joining a signature tree with itself.

    ``sizes`` are those of the sets that the lists stand for; ``needed`` says how many tokens a pair must share, by the sum
    of its sizes. Lists of side 0 and 1 pair with each other only, lists of side 2 with all.
    """
    order = np.argsort(values[np.minimum(at[:-1], len(values) - 1)], kind="stable")
    tokens, token, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1
    width = max(1, int(shared[-1]) + 1)
    bitmaps = np.zeros((len(order), -(-width // 64)), np.uint64)
    row = np.zeros(bitmaps.shape[1] * 64, np.uint8)
    for place, i in enumerate(order):
        own = token[at[i] : at[i + 1]]
        own = shared[own[times[own] > 1]]
        row[own] = 1
        bitmaps[place] = np.packbits(row).view(np.uint64)
        row[own] = 0
    levels = [(bitmaps, sizes[order], sizes[order])]
    while len(levels[-1][0]) > _FAN_OUT:
        bits, low, high = levels[-1]
        first = np.arange(0, len(bits), _FAN_OUT)
        levels.append((np.bitwise_or.reduceat(bits, first), np.minimum.reduceat(low, first), np.maximum.reduceat(high, first)))

    a, b = np.triu_indices(len(levels[-1][0]))
    for depth in range(len(levels) - 1, -1, -1):
        bits, low, high = levels[depth]
        if not depth:
            own = side[order]
            fits = (a != b) & ((own[a] != own[b]) | (own[a] == 2))
            a, b = a[fits], b[fits]
        fits = (100 * high[a] >= rule.percent * low[b]) & (100 * high[b] >= rule.percent * low[a])
        a, b = a[fits], b[fits]
        step = max(1, _PAIR_BYTES // (8 * bits.shape[1]))
        overlap = [np.bitwise_count(bits[a[i : i + step]] & bits[b[i : i + step]]).sum(1, dtype=np.int64) for i in range(0, len(a), step)]
        overlap = np.concatenate(overlap) if overlap else np.zeros(0, np.int64)
        near = np.minimum(overlap, np.minimum(high[a], high[b])) >= needed(low[a] + low[b])
        a, b = a[near], b[near]
        if depth:
            below = len(levels[depth - 1][0])
            i, j = np.divmod(np.arange(_FAN_OUT * _FAN_OUT), _FAN_OUT)
            a, b = (a[:, None] * _FAN_OUT + i).ravel(), (b[:, None] * _FAN_OUT + j).ravel()
            there = (a <= b) & (b < below)
            a, b = a[there], b[there]
    return order[a], order[b]


def _tokens(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = column.combine_chunks()
    at = lists.offsets.to_numpy()
    return lists.values.to_numpy()[at[0] : at[-1]], at - at[0]


def _join(tokens: str, rule: Jaccard, needed: Callable[[np.ndarray], np.ndarray]) -> Callable[[pa.Table], pa.Table]:
    """Joins the sets of one block: links (``a``, ``b``) between components that connect all that its similar pairs connect."""

    def join(block: pa.Table) -> pa.Table:
        known, side = block["known"].to_numpy(), block["side"].to_numpy()
        a, b = similar(*_tokens(block[tokens]), block["n_shingles"].to_numpy(), side, rule, needed)
        ids, place = np.unique(known, return_inverse=True)  # sorted, so that the root of a component is its smallest id
        root = local_components(len(ids), place[a], place[b])
        linked = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    return join


def _join_blocks(members: DataFrame, cell: list[str], tokens: str, attach: Callable[[DataFrame], DataFrame], rule: Jaccard, needed: Callable[[np.ndarray], np.ndarray], split: bool) -> DataFrame:
    """Join each cell's ``members`` with each other; ``blocks`` says into how many blocks their cell is split, ``split`` whether any is.

    First every block is joined with itself and a few sets that visit all blocks of their cell, which connects the blocks of a large group of near
    copies. Then only sets outside their cell's largest component visit the other blocks, as connected sets need no comparison. So
    links and copies grow in proportion to such a group. ``attach`` adds ``n_shingles`` and ``tokens`` to rows that name sets.
    """

    def meet(placed: DataFrame) -> DataFrame:
        rows = attach(placed.select("set_id", *cell, "known", "visits")).select("n_shingles", tokens, *cell, "known", F.explode("visits").alias("visit"))
        rows = rows.select("n_shingles", tokens, *cell, "known", "visit.*")
        return cut_lineage(rows.groupBy(*cell, "block", "guests").applyInArrow(_join(tokens, rule, needed), "a long, b long"), "block-links")

    spread = lambda seed, n: F.pmod(F.xxhash64("set_id", F.lit(seed)), F.col(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    visit = lambda block, guests, side: F.struct(block.alias("block"), guests.alias("guests"), F.lit(side).alias("side"))
    home = spread(0, "blocks")
    is_visitor = F.pmod(F.xxhash64("set_id", F.lit(1)), VISITORS * F.col("blocks")) == 0
    visits = F.transform(F.when(is_visitor, every("blocks")).otherwise(F.array(home)), lambda block: visit(block, F.lit(0), 2))
    links = meet(members.withColumns({"known": F.col("set_id"), "visits": visits}))
    if not split:
        return links

    links = connected_components(links).select(F.col("node").alias("a"), F.col("component").alias("b"))
    large = members.where("blocks > 1").join(links.select(F.col("a").alias("set_id"), "b"), "set_id", "left").withColumn("known", F.coalesce("b", "set_id")).drop("b")
    counts = large.groupBy(*cell, "blocks", "known").agg(F.count("*").alias("n"))
    outside = F.ceil(F.max("blocks") * (1 - F.max("n") / F.sum("n"))).cast("int")
    largest = counts.groupBy(*cell).agg(F.max_by("known", F.struct("n", "known")).alias("largest"), outside.alias("guest_blocks")).where("guest_blocks > 0")
    hosts = F.transform(every("guest_blocks"), lambda guests: visit(home, guests, 0))
    guests = F.transform(every("blocks"), lambda block: visit(block, spread(2, "guest_blocks"), 1))
    visits = F.when(F.col("known") == F.col("largest"), hosts).otherwise(F.concat(hosts, guests))
    return links.union(meet(large.join(largest, cell).withColumn("visits", visits)))


def promising_groups(sets: DataFrame, rule: Jaccard) -> DataFrame:
    """``set_id`` and ``component`` of the sets whose sketches resemble another's; similar sets are in one component.

    Two similar sets are in the same class of size or in neighbouring ones, so each set enters its own class and the
    next. Cells with the same members are joined once.
    """
    size_class = F.floor(F.log(F.col("n_shingles").cast("double")) / float(-np.log(rule.percent / 100 - 1e-6))).cast("int")
    entries = sets.select("set_id", F.explode(F.slice("sketch", 1, CELL_HASHES)).alias("hash"), size_class.alias("own")).select(
        "set_id", "hash", "own", F.explode(F.array(F.col("own"), F.col("own") + 1)).alias("size_class")
    )
    cells = cut_lineage(
        entries.groupBy("hash", "size_class")
        .agg(F.count("*").alias("n_sets"), F.bit_xor(F.xxhash64("set_id")).alias("members"), F.max("own").alias("largest"))
        .where("n_sets > 1 and largest = size_class")
        .groupBy("n_sets", "members").agg(F.min(F.struct("hash", "size_class")).alias("cell"))
        .select("cell.*", F.ceil(F.col("n_sets") / BLOCK_DOCS).cast("int").alias("blocks")),
        "cells",
    )
    # Written, as cells of several blocks read them again.
    members = cut_lineage(entries.join(cells, ["hash", "size_class"]).select("set_id", "hash", "size_class", "blocks"), "cell-members")
    attach = lambda rows: rows.join(sets.select("set_id", "n_shingles", "sketch"), "set_id")
    links = _join_blocks(members, ["hash", "size_class"], "sketch", attach, rule, rule.sketch_overlap, not cells.where("blocks > 1").isEmpty())
    links = connected_components(links)
    return links.select(F.col("node").alias("set_id"), "component").union(links.select("component", "component").distinct())


def similar_sets(docs: DataFrame, sets: DataFrame, rule: Jaccard) -> DataFrame:
    """Links (``a``, ``b``) between distinct sets that connect all sets connected by similar pairs."""
    carried = ["set_id", "component", "known", "visits"]

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, to, values, at in _sets(batch["text"], rule.width):
                same = pa.array(_sums(values, at) == batch["print_a"][row:to].to_numpy())
                yield pa.RecordBatch.from_arrays([*(batch[n][row:to] for n in carried), pa.array(np.diff(at)), _lists(values, at)], [*carried, "n_shingles", "shingles"]).filter(same)

    def attach(rows: DataFrame) -> DataFrame:
        named = docs.select(_row_id().alias("set_id"), "text").join(rows.join(sets.select("set_id", "print_a"), "set_id"), "set_id").dropDuplicates(["set_id"])
        schema = "set_id long, component long, known long, visits array<struct<block int, guests int, side int>>, n_shingles long, shingles array<long>"
        return named.mapInArrow(profile, schema)

    groups = promising_groups(sets, rule).join(sets.select("set_id", "n_shingles"), "set_id")
    blocks = groups.groupBy("component").agg(F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = cut_lineage(groups.join(blocks, "component").select("set_id", "component", "blocks"), "groups")
    return _join_blocks(members, ["component"], "shingles", attach, rule, rule.overlap, not members.where("blocks > 1").isEmpty())


_PRINTS = ["n_shingles", "print_a", "print_b"]


def _leaders(docs: DataFrame, profiles: DataFrame, rule: Jaccard) -> DataFrame:
    """For each distinct set of shingles the ``leader`` of its group: the row with the smallest id, one without an id only if all are."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id"))
    sets = cut_lineage(
        profiles.where("n_shingles > 0").groupBy(*_PRINTS).agg(first.alias("first"), F.first("sketch").alias("sketch")).withColumn("set_id", F.col("first.row_id")), "shingle-sets"
    )
    nodes = connected_components(similar_sets(docs, sets, rule))
    members = nodes.union(nodes.select("component", "component").distinct()).withColumnRenamed("node", "set_id").join(sets.select("set_id", "first"), "set_id")
    led = members.join(members.groupBy("component").agg(F.min("first").alias("leader")), "component").select("set_id", "leader")
    return sets.join(led, "set_id", "left").select(*_PRINTS, F.coalesce("leader", "first").alias("leader"))


def near_duplicates(docs: DataFrame, rule: Jaccard = Jaccard()) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links reach from it.

    Words are lower-cased (A to Z) runs without white space; a document with fewer words than a shingle has all of
    them as its one shingle. NULL, empty and blank texts have no shingles and link with nothing. Equal sets are
    compared once; repeated rows stay. Rows without an id link too, and texts that share an id are compared each on
    its own. All pairs above the similarity are found, up to a chance of 10 ** -10 per pair; none below it links.
    """
    profiles = cut_lineage(shingle_profiles(docs, rule.width), "shingle-profiles")
    leaders = _leaders(docs, profiles, rule)
    return profiles.join(leaders, _PRINTS, "left").select("doc_id", "n_shingles", F.coalesce("leader.doc_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, rule: Jaccard = Jaccard()) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id; repeated rows go too.

    Groups are made by text alone: a row without an id, or with the id of another text, goes only if its group keeps
    another row. Documents without words are in no group and stay. Further columns may have any name.
    """
    profiles = cut_lineage(shingle_profiles(docs, rule.width), "shingle-profiles")
    kept = _leaders(docs, profiles, rule).select(F.col("leader.row_id").alias("row_id")).distinct()
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    with_words = docs.where(has_words).select(_row_id().alias("row_id"), F.struct("*").alias("doc")).join(kept, "row_id", "left_semi").dropDuplicates(["row_id"])
    return with_words.select("doc.*").union(docs.where(~has_words))
