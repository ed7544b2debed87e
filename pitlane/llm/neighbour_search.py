"""Approximate nearest neighbours by inner product: greedy search of neighbour graphs that NN-descent builds.

Vectors are dealt into shards of bounded size, each with a graph of its own. Rounds of Spark joins bring every node the
lists of its neighbours, and it keeps the best of these neighbours of neighbours. Every query then walks the graph of each
shard, always on from the best nodes seen so far, and the best of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.vectors import best_first, is_finite, matrix, one_per_id
from pitlane.plans.storage import cut_lineage

#: Distinct vectors in a shard, and queries that search one at a time.
SHARD, QUERY_BLOCK = 32768, 2048
#: A node lists its nearest neighbours found so far and some nodes that list it. It starts with the best of START random nodes
#: and asks VIA of those listed in each of ROUNDS rounds.
NEAREST, LISTED_BY, START, VIA, ROUNDS = 20, 6, 512, 8, 4
#: A search keeps its BEAM best nodes and goes on from EXPAND of them at a time until it has gone on from all. It starts from
#: its own vector, if that is in the shard, and ENTRIES random nodes.
BEAM, EXPAND, ENTRIES = 400, 16, 64
_ROWS = 512


def _lifted(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component that makes all equally long, so that the largest product is also the smallest distance."""
    vectors = (vectors / np.abs(vectors).max()).astype(np.float32)
    squares = np.einsum("ij,ij->i", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))])


def _rank_in_group(group: np.ndarray) -> np.ndarray:
    return np.arange(len(group)) - np.searchsorted(group, group)


def _nearest(vectors: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The best of each node's ``found`` nodes, itself and repeats left out; n, the number of nodes, stands for none."""
    n = len(vectors)
    links = np.full((n, NEAREST), n, np.int32)
    for i in range(0, n, _ROWS):
        rows = np.arange(i, min(n, i + _ROWS))
        near = np.sort(found[rows], 1)
        none = (near == rows[:, None]) | (near == n)
        none[:, 1:] |= near[:, 1:] == near[:, :-1]
        score = np.matmul(vectors[np.minimum(near, n - 1)], vectors[rows][:, :, None])[:, :, 0]
        near[none], score[none] = n, -np.inf
        best = np.argpartition(-score, NEAREST - 1, 1)[:, :NEAREST]
        links[rows] = np.take_along_axis(near, best, 1)
    return links


def _with_reverse(links: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Add to each node's list some nodes that list it, picked at random."""
    n = len(links)
    by, listed = np.repeat(np.arange(n), NEAREST), links.ravel()
    order = random.permutation(np.flatnonzero(listed < n))
    order = order[np.argsort(listed[order], kind="stable")]
    place = _rank_in_group(listed[order])
    order, place = order[place < LISTED_BY], place[place < LISTED_BY]
    around = np.full((n, NEAREST + LISTED_BY), n, np.int32)
    around[:, :NEAREST] = links
    around[listed[order], NEAREST + place] = by[order]
    return around


def _improve(step: int) -> Callable:
    """One round for a shard: every node keeps the best of all that it was told of, and picks whom to ask next."""

    def improve(nodes: pa.Table, told: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("node")
        n, shard = len(nodes), nodes["shard"][0].as_py()
        random = np.random.default_rng([crc32(shard.encode()), step])
        if step:
            told = told.sort_by("node")
            owner, lists = told["node"].to_numpy(), matrix(told["around"])
            found = np.full((n, VIA + 1, lists.shape[1]), n, np.int32)
            found[owner, _rank_in_group(owner)] = lists
            found = found.reshape(n, -1)
        else:
            found = random.integers(0, n, (n, START), np.int32)
        around = _with_reverse(_nearest(_lifted(matrix(nodes["embedding"]).astype(np.float64)), found), random)
        ask = np.take_along_axis(around, np.argsort(random.random(around.shape) + (around == n), 1)[:, :VIA], 1)
        ask = np.column_stack([np.arange(n, dtype=np.int32), ask])
        as_lists = lambda rows: pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.int32()))
        return pa.table({"shard": nodes["shard"], "node": nodes["node"], "around": as_lists(around), "ask": as_lists(ask)})

    return improve


def build_graph(nodes: DataFrame) -> DataFrame:
    """NN-descent over ``nodes`` (``shard``, ``node``, ``embedding``): the nodes ``around`` each, by number within the shard."""
    told = nodes.select("shard", "node", F.array().cast("array<int>").alias("around")).limit(0)
    for step in range(ROUNDS + 1):
        improved = nodes.groupBy("shard").cogroup(told.groupBy("shard")).applyInArrow(_improve(step), "shard string, node int, around array<int>, ask array<int>")
        graph = cut_lineage(improved, "neighbour-graph")
        asked = graph.select("shard", "node", F.explode("ask").alias("via"))
        told = asked.join(graph.select("shard", F.col("node").alias("via"), "around"), ["shard", "via"]).select("shard", "node", "around")
    return graph.drop("ask")


def _row_hashes(vectors: np.ndarray) -> np.ndarray:
    odd = np.random.default_rng(0).integers(0, 1 << 63, vectors.shape[1], np.uint64) * np.uint64(2) + np.uint64(1)
    return vectors.astype(np.float64).view(np.uint64) @ odd


def greedy_search(vectors: np.ndarray, around: np.ndarray, queries: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The BEAM best nodes that each query meets on its walk through the graph; n, the number of nodes, stands for none."""
    n, rows = len(vectors), np.arange(len(queries))[:, None]
    around = np.vstack([around, np.full((1, around.shape[1]), n, np.int32)])
    seen = np.zeros((len(queries), n + 1), bool)
    beam, score, done = np.zeros((len(queries), 0), np.int32), np.zeros((len(queries), 0), np.float32), np.zeros((len(queries), 0), bool)
    met = start
    while True:
        met = np.sort(met, 1)
        known = seen[rows, met] | (met == n)
        known[:, 1:] |= met[:, 1:] == met[:, :-1]
        seen[rows, met] = True
        met[known] = n
        query, place = np.nonzero(~known)
        new = np.full(met.shape, -np.inf, np.float32)
        new[query, place] = np.einsum("ij,ij->i", queries[query], vectors[met[query, place]])
        beam, score, done = np.hstack([beam, met]), np.hstack([score, new]), np.hstack([done, known])
        if beam.shape[1] > BEAM:
            best = np.argpartition(-score, BEAM - 1, 1)[:, :BEAM]
            beam, score, done = (np.take_along_axis(x, best, 1) for x in (beam, score, done))
        if done.all():
            return beam
        on = np.argpartition(np.where(done, np.inf, -score), min(EXPAND, beam.shape[1]) - 1, 1)[:, :EXPAND]
        met = np.where(np.take_along_axis(done, on, 1), n, np.take_along_axis(beam, on, 1))
        np.put_along_axis(done, on, True, 1)
        met = around[met].reshape(len(queries), -1)


def _search(most: int) -> Callable:
    def search(nodes: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query_id": [np.zeros(0, np.int64)], "node": [np.zeros(0, np.int32)], "score": [np.zeros(0)]}
        if len(nodes) and len(queries):
            nodes = nodes.sort_by("node")
            exact, wanted, ids = matrix(nodes["embedding"]).astype(np.float64), matrix(queries["embedding"]).astype(np.float64), queries["vec_id"].to_numpy()
            vectors, around, scale = (exact / np.abs(exact).max()).astype(np.float32), matrix(nodes["around"]), np.abs(wanted).max(1, keepdims=True)
            hashes = _row_hashes(exact)
            order = np.argsort(hashes)
            own = order[np.minimum(np.searchsorted(hashes[order], _row_hashes(wanted)), len(order) - 1)]
            entries = np.random.default_rng(len(nodes)).integers(0, len(nodes), ENTRIES)
            start = np.column_stack([own, np.tile(entries, (len(own), 1))]).astype(np.int32)
            beam = greedy_search(vectors, around, (wanted / scale).astype(np.float32), start)
            for i in range(0, len(ids), _ROWS):
                near = beam[i : i + _ROWS]
                score = np.matmul(exact[np.minimum(near, len(exact) - 1)], wanted[i : i + _ROWS, :, None])[:, :, 0]
                score[near == len(exact)] = -np.inf
                edge = -np.sort(-score, 1)[:, min(most, score.shape[1]) - 1]
                row, column = np.nonzero((score >= edge[:, None]) & (near < len(exact)))
                for name, values in (("query_id", ids[i + row]), ("node", near[row, column]), ("score", score[row, column])):
                    found[name].append(values)
        shard = nodes["shard"][0].as_py() if len(nodes) else ""
        found = {name: np.concatenate(parts) for name, parts in found.items()}
        return pa.table({"shard": pa.array([shard] * len(found["node"]), pa.string()), **found})

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """For each query the ``most`` vectors with the largest inner product that the search finds: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. Scores are exact, in double precision; the nearest comes first,
    ties by the smaller id. A query never finds its own id. Vectors that are NULL, empty or zero, or hold a NULL or non-finite component, take no part,
    nor do rows without an id; those that share an id count as one. Only vectors of the same length meet. Equal vectors are one
    node of the graph, which stands for their smallest ids. A query that meets no other vector gives no row.
    """

    def usable(rows: DataFrame) -> DataFrame:
        return one_per_id(rows.where(is_finite("embedding") & F.exists("embedding", lambda x: x != 0)), "embedding")

    ids = best_first(usable(vectors).withColumn("score", F.lit(0)), ["embedding"], most + 1)
    distinct = cut_lineage(ids.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    shards = distinct.groupBy(F.size("embedding").alias("length")).agg(F.ceil(F.count("*") / SHARD).alias("shards"))
    name = lambda number: F.concat_ws("-", "length", number)
    dealt = distinct.withColumn("length", F.size("embedding")).join(shards, "length").withColumn("shard", name(F.pmod(F.xxhash64("embedding"), "shards")))
    numbered = dealt.groupBy("shard").applyInArrow(_number, f"shard string, node int, ids array<long>, embedding {distinct.schema['embedding'].dataType.simpleString()}")
    nodes = cut_lineage(numbered, "graph-nodes")
    graph = build_graph(nodes.select("shard", "node", "embedding"))

    asked = cut_lineage(usable(queries), "queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.withColumns({"length": F.size("embedding"), "block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")})
    asked = asked.join(shards, "length").withColumn("shard", F.explode(F.transform(F.sequence(F.lit(0), F.col("shards") - 1), name)))
    searched = nodes.drop("ids").join(graph, ["shard", "node"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = searched.groupBy("shard", "block").cogroup(asked.select("vec_id", "embedding", "shard", "block").groupBy("shard", "block")).applyInArrow(
        _search(most + 1), "shard string, query_id long, node int, score double"
    )
    named = found.join(nodes.select("shard", "node", "ids"), ["shard", "node"]).select("query_id", "score", F.explode("ids").alias("vec_id"))
    return best_first(named.where("vec_id != query_id"), ["query_id"], most).select("query_id", "rank", "vec_id", "score")


def _number(shard: pa.Table) -> pa.Table:
    """Number the nodes of a shard in the order of their smallest ids."""
    first = [i[0] for i in shard["ids"].to_pylist()]
    node = np.argsort(np.argsort(first, kind="stable"), kind="stable").astype(np.int32)
    return pa.table({"shard": shard["shard"], "node": node, "ids": shard["ids"], "embedding": shard["embedding"]})
