"""Connected components of links between rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.plans.storage import cut_lineage


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 and links a-b that fit into memory: the smallest node that each can reach."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node of ``links`` (``a``, ``b``) but the smallest ones.

    Alternates two steps until nothing changes: each node hands its smallest neighbour to its larger
    neighbours, then to its smaller ones. A component of n nodes takes about log n rounds. Only minima
    are gathered per node, so a node with very many links is no burden; each round is written to the shared
    checkpoint folder.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    state = None
    while True:
        links = cut_lineage(links, "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        links = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        handed = links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = handed.union(low).where("a != b").distinct()
