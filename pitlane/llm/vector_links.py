"""Linking near-duplicate embeddings: an exact range join in the metric space of angles.

Pivots partition the vectors into cells. By the triangle inequality, a vector can have a neighbour in
another pivot's cell only if it is nearly as close to that pivot as to its own, and then it also visits that
cell. Every cell is joined on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.components import connected_components, local_components
from pitlane.plans.storage import cut_lineage

#: Vectors per pivot, until there are MOST_PIVOTS; larger cells are joined in blocks of BLOCK vectors.
PER_PIVOT, MOST_PIVOTS, BLOCK = 2048, 4096, 4096
_ROWS = 512


def _units(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)
    return flat / np.sqrt((flat * flat).sum(1, keepdims=True))


def _assign(pivots: dict[tuple, np.ndarray], reach: float):
    """Adds each vector's home pivot, and the pivots whose cells it visits, its home among them."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = pa.table({"label": batch["label"], "size": batch["size"]}).to_pandas()
            for (label, size), rows in kinds.groupby(["label", "size"]).indices.items():
                part = batch.take(pa.array(rows))
                home, cells, ends = np.zeros(len(rows), np.int32), np.zeros(len(rows), np.int32), np.arange(len(rows) + 1)
                if (label, size) in pivots:
                    angle = np.arccos(np.clip(_units(part["embedding"]) @ pivots[label, size].T, -1, 1))
                    home = angle.argmin(1).astype(np.int32)
                    row, cells = np.nonzero(angle <= angle.min(1, keepdims=True) + 2 * reach + 1e-6)
                    ends = np.searchsorted(row, np.arange(len(rows) + 1))
                visits = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(cells.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(home), visits], [*part.schema.names, "home", "visits"])

    return assign


def _join(threshold: float):
    """Counts, for each home vector of a block, the vectors linked to it, and gives every linked vector a root."""

    def join(cell: pa.Table) -> pa.Table:
        home = cell["at_home"].to_numpy()
        ids, weight = cell["set_id"].to_numpy(), cell["weight"].to_numpy()
        units = _units(cell["embedding"].combine_chunks())
        homes, others = np.flatnonzero(home), np.flatnonzero(~home)
        links, a, b = np.zeros(len(homes), np.int64), [], []
        for i in range(0, len(others), _ROWS):
            rows = others[i : i + _ROWS]
            near = (units[rows] @ units[homes].T >= threshold) & (ids[rows][:, None] != ids[homes])
            links += weight[rows] @ near
            row, column = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
            if len(row):
                near, label, last = near[np.ix_(row, column)], np.arange(len(column)), None
                while last is None or (last != label).any():
                    last, reached = label, np.where(near, label, len(column)).min(1)
                    label = np.where(near, reached[:, None], len(column)).min(0)
                a += [rows[row], homes[column]]
                b += [homes[column[reached]], homes[column[label]]]
        known, place = np.unique(ids, return_inverse=True)
        a, b = (place[np.concatenate(x)] if x else np.zeros(0, np.int64) for x in (a, b))
        root = local_components(len(known), a, b)
        count = np.zeros(len(known), np.int64)
        count[place[homes]] = links
        said = np.flatnonzero((count > 0) | (root != np.arange(len(known))))
        return pa.table({"set_id": known[said], "links": count[said], "root": known[root[said]]})

    return join


def link_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Per row of ``vectors`` (``vec_id``, ``embedding``, ``label``): its links and component.

    Vectors link where their labels are equal and not NULL, their lengths are equal, and their cosine in double
    precision is at least ``threshold``. ``n_links`` counts the other vectors linked directly; ``component_id`` is the
    smallest ``vec_id`` that links reach; ``kept`` marks the vector with that id. Vectors that are NULL, empty or zero,
    or hold NULL or non-finite components, link with nothing. Equal vectors are compared once and counted by number.

    At most about MOST_PIVOTS vectors, picked by hash, reach the driver.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & sound)
    sets = cut_lineage(
        usable.groupBy("label", "embedding").agg(F.min(F.col("vec_id").cast("long")).alias("set_id"), F.count("*").alias("weight")).withColumn("size", F.size("embedding")), "vector-sets"
    )
    per_pivot = max(PER_PIVOT, -(-sets.count() // MOST_PIVOTS))
    pivots: dict[tuple, list] = {}
    for r in sets.where(F.pmod(F.xxhash64("set_id"), F.lit(per_pivot)) == 0).select("label", "size", "embedding").toLocalIterator():
        pivots.setdefault((r["label"], r["size"]), []).append(r["embedding"])
    units = {k: _units(pa.array(v, pa.list_(pa.float64()))) for k, v in pivots.items()}

    schema = f"label {sets.schema['label'].dataType.simpleString()}, embedding {sets.schema['embedding'].dataType.simpleString()}, set_id long, weight long, size int, home int, visits array<int>"
    placed = cut_lineage(sets.mapInArrow(_assign(units, float(np.arccos(threshold))), schema), "vector-cells")
    cell = ["label", "size", "cell"]
    visits = placed.withColumn("cell", F.explode("visits"))
    blocks = lambda n: F.ceil(F.count_if(n) / BLOCK).cast("int")
    sizes = visits.groupBy(*cell).agg(blocks(F.col("home") == F.col("cell")).alias("home_blocks"), blocks(F.lit(True)).alias("blocks"))
    visits = visits.join(sizes, cell).where("home_blocks > 0")
    place = lambda n: F.pmod(F.xxhash64("set_id"), F.col(n)).cast("int")
    row = ["set_id", "weight", "embedding", *cell]
    guests = visits.select(*row, F.lit(False).alias("at_home"), F.explode(F.sequence(F.lit(0), F.col("home_blocks") - 1)).alias("i"), place("blocks").alias("j"))
    hosts = visits.where("home = cell").select(*row, F.lit(True).alias("at_home"), place("home_blocks").alias("i"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"))
    found = cut_lineage(guests.union(hosts).groupBy(*cell, "i", "j").applyInArrow(_join(threshold), "set_id long, links long, root long"), "vector-links")

    components = connected_components(found.select(F.col("set_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "set_id")
    classes = (
        sets.join(found.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left").join(components, "set_id", "left")
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "set_id").alias("component_id"))
    )
    linked = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding").join(classes, ["label", "embedding"], "left")
    component = F.coalesce("component_id", "vec_id")
    return linked.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
