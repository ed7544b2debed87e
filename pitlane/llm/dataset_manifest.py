"""A Merkle manifest of a dataset: one root digest that proves every document, with a short proof for each.

Each group of documents (a source) has a tree of its own, with leaves in the order of their ids; the roots of the groups are the
leaves of the top tree. No documents are sorted for that. The ids of a group form a bitmap, whose words are merged across
tasks, with running counts of the bits before every word: an id's place is the rank of its bit. Places then address
slots of bounded arrays, each of which is reduced by several levels at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.plans.storage import cut_lineage

#: Nodes that are hashed together, and how many levels one pass reduces; a slot array holds FAN_IN ** LEVELS nodes.
FAN_IN, LEVELS = 3, 6
SLOTS = FAN_IN**LEVELS
#: Words of a bitmap are counted in directories of 2 ** DIRECTORY entries, which are counted in directories in turn.
DIRECTORY = 20
#: Stands for a document's own digest in the steps of its proof.
OWN = "*"
DOCUMENT = ("doc_id", "source", "lang", "n_chars", "text")


def digest_row(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's values, each with its length in bytes before it; ``-`` stands for NULL."""
    values = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def _places(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``place`` among those of its ``tree`` by ``id``, from 0: the rank of its bit in the tree's bitmap.

    Where ids repeat, those within one word of the bitmap are numbered by id and digest instead.
    """
    leaves = leaves.withColumn("word", F.shiftright("id", 6))
    bit = F.col("id").bitwiseAND(F.lit(63)).cast("int")
    words = cut_lineage(
        leaves.groupBy("tree", "word").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"), F.count("*").alias("n")), "id-bitmaps"
    )
    ranked = words.withColumn("before", F.lit(0).cast("long"))
    for shift in range(0, 58, DIRECTORY):  # a word's number has 58 bits; the last directory holds all signs
        entry = F.shiftright("word", shift)
        directory = F.shiftright("entry", DIRECTORY) if shift + DIRECTORY < 58 else F.lit(0)
        earlier = Window.partitionBy("tree", directory).orderBy("entry").rowsBetween(Window.unboundedPreceding, -1)
        counts = words.groupBy("tree", entry.alias("entry")).agg(F.sum("n").alias("n")).select("tree", "entry", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
        ranked = ranked.withColumn("entry", entry).join(counts, ["tree", "entry"]).withColumn("before", F.col("before") + F.col("earlier")).drop("entry", "earlier")
    found = leaves.join(ranked, ["tree", "word"])
    below = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))
    unique = F.col("n") == F.bit_count("bits")
    within = Window.partitionBy("tree", "word").orderBy("id", "digest")
    by_bit = found.where(unique).withColumn("place", F.col("before") + F.bit_count(F.col("bits").bitwiseAND(below)))
    return by_bit.union(found.where(~unique).withColumn("place", F.col("before") + F.row_number().over(within) - 1)).drop("word", "bits", "n", "before")


def _slot_arrays(nodes: DataFrame) -> DataFrame:
    """One row per SLOTS consecutive nodes of a tree: ``level0`` (their digests), the levels above it, and their ``keys``.

    ``nodes`` has ``tree``, ``size`` (its number of nodes), ``place``, ``digest`` and ``key``. Only a tree that fits into one array stops
    at a single node; others go on for all LEVELS.
    """
    slot = F.struct(F.pmod("place", F.lit(SLOTS)).alias("slot"), "digest", "key")
    rows = nodes.groupBy("tree", "size", F.floor(F.col("place") / SLOTS).alias("chunk")).agg(F.sort_array(F.collect_list(slot)).alias("slots"))
    rows = rows.select("tree", "size", "chunk", F.col("slots.key").alias("keys"), F.col("slots.digest").alias("level0"))
    for level in range(1, LEVELS + 1):
        below = F.col(f"level{level - 1}")
        runs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / FAN_IN).cast("int"))
        up = F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(below, run * FAN_IN + 1, FAN_IN), ""), 256))
        rows = rows.withColumn(f"level{level}", F.when((F.col("size") <= SLOTS) & (F.size(below) == 1), below).otherwise(up))
    return rows


def _steps(slot: Column) -> Column:
    """The runs of nodes that lead from a slot to the top of its array, with OWN in the place of the node on the way."""
    steps = []
    for level in range(LEVELS):
        nodes, at = F.col(f"level{level}"), F.floor(slot / FAN_IN**level).cast("int")
        run = F.slice(nodes, F.floor(at / FAN_IN).cast("int") * FAN_IN + 1, FAN_IN)
        step = F.array_join(F.transform(run, lambda node, i: F.when(i == at % FAN_IN, F.lit(OWN)).otherwise(node)), "")
        steps.append(F.when((F.col("size") > SLOTS) | (F.size(nodes) > 1), step))
    return F.array_compact(F.array(*steps))


def merkle_trees(nodes: DataFrame, largest: int) -> DataFrame:
    """``tree``, ``key``, ``digest``, ``root`` and ``proof`` of every node; ``largest`` is the size of the largest tree."""
    passes = []
    while True:
        passes.append(cut_lineage(_slot_arrays(nodes), "slot-arrays"))
        if largest <= SLOTS:
            break
        largest = -(-largest // SLOTS)
        nodes = passes[-1].select("tree", F.ceil(F.col("size") / SLOTS).alias("size"), F.col("chunk").alias("place"), F.col(f"level{LEVELS}")[0].alias("digest"), F.col("chunk").alias("key"))
    above = passes[-1].select("tree", "chunk", F.col(f"level{LEVELS}")[0].alias("root"), F.array().cast("array<string>").alias("above"))
    for arrays in reversed(passes):
        slots = arrays.join(above, ["tree", "chunk"]).select("*", F.posexplode("keys").alias("slot", "key"))
        proven = slots.select("tree", "key", F.col("level0")[F.col("slot")].alias("digest"), "root", F.concat(_steps(F.col("slot")), "above").alias("proof"))
        above = proven.select("tree", F.col("key").cast("long").alias("chunk"), "root", F.col("proof").alias("above"))
    return proven


def build_manifest(docs: DataFrame, columns: Sequence[str] = DOCUMENT, id: str = "doc_id", group: str = "source") -> DataFrame:
    """Per document: its ``id`` and ``group`` columns, ``leaf``, ``subroot`` (its group's root), ``root`` and ``proof``.

    A leaf is the digest of ``columns``. While a tree has several nodes, every FAN_IN consecutive ones become the digest of their digests; the
    last run may be shorter. ``proof`` lists the runs on the way from the leaf to the root, with OWN for the digest that
    comes from below. Groups stand in bytewise order, NULL first. Rows without an id come first in their group; rows that share one
    stand in the order of their digests. An empty table has an empty manifest. Other columns are ignored.
    """
    first = F.lit(-(1 << 63)).cast("long")
    leaves = cut_lineage(docs.select(F.col(id).cast("long").alias("key"), F.coalesce(F.col(id).cast("long"), first).alias("id"), F.col(group).alias("group"), digest_row(columns).alias("digest")), "leaves")
    # Sorted partitions follow each other, so a group's place is its row number plus the groups of earlier partitions.
    groups = cut_lineage(leaves.groupBy("group").agg(F.count("*").alias("size")).orderBy(F.asc_nulls_first("group")).withColumn("row", F.monotonically_increasing_id()), "groups")
    part = F.shiftright("row", 33)
    starts = groups.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start"))
    groups = groups.withColumn("part", part).join(starts, "part").select("group", "size", (F.col("start") + F.col("row") - F.shiftleft("part", 33)).alias("tree"))
    n_groups, largest = groups.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()

    named = groups.withColumnRenamed("group", "name")
    placed = _places(leaves.join(named, F.col("group").eqNullSafe(F.col("name"))).select("tree", "size", "id", "key", "digest"))
    below = merkle_trees(placed, largest)
    subroots = below.groupBy("tree").agg(F.first("root").alias("digest"))
    tops = subroots.select(F.lit(0).alias("tree"), F.lit(n_groups).cast("long").alias("size"), F.col("tree").alias("place"), "digest", F.col("tree").alias("key"))
    top = merkle_trees(tops, n_groups).select(F.col("key").alias("tree"), F.col("root").alias("top"), F.col("proof").alias("on"))
    return below.join(top, "tree").join(named, "tree").select(
        F.col("key").alias(id), F.col("name").alias(group), F.col("digest").alias("leaf"), F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("proof", "on").alias("proof")
    )


def siblings_digest(proof: str = "proof") -> Column:
    """SHA-256 of all siblings on a proof's way, from the leaf up."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit(OWN), F.lit("")), 256)


def verify_documents(docs: DataFrame, manifest: DataFrame, columns: Sequence[str] = DOCUMENT, id: str = "doc_id", group: str = "source") -> DataFrame:
    """The manifest's row for every document, with ``folded_root``, which follows from the document as it is now, and ``verified``.

    A document that the manifest doesn't list under its id and group is not verified. Of listed rows that share both, one stands for all.
    """
    now = docs.select(F.col(id).cast("long").alias("now_id"), F.col(group).alias("now_group"), digest_row(columns).alias("now"))
    listed = manifest.dropDuplicates([id, group])
    found = now.join(listed, F.col("now_id").eqNullSafe(F.col(id)) & F.col("now_group").eqNullSafe(F.col(group)), "left")
    folded = F.aggregate("proof", F.col("now"), lambda digest, step: F.sha2(F.replace(step, F.lit(OWN), digest), 256))
    rows = found.withColumn("folded_root", folded).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
    return rows.select(F.col("now_id").alias(id), F.col("now_group").alias(group), "leaf", "subroot", "root", "proof", "folded_root", "verified")
