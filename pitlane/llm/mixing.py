"""Mixing sources of documents to target weights by weighted fair queueing.

Within each source the documents stand in a shuffled order. A document's virtual finish time is the
number of its source's words up to and including it, divided by the source's target. Serving all
documents in order of that time until the budget is spent gives every source its share. A source whose
target exceeds its size is served a second time from the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.plans.storage import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Slices of each source's shuffled order, and of virtual time; running totals are taken over slices first.
SOURCE_SLICES = 1024
TIME_SLICES = 4096
_KEYS = ["mix_id", "mix_source", "mix_order"]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """Add ``target`` to one row per source (``mix_source``, ``source_size``).

    Sources by code point, NULL last, take the weights in turn and share ``share`` times all words. No
    target exceeds ``repeats`` times its source; what is cut off goes to the others by weight.

    With sources sorted by size over weight, the full ones come first. The level (words per unit of weight)
    that the rest would get after each of them is highest exactly where the last full one has been served.
    """
    turn = F.row_number().over(Window.orderBy(F.col("mix_source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    every = Window.partitionBy()
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("mix_source")).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda name: F.coalesce(F.sum(name).over(by_fill), F.lit(0))
    level = (share * F.sum("source_size").over(every) - before("most")) / (F.sum("weight").over(every) - before("weight"))
    return (
        sources.withColumns({"weight": weight, "most": repeats * F.col("source_size")})
        .withColumn("level", level)
        .select("mix_source", "source_size", F.least(F.col("most").cast("double"), F.max("level").over(every) * F.col("weight")).alias("target"))
    )


def mix_units(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2, seed: int = 0) -> DataFrame:
    """How often the mix takes each document, one row per distinct (id, source, text).

    Returns the keys ``mix_id``, ``mix_source`` and ``mix_order`` (see :func:`mix_keys`), ``n_rows`` (equal rows, decided
    together), ``size``, ``source_size``, ``target`` and ``copies``. Every text is read once; later steps
    use a narrow table of sizes, kept in the shared checkpoint folder.
    """
    sizes = cut_lineage(
        docs.select(*mix_keys(docs, seed), word_count(F.col("text")).alias("size")).groupBy(*_KEYS).agg(F.count("*").alias("n_rows"), F.first("size").alias("size")),
        "mix-sizes",
    ).withColumns({"slice": F.pmod("mix_order", F.lit(SOURCE_SLICES)), "weighs": F.col("size") * F.col("n_rows")})
    slices = sizes.groupBy("mix_source", "slice").agg(F.sum("weighs").alias("slice_size"))
    targets = source_targets(slices.groupBy("mix_source").agg(F.sum("slice_size").alias("source_size")), weights, share, repeats)
    earlier = Window.partitionBy("mix_source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select(F.col("mix_source").alias("s"), F.col("slice").alias("k"), F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("slice_start"))
    targets = targets.withColumnRenamed("mix_source", "t")
    within = Window.partitionBy("mix_source", "slice").orderBy("mix_order", "mix_id").rowsBetween(Window.unboundedPreceding, 0)
    served = (
        sizes.withColumn("served", F.sum("weighs").over(within))
        .join(starts, F.col("mix_source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("k")))
        .join(targets, F.col("mix_source").eqNullSafe(F.col("t")))
        .withColumn("served", F.col("served") + F.col("slice_start"))
    )
    finishes = F.transform(
        F.sequence(F.lit(0), F.lit(repeats - 1)), lambda turn: F.try_divide(F.col("served") + turn * F.col("source_size"), F.col("target"))
    )
    served = cut_lineage(served.select(*_KEYS, "n_rows", "size", "weighs", "source_size", "target", finishes.alias("finishes")), "mix-order")
    return served.crossJoin(F.broadcast(_last_time(served, share))).select(
        *_KEYS, "n_rows", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.size(F.filter("finishes", lambda f: f <= F.col("last_time")))).otherwise(0).alias("copies"),
    )


def _last_time(served: DataFrame, share: float) -> DataFrame:
    """One row: the latest virtual time up to which all that finishes fits into the budget.

    Totals per slice of time find the slice in which the budget runs out; only its documents are sorted.
    """
    copies = served.where("size > 0").select("weighs", F.explode("finishes").alias("finish")).withColumn(
        "time", F.least(F.floor(F.col("finish") * TIME_SLICES), F.lit(2 * TIME_SLICES))
    )
    budget = served.agg((share * F.sum("weighs")).alias("budget"))
    order = Window.orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    totals = copies.groupBy("time").agg(F.sum("weighs").alias("total")).withColumn("until", F.sum("total").over(order))
    edge = (
        totals.crossJoin(F.broadcast(budget)).where("until > budget")
        .agg(F.min_by(F.struct("time", (F.col("until") - F.col("total")).alias("before"), "budget"), "time").alias("edge"))
    )
    in_edge = copies.join(F.broadcast(edge.select("edge.*")), "time").withColumn("until", F.col("before") + F.sum("weighs").over(Window.partitionBy("time").orderBy("finish")))
    fits = in_edge.where("until <= budget").agg(F.max("finish").alias("fits"))
    # Without a document of the edge slice that fits, time ends just before that slice; without an edge, all fits.
    return edge.crossJoin(fits).select(
        F.when(F.col("edge").isNull(), F.lit(float("inf"))).otherwise(F.coalesce("fits", F.col("edge.time") / TIME_SLICES - 1e-12)).alias("last_time")
    )


def mix_keys(docs: DataFrame, seed: int = 0) -> list[Column]:
    """What names a document in the mix: its id, its source, and its place in the shuffled order."""
    return [docs["doc_id"].alias("mix_id"), docs["source"].alias("mix_source"), F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]).alias("mix_order")]


def mix_report(docs: DataFrame, **settings) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``, ``target`` of its source, and ``taken``, the words
    that the mix takes of it, repeats counted.

    Documents without words or text have size 0 and nothing taken. Rows that repeat an id and text get the
    same decision. An empty table gives an empty report.
    """
    return mix_units(docs, **settings).select(
        F.col("mix_id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        F.explode(F.sequence(F.lit(1), F.col("n_rows"))).alias("row"),
    ).drop("row")


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it, with all their columns, whatever their names."""
    taken = mix_units(docs, **settings).where("copies > 0").select(*_KEYS, "copies")
    keyed = docs.select(F.struct("*").alias("doc"), *mix_keys(docs, settings.get("seed", 0)))
    same = [keyed[k].eqNullSafe(taken[k]) for k in _KEYS]
    rows = keyed.join(taken, same[0] & same[1] & same[2])
    return rows.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
