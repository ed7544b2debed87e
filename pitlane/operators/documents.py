"""Parsing of fetched JSON documents on the executors: company facts and the ticker directory.

Bodies are parsed with `from_json` against a declared nested schema whose leaves are strings, so
a malformed value fails alone (lenient casts) instead of failing its document. The concept
allow-list is applied with `map_filter` before any explode, so dropped concepts never fan out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from pitlane.functions import strip_leading_zeros

# us-gaap concepts kept from company-facts documents.
KEPT_US_GAAP_CONCEPTS = (
    "Assets",
    "Liabilities",
    "NetIncomeLoss",
    "Revenues",
    "EarningsPerShareBasic",
    "CommonStockSharesOutstanding",
    "NetCashProvidedByUsedInOperatingActivities",
    "PaymentsToAcquirePropertyPlantAndEquipment",
    "ShareBasedCompensation",
    "RevenueFromContractWithCustomerExcludingAssessedTax",
    "SalesRevenueNet",
    "PaymentsToAcquireProductiveAssets",
    "RevenueFromContractWithCustomerIncludingAssessedTax",
    "NetCashProvidedByUsedInOperatingActivitiesContinuingOperations",
    "AllocatedShareBasedCompensationExpense",
)
# dei concepts kept, tagged 'dei:<name>'.
KEPT_DEI_CONCEPTS = ("EntityCommonStockSharesOutstanding",)
KEPT_FORMS = ("10-K", "10-Q", "20-F", "40-F")

_S = StringType()
ENTRY = StructType([StructField(n, _S) for n in ("start", "end", "val", "accn", "fy", "fp", "form", "filed")])
CONCEPT = StructType([StructField("label", _S), StructField("units", MapType(_S, ArrayType(ENTRY)))])
FACTS_DOCUMENT = StructType(
    [
        StructField("cik", _S),
        StructField("entityName", _S),
        StructField("facts", MapType(_S, MapType(_S, CONCEPT))),
    ]
)
_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def _iso_date(c):
    return F.when(c.rlike(_ISO_DATE), c.try_cast("date"))


def parse_fact_documents(docs: DataFrame) -> DataFrame:
    """Adds `doc` (parsed body or NULL) and `is_readable` to each fetched document row."""
    # Inside brackets, text after the closing brace makes the body invalid instead of being ignored.
    parsed = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), ArrayType(FACTS_DOCUMENT), {"mode": "PERMISSIVE"})
    # Documents are few and long, so they are dealt out first. Exploded, each is parsed once and not again in every filter.
    spread = docs.repartition("cik").select("*", F.explode(F.array(parsed)).alias("_parsed"))
    whole = (F.size("_parsed") == 1) & F.rtrim(F.regexp_replace("body", r"\s+$", "")).endswith("}")
    d = spread.withColumn("doc", F.when(whole, F.get("_parsed", F.lit(0)))).drop("_parsed")
    readable = (
        F.col("doc").isNotNull()
        & F.col("doc.facts").isNotNull()
        & F.col("doc.cik").isNotNull()
        & (F.col("doc.cik").try_cast("decimal(38,0)") == F.trim("cik").try_cast("decimal(38,0)"))
    )
    return d.withColumn("is_readable", F.coalesce(readable, F.lit(False)))


def _kept_concepts() -> F.Column:
    """The kept concepts of a parsed document by tag."""
    us = F.map_filter(
        F.coalesce(F.col("doc.facts").getItem("us-gaap"), F.create_map().cast(MapType(_S, CONCEPT))),
        lambda k, v: k.isin(*KEPT_US_GAAP_CONCEPTS),
    )
    dei = F.map_filter(
        F.coalesce(F.col("doc.facts").getItem("dei"), F.create_map().cast(MapType(_S, CONCEPT))),
        lambda k, v: k.isin(*KEPT_DEI_CONCEPTS),
    )
    dei = F.transform_keys(dei, lambda k, v: F.concat(F.lit("dei:"), k))
    return F.map_concat(us, dei)


def _is_kept(e: F.Column) -> F.Column:
    """Whether an entry is a fact: a kept form, a number as value, and real end and filing dates."""
    kept = e["form"].isin(*KEPT_FORMS) & e["val"].rlike(_NUMBER) & _iso_date(e["end"]).isNotNull() & _iso_date(e["filed"]).isNotNull()
    return F.coalesce(kept, F.lit(False))


def flatten_company_facts(docs: DataFrame) -> DataFrame:
    """One row per kept fact of each readable document, in the landed company_facts layout."""
    d = parse_fact_documents(docs).where("is_readable")
    concepts = d.select(strip_leading_zeros("cik").alias("cik"), F.explode(_kept_concepts()).alias("tag", "concept"))
    units = concepts.select("cik", "tag", F.explode("concept.units").alias("unit", "entries"))
    entries = units.select("cik", "tag", "unit", F.explode("entries").alias("e")).where(_is_kept(F.col("e")))
    return entries.select(
        "cik",
        "tag",
        F.col("e.val").try_cast("double").alias("value"),
        "unit",
        F.col("e.form").alias("form"),
        F.col("e.fy").try_cast("bigint").alias("fy"),
        F.col("e.fp").alias("fp"),
        _iso_date(F.col("e.start")).alias("period_start"),
        _iso_date(F.col("e.end")).alias("period_end"),
        _iso_date(F.col("e.filed")).alias("filing_date"),
    )


def profile_fact_documents(docs: DataFrame) -> DataFrame:
    """Per document: issuer name, sorted namespaces, kept fact count and refresh status."""
    units = F.flatten(F.transform(F.map_values(_kept_concepts()), lambda c: F.coalesce(F.map_values(c["units"]), F.array())))
    facts = F.aggregate(units, F.lit(0), lambda n, entries: n + F.coalesce(F.size(F.filter(entries, _is_kept)), F.lit(0)))
    out = parse_fact_documents(docs).select(
        strip_leading_zeros("cik").alias("cik"),
        F.when(F.col("is_readable"), F.col("doc.entityName")).alias("entity_name"),
        F.when(F.col("is_readable"), F.sort_array(F.map_keys("doc.facts")))
        .otherwise(F.array().cast("array<string>"))
        .alias("namespaces"),
        "is_readable",
        F.when(F.col("is_readable"), F.greatest(facts, F.lit(0))).otherwise(0).cast("bigint").alias("fact_count"),
    )
    status = (
        F.when(~F.col("is_readable"), "failed")
        .when(F.col("fact_count") == 0, "unsupported_taxonomy_or_forms")
        .otherwise("refreshed")
    )
    return out.select("cik", "entity_name", "namespaces", "fact_count", status.alias("status"))


def profile_status_totals(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("status").agg(F.count(F.lit(1)).cast("bigint").alias("documents"))


DIRECTORY_ENTRY = StructType([StructField(n, _S) for n in ("cik_str", "ticker", "title")])


def flatten_ticker_directory(directory: DataFrame) -> DataFrame:
    """One issuer id and title per ticker; the entry with the largest integer key wins."""
    entries = directory.select(
        F.explode(F.from_json("body", MapType(_S, DIRECTORY_ENTRY))).alias("k", "e")
    ).where(F.col("e.ticker").isNotNull())
    best = entries.groupBy(F.col("e.ticker").alias("ticker")).agg(
        F.max_by("e", F.col("k").try_cast("decimal(38,0)")).alias("e")
    )
    return best.select(
        "ticker",
        strip_leading_zeros(F.col("e.cik_str")).alias("cik"),
        F.col("e.title").alias("title"),
    )
