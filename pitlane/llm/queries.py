"""Named jobs over the tables of a corpus folder: ``documents``, ``pages``, ``embeddings`` and ``labels``.

Each takes ``(spark, base_dir)`` and returns the full result with production settings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pitlane.llm.language import identify_languages
from pitlane.llm.mixing import mix_report
from pitlane.llm.neighbour_search import nearest_neighbours
from pitlane.llm.personal_data import personal_data_report
from pitlane.llm.quality_rules import judge_quality
from pitlane.llm.shingle_join import Jaccard, near_duplicates
from pitlane.llm.token_counts import count_tokens
from pitlane.llm.toxicity import judge_toxicity
from pitlane.llm.unigram import round_trip
from pitlane.llm.url_rules import judge_urls
from pitlane.llm.vector_links import link_vectors

#: Which hosts and paths to crawl: the longest rule that fits a URL decides.
CRAWL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which crawled pages the crawl rules allow or block, and by which rule."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, base_dir, "pages").select("page_id", "url"), rules).drop("url")


def linked_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.93 or more: links, group, and which one to keep."""
    return link_vectors(_table(spark, base_dir, "embeddings"), 0.93)


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    vectors = _table(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh 5, 2 and 1 in turn."""
    return mix_report(_table(spark, base_dir, "documents"), weights=(5, 2, 1), share=1.5, repeats=2)


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their runs of three words."""
    return near_duplicates(_table(spark, base_dir, "documents"), Jaccard(width=3, percent=90))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card, phone and account numbers and ids."""
    return personal_data_report(_table(spark, base_dir, "documents"))


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many unigram tokens each document has."""
    return count_tokens(_table(spark, base_dir, "documents"))


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's token ids, and whether they decode to its exact text."""
    return round_trip(_table(spark, base_dir, "documents"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chance that each document is toxic, learned from four fifths of the labels."""
    return judge_toxicity(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are fit for training, with the counts and tokeniser measures behind the verdict."""
    return judge_quality(_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of those that name theirs."""
    return identify_languages(_table(spark, base_dir, "documents"))
