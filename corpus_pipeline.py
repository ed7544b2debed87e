"""From raw documents to token ids: the stages that prepare a training corpus, each over all that the one before kept."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.language import drop_unidentified
from pitlane.llm.mixing import mix_documents
from pitlane.llm.personal_data import mask_personal_data
from pitlane.llm.shingle_join import Jaccard, drop_near_duplicates
from pitlane.llm.unigram import encode_documents
from pitlane.plans.storage import ensure_checkpoint_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language of the corpus."""
    return drop_unidentified(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words."""
    return drop_near_duplicates(docs, Jaccard(width=5, percent=80))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask addresses, numbers and ids of persons in the text."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents until the sources have their target shares."""
    return mix_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ids that a model is trained on."""
    return encode_documents(docs)


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each_group),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written to the shared checkpoint folder."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    folder = os.path.join(ensure_checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
