"""First-reported facts maintained continuously from landed fact files arriving as a stream.

A fact's first-reported row is a minimum, and the minimum of minima is the minimum of all. So every micro-batch only
adds the first-reported rows among its own facts, and readers take the first of those. Neither arrival order nor batch
boundaries matter, and a batch that is replayed after a crash adds rows that change nothing. The work of a batch grows
with the batch, not with what is stored.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from pitlane.operators.staging import first_reported_facts, stage_company_facts
from pitlane.policy import DEFAULT_POLICY, Policy
from pitlane.sources.readers import path_exists
from pitlane.sources.schemas import RAW_SCHEMAS


def read_streamed_facts(spark: SparkSession, state_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The first-reported facts of all batches so far; no rows before the first one."""
    no_facts = first_reported_facts(stage_company_facts(spark.createDataFrame([], RAW_SCHEMAS["company_facts"])), policy)
    batches = os.path.join(state_dir, "batches")
    if not path_exists(spark, batches):
        return no_facts
    return first_reported_facts(spark.read.schema(no_facts.schema).parquet(os.path.join(batches, "*")), policy)


def stream_first_reported_facts(
    spark: SparkSession,
    landing_path: str,
    state_dir: str,
    policy: Policy = DEFAULT_POLICY,
    max_files_per_trigger: int | None = None,
    timeout_seconds: int | None = None,
) -> DataFrame:
    """Process every landed fact file available now, then return the first-reported facts of all runs."""
    reader = spark.readStream.schema(RAW_SCHEMAS["company_facts"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = landing_path
    jpath = spark._jvm.org.apache.hadoop.fs.Path(landing_path)
    if jpath.getFileSystem(spark._jsc.hadoopConfiguration()).isFile(jpath):
        # A single landed file: watch its folder, admitting only that file name.
        source = str(jpath.getParent().toString())
        reader = reader.option("pathGlobFilter", jpath.getName())

    def add(batch: DataFrame, batch_id: int) -> None:
        folder = os.path.join(state_dir, "batches", f"{batch_id:010d}-{uuid.uuid4().hex[:12]}")
        first_reported_facts(batch, policy).write.parquet(folder)

    query = (
        stage_company_facts(reader.parquet(source)).writeStream
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .foreachBatch(add)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"facts were still arriving after {timeout_seconds} seconds; run again to go on from here")
    return read_streamed_facts(spark, state_dir, policy)
