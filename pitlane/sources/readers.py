"""Readers for the raw tables of a base folder: Parquet datasets, or CSV files for lists kept by hand."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pitlane.sources.schemas import RAW_SCHEMAS

#: Small curated tables that may come as `<name>.csv` where there is no Parquet dataset.
CURATED_TABLES = ("membership_history", "identifier_registry", "index_members")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on whatever storage it names."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def read_typed_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV with a header as the named table. Ids stay text; a row that does not fit the schema is an error.

    Quoted fields may hold commas, doubled quotes and line breaks. Empty fields are NULL.
    """
    return (
        spark.read.schema(RAW_SCHEMAS[name])
        .options(header=True, escape='"', multiLine=True, mode="FAILFAST", enforceSchema=False)
        .csv(path)
    )


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference)."""
    path = table_path(base_dir, name)
    if name in CURATED_TABLES and not path_exists(spark, path):
        return read_typed_csv(spark, os.path.join(base_dir, f"{name}.csv"), name)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(path)


class RawTables:
    """Lazily read raw tables of one base folder; each table is read once per instance."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.base_dir, name)
        return self._cache[name]
