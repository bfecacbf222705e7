"""Readers for the landed input tables, each with its declared schema.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reading through a declared schema keeps column pruning and filter pushdown
in the Parquet scan and never triggers schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendhouse import schemas

_SCHEMAS = {
    "observations": schemas.SILVER_SCHEMA,
    "chart_countries": schemas.CHART_COUNTRIES_SCHEMA,
    "category_items": schemas.CATEGORY_ITEMS_SCHEMA,
    "chart_responses": schemas.CHART_RESPONSES_SCHEMA,
    "bronze_docs": schemas.BRONZE_DOCS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of ``folder`` with its declared schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Silver observations as stored (rows may repeat)."""
    return read_table(spark, folder, "observations")


def read_chart_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chart_responses")


def read_chart_countries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chart_countries")


def read_category_items(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "category_items")


def read_bronze_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bronze_docs")
