"""Checks that stop a load before it writes anything wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendhouse.schemas import SILVER_COLUMNS


def missing_columns(df: DataFrame, required: list[str] = SILVER_COLUMNS) -> list[str]:
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: list[str] = SILVER_COLUMNS) -> DataFrame:
    """Raise ``ValueError`` naming every required column that is missing."""
    missing = missing_columns(df, required)
    if missing:
        raise ValueError(f"Silver is missing required columns: {', '.join(missing)}")
    return df


def require_dates(df: DataFrame) -> DataFrame:
    """Raise ``ValueError`` when no row carries a non-NULL ingestion_date."""
    if df.filter(F.col("ingestion_date").isNotNull()).isEmpty():
        raise ValueError("Silver has no row with a non-null ingestion_date")
    return df
