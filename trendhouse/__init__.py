"""trendhouse: a Spark warehouse for daily ranked charts.

Raw chart responses become Bronze JSON documents, typed and deduplicated
Silver Parquet, and a Gold star schema with stable surrogate keys, Type 2
channel history and a fact table that is safe to reload.  Every job is a
DataFrame plan; nothing row-by-row runs in Python.
"""

__all__ = ["session"]
