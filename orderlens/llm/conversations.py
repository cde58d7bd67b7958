"""Conversations as ordered lists of turns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id and ``turns``, its rows (turn, role, text) by turn.

    Rows without a turn number come first. Rows with equal numbers are ordered by
    role and text, so the order of the input never matters.
    """
    row = F.struct(F.col("turn").cast("long").alias("turn"), "role", "text")
    return conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(row)).alias("turns"))
