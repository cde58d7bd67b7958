"""Money in minor units (paise) to rupees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def to_major_units(col: Column | str, truncate: bool = False) -> Column:
    """Paise to rupees as ``decimal(18,2)``.

    Exact by default (12,399 gives 123.99). With ``truncate`` the paise are
    dropped first, truncating toward zero like SQL integer division (12,399
    gives 123.00), as several published reports do for invoice, discount,
    cashback and cart values. NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    if truncate:
        # Spark's % keeps the dividend's sign, so c - c % 100 truncates toward zero.
        c = c - c % F.lit(100)
    return (c.cast(DecimalType(20, 0)) / F.lit(100)).cast(MONEY)
