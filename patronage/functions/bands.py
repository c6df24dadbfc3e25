"""Demographic bands used by the customer reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands: cut points 25, 35, 45, 55; ages under 18 fall in the first band.
AGE_BANDS = ["18-24", "25-34", "35-44", "45-54", "55+"]

# Yearly-income bands in thousands; 30 and 60 belong to the middle band and
# 100 to the high band.
INCOME_BANDS = [
    "Low Income (<$30k)",
    "Medium Income ($30k-$60k)",
    "High Income ($60k-$100k)",
    "Very High Income ($100k+)",
]


def age_band(age, null_band: str | None = None) -> Column:
    """Band of an age; a NULL age gets ``null_band`` (NULL by default)."""
    a = age if isinstance(age, Column) else F.col(age)
    banded = (F.when(a < 25, AGE_BANDS[0]).when(a < 35, AGE_BANDS[1])
              .when(a < 45, AGE_BANDS[2]).when(a < 55, AGE_BANDS[3])
              .otherwise(AGE_BANDS[4]))
    return F.when(a.isNull(), F.lit(null_band)).otherwise(banded)


def income_band(income_k) -> Column:
    """Band of a yearly income in thousands; NULL stays NULL."""
    x = income_k if isinstance(income_k, Column) else F.col(income_k)
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(x < 30, INCOME_BANDS[0]).when(x <= 60, INCOME_BANDS[1])
            .when(x <= 100, INCOME_BANDS[2]).otherwise(INCOME_BANDS[3]))
