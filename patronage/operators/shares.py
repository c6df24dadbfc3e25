"""Shares of a total over already-aggregated rows.

The windows here run over the output of a grouping (a few segment, category
or month rows), never over customer or transaction rows, so an unpartitioned
window is cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def grand_total(column: str) -> Column:
    """Sum of ``column`` over all (aggregated) rows."""
    return F.sum(column).over(Window.partitionBy())


def group_total(column: str, *by: str) -> Column:
    """Sum of ``column`` over the rows sharing ``by``."""
    return F.sum(column).over(Window.partitionBy(*by))
