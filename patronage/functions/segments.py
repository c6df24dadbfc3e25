"""Segment rules over 1-5 recency, frequency and monetary scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seven rule segments of the standard and SQL dialects, in priority order 1-7.
RULE_SEGMENT_PRIORITY = ["High-Value", "Loyal", "At-Risk", "Promising", "New",
                         "Regular", "Lost"]

# Five segments of the compact dialect, cut on the total score, priority 1-5.
TOTAL_SEGMENT_PRIORITY = ["High-Value", "Loyal", "At-Risk", "New", "Lost"]
# Lowest total score of each compact segment above Lost.
TOTAL_SEGMENT_FLOORS = [(13, "High-Value"), (11, "Loyal"), (9, "At-Risk"), (7, "New")]


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def rule_segment(r="r_score", f="f_score", m="m_score") -> Column:
    """First matching rule wins:
    High-Value r,f,m >= 4; Loyal f,m >= 4 and r >= 3; At-Risk r <= 2 and
    f,m >= 3; New r >= 4 and f,m <= 2; Promising r >= 4, f >= 3, m <= 2;
    Lost r,f,m <= 2; otherwise Regular."""
    r, f, m = _c(r), _c(f), _c(m)
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), "High-Value")
            .when((f >= 4) & (m >= 4) & (r >= 3), "Loyal")
            .when((r <= 2) & (f >= 3) & (m >= 3), "At-Risk")
            .when((r >= 4) & (f <= 2) & (m <= 2), "New")
            .when((r >= 4) & (f >= 3) & (m <= 2), "Promising")
            .when((r <= 2) & (f <= 2) & (m <= 2), "Lost")
            .otherwise("Regular"))


def total_segment(score="rfm_score") -> Column:
    """Compact segments from the total score: >= 13 High-Value, >= 11 Loyal,
    >= 9 At-Risk, >= 7 New, otherwise Lost."""
    s = _c(score)
    expr = None
    for floor, name in TOTAL_SEGMENT_FLOORS:
        expr = F.when(s >= floor, name) if expr is None else expr.when(s >= floor, name)
    return expr.otherwise("Lost")


def _priority(segment, order: list[str]) -> Column:
    pairs = []
    for i, name in enumerate(order, start=1):
        pairs += [F.lit(name), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), _c(segment)).cast("int")


def rule_priority(segment="segment") -> Column:
    return _priority(segment, RULE_SEGMENT_PRIORITY)


def total_priority(segment="segment") -> Column:
    return _priority(segment, TOTAL_SEGMENT_PRIORITY)


def weighted_score(r="r_score", f="f_score", m="m_score") -> Column:
    """0.5 r + 0.3 f + 0.2 m, computed as (5r + 3f + 2m) / 10 so the double is
    the nearest one to the exact tenth."""
    return ((_c(r) * 5 + _c(f) * 3 + _c(m) * 2) / F.lit(10.0)).cast("double")
