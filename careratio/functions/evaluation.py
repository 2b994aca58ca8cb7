"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Evaluate `expr` once per row, even if downstream filters reference its column repeatedly.

    Predicate pushdown through a projection inlines the expression at every reference, but Spark
    never pushes a filter below the generator that produces its column.
    """
    return F.explode(F.array(expr))
