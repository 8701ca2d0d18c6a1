"""Helpers to prevent repeated evaluation of an expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expensive expression only once per row. Use it as a top-level column in a projection.

    Predicate pushdown inlines a column's expression into every filter that references it, which would parse a
    document once per predicate. Exploding a one-element array adds a generator, which acts as an optimizer barrier.
    """
    return F.explode(F.array(expression))
