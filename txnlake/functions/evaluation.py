"""Prevent Spark from evaluating an expensive expression more than once per row."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` so it is evaluated once per row. Use in `select` or `withColumn`.

    Predicate pushdown inlines a projected expression into every downstream filter on it, which
    would parse the same text two or three times. Spark never inlines generator output.
    """
    return explode(array(expr))
