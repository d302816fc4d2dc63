"""Embedding vectors as whole numbers, so that sums and products of them are exact.

Sums of products are exact, in doubles too, as long as components stay below ``LARGEST``
in absolute value; a vector with a larger one counts as not finite.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LARGEST = float(1 << 14)


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are, as finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("long"))
