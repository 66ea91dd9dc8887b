"""Let bindings for reusing an expensive subexpression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, get, transform


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often ``body`` references it.

    Each reference to a column duplicates its expression in the query plan, so a chain of conditional steps
    would otherwise grow exponentially.
    """
    return get(transform(array(value), lambda bound: body(bound)), 0)
