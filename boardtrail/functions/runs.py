"""Success and failure predicates for fetches and extraction runs."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, equal_null, lit

from boardtrail.schemas import COMPLETED, FAILED, OK, OK_EMPTY


def is_fetch_successful(status: str = "status") -> Column:
    """The board was read, even if it listed nothing. False for null and unknown statuses."""
    return coalesce(col(status).isin(OK, OK_EMPTY), lit(False))


def is_fetch_failed(status: str = "status") -> Column:
    """The fetch was logged as failed. False for null and unknown statuses."""
    return equal_null(status, lit(FAILED))


def is_within_failure_threshold(failed: str, attempted: str) -> Column:
    """Return whether at most half of the attempted boards failed."""
    return col(failed) * 2 <= col(attempted)


def is_whole(
    status: str = "status",
    logged: str = "logged_companies",
    expected: str = "expected_companies",
) -> Column:
    """Return whether the run completed and logged the expected number of boards. Never null."""
    return coalesce(
        (col(status) == COMPLETED) & (col(logged) == col(expected)), lit(False)
    )
