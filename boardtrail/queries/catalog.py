"""Registry of the named queries available from the CLI."""

from collections.abc import Callable
from inspect import getmembers, isfunction, signature

from pyspark.sql import DataFrame, SparkSession

from boardtrail.queries import (
    archive,
    collection,
    history,
    market,
    predictions,
    skills,
    texts,
    warehouse,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        collection,
        archive,
        warehouse,
        history,
        market,
        texts,
        skills,
        predictions,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__
    and "data_dir" in signature(function).parameters
}
