"""Materialization of named query outputs."""

from pyspark.sql import DataFrame

from boardtrail.session import new_work_folder
from boardtrail.sources.tables import Table


def materialize_table(
    rows: DataFrame, name: str, by_date: str | None = None
) -> DataFrame:
    """Write ``rows`` to a table under the shared work directory and read it back."""
    spark = rows.sparkSession
    schema = ", ".join(f"{column} {dtype}" for column, dtype in rows.dtypes)
    table = Table(spark, new_work_folder(spark, name), schema, by_date)
    table.replace(rows)
    return table.read()
