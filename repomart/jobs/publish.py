"""Publish: export the loaded tables for dashboard import, using paths that are stable across refreshes.

Each mart has one row per dimension value and is written as a single ``<table>.csv``. The detail table is written as a
directory of part files.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit, posexplode, when
from pyspark.sql.types import NumericType

from repomart.jobs.load import OUTPUTS
from repomart.jobs.parallel import parallel_map
from repomart.sources.csv_exchange import (
    export_csv,
    export_csv_file,
    import_csv_records,
)
from repomart.sources.warehouse import Warehouse, sort_order

DETAIL_TABLE = "stg_repos"
SINGLE_FILE_TABLES = tuple(name for name in OUTPUTS if name != DETAIL_TABLE)

logger = logging.getLogger(__name__)


def run_publish(warehouse: Warehouse, publish_dir: str) -> None:
    """Overwrite the published files with the current contents of the 16 warehouse tables."""

    def publish_table(name: str) -> None:
        table = warehouse.read(name)
        if name == DETAIL_TABLE:
            export_csv(table, f"{publish_dir}/{name}")
        else:
            export_csv_file(
                table,
                f"{publish_dir}/{name}.csv",
                _header(warehouse, name),
                sort_order(OUTPUTS[name].order),
            )

    parallel_map(warehouse.spark, publish_table, OUTPUTS)
    logger.info("Published %d tables in %s", len(OUTPUTS), publish_dir)


def read_published_fields(warehouse: Warehouse, publish_dir: str) -> DataFrame:
    """Read each single-file export by name and return one row per field, casting numeric columns to double."""

    def read_fields(name: str) -> DataFrame:
        schema = warehouse.read(name).schema
        file_name = f"{name}.csv"
        records = import_csv_records(
            warehouse.spark, f"{publish_dir}/{file_name}", len(schema)
        )
        is_numeric = get(
            lit([isinstance(field.dataType, NumericType) for field in schema]), "place"
        )
        values = records.filter("record_no > 0").select(
            "record_no", posexplode("fields").alias("place", "text")
        )
        return values.select(
            lit(file_name).alias("file_name"),
            "record_no",
            expr("place + 1 AS column_no"),
            get(lit(records.first().fields), "place").alias("column_name"),
            when(~is_numeric, col("text")).alias("text_value"),
            when(is_numeric, col("text").cast("double")).alias("number_value"),
        )

    return reduce(
        lambda acc, df: acc.union(df),
        parallel_map(warehouse.spark, read_fields, SINGLE_FILE_TABLES),
    )


def _header(warehouse: Warehouse, name: str) -> list[str]:
    """Return the CSV header. The matrix uses the original language names, which stored column names cannot preserve."""
    if name != "mart_domain_language_matrix":
        return warehouse.read(name).columns
    return [
        "domain",
        *sorted(
            row.primary_language for row in warehouse.read("mart_language").collect()
        ),
    ]
