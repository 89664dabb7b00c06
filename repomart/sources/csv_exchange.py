"""CSV export and import for the dashboard and other consumers, in a format that round-trips every value.

Quotes are doubled as in RFC 4180 and backslashes are literal. Null is an empty field and an empty string is ``""``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, monotonically_increasing_id
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

from repomart.sources import storage
from repomart.sources.literals import literal_table

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ssxxx",
    "timeZone": "UTC",
}

# If charToEscapeQuoteEscaping is unset, the parser defaults it to NUL and drops any NUL that follows a quote.
_READ_OPTIONS = {**_DIALECT, "multiLine": True, "charToEscapeQuoteEscaping": '"'}

# The reader needs a non-empty nullValue to distinguish empty strings from nulls. This one never occurs in the data.
_NULL_SENTINEL = "\ufffe\x00null\x00\ufffe"


def export_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files. Arrays are comma-joined, booleans ``True``/``False`` and timestamps UTC."""
    df.selectExpr(*map(_format_field_sql, df.schema)).write.mode("overwrite").options(
        **_DIALECT
    ).csv(path)


def export_csv_file(
    df: DataFrame, path: str, header: Sequence[str], sort_cols: Sequence[Column]
) -> None:
    """Write a summary table without timestamps as a single sorted CSV file at ``path``, with a custom header."""
    spark = df.sparkSession
    names = [f"field_{i}" for i in range(len(header))]
    sorted_df = df.coalesce(1).sortWithinPartitions(*sort_cols) if sort_cols else df
    sorted_df = sorted_df.selectExpr(*map(_format_field_sql, df.schema))
    records = sorted_df.toDF(*names).select(
        monotonically_increasing_id(), *(col(n).cast("string") for n in names)
    )
    # Write the header as a data row to allow duplicate or empty column names.
    header_df = literal_table(
        spark,
        [(-1, *header)],
        ", ".join(["no bigint", *(f"{name} string" for name in names)]),
    )
    output_df = (
        header_df.union(records).coalesce(1).sortWithinPartitions("no").drop("no")
    )
    with storage.working_folder(spark, storage.shared_folder(spark)) as temp_dir:
        output_df.write.mode("append").options(**_DIALECT | {"header": False}).csv(
            temp_dir
        )
        [part_file] = storage.glob_paths(spark, f"{temp_dir}/part-*")
        storage.copy_file(spark, part_file, path)


def import_csv_records(spark: SparkSession, path: str, num_columns: int) -> DataFrame:
    """Read a single CSV file as rows of ``record_no`` and a ``fields`` string array. The header is record 0."""
    schema = ", ".join(f"field_{i} string" for i in range(num_columns))
    records = (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS | {"header": False, "nullValue": _NULL_SENTINEL})
        .csv(path)
    )
    return records.select(
        monotonically_increasing_id().alias("record_no"), array("*").alias("fields")
    )


def import_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read exported CSV files with an explicit schema, failing on a header mismatch or malformed value."""
    options = {
        **_READ_OPTIONS,
        "nullValue": _NULL_SENTINEL,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(path)


def import_csv_as_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read exported CSV files with all columns as strings and empty fields as null."""
    schema = ", ".join(f"{quoted(name)} string" for name in columns)
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Names derived from data may contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def _format_field_sql(field: StructField) -> str:
    name = quoted(field.name)
    if isinstance(field.dataType, ArrayType):
        return f"array_join({name}, ',') AS {name}"
    if isinstance(field.dataType, BooleanType):
        return (
            f"CASE WHEN {name} THEN 'True' WHEN NOT {name} THEN 'False' END AS {name}"
        )
    return name
