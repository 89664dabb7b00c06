"""Parse delivered CSV files into numbered records with a fixed 21-column schema.

Spark's CSV source can neither number records nor reject individual files, so the text is first split into
records, which are then parsed with ``from_csv``.

Quoted fields may contain commas, line breaks and doubled quotes; backslashes and quotes inside unquoted fields
are literal characters. Records end with LF or CRLF. Empty lines and a leading byte-order mark are ignored.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_csv,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    when,
)

from repomart.sources.schemas import HEADER_TO_COLUMN, SOURCE_COLUMNS, SOURCE_FIELDS

# Strings parsed as null, matching pandas' CSV reader.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

NB_FIELDS = len(SOURCE_COLUMNS)

# These patterns avoid backtracking, so matching takes linear time and constant stack space for any field length.
QUOTED_PATTERN = r'(?:"[^"]*")'
FIELD_PATTERN = rf'{QUOTED_PATTERN}*+(?!")(?>[^,]*)'
HEADER_PATTERN = ",".join(
    f'(?:{name}|"{name}")' for name in map(re.escape, HEADER_TO_COLUMN)
)
_RECORD_PATTERN = (
    rf'(?!\A\ufeff)(?:[^"\r\n]+|(?<![^,\n]){QUOTED_PATTERN}++|"|\r(?!\n))++'
)
_PREAMBLE_PATTERN = r"\A\ufeff?+(?:\r?\n)*+"

# Spark's CSV parser treats these two characters as reserved, which can also corrupt subsequent records.
_NUL, _NONCHARACTER = "\x00", "\uffff"

# With fewer input splits per core than this, a single large file or row group would cause a straggler task.
_SPLITS_PER_CORE = 4


@dataclass(frozen=True)
class Delivery:
    """A set of delivered files after header validation.

    ``entries`` has the columns ``file_id``, ``file_name``, ``landed_at``, ``status``, ``record_no`` and
    ``text``. A file with a valid header has one entry per data record, numbered from 1. Any other
    file has a single entry with a null ``record_no``.
    """

    entries: DataFrame

    @classmethod
    def of_texts(cls, files_df: DataFrame) -> "Delivery":
        """Build a delivery from one row per file: ``file_id``, ``file_name``, ``landed_at`` and the full ``csv_text``.

        Input with enough partitions to use all cores is parsed without a shuffle. Otherwise, the records
        are repartitioned evenly before parsing.
        """
        if _has_enough_partitions(files_df):
            return cls(_entries(files_df))
        return cls(_entries(files_df).repartition("file_id", "record_no"))

    def outcomes(self, extracted_at: Column) -> DataFrame:
        """Return all entries in the raw table schema plus ``is_loaded``, so they can be written in a single pass.

        Values remain strings and short records are padded with nulls. A rejected entry stores its rejection reason in
        ``domain`` and its text in ``description``.
        """
        null_tokens_sql = ", ".join(f"'{token}'" for token in NULL_TOKENS)
        rejection_exprs = {
            "domain": "IF(status = 'ok', 'too_many_fields', status)",
            "description": "text",
        }
        value_exprs = (
            f"IF(is_loaded, IF({name} IN ({null_tokens_sql}), NULL, {name}), {rejection_exprs.get(name, 'NULL')}) AS {name}"
            for name in SOURCE_COLUMNS
        )
        return (
            _with_fields(self.entries.withColumn("is_loaded", _is_loaded()))
            .withColumn("extracted_at", extracted_at)
            .selectExpr(
                "file_id",
                "record_no",
                *value_exprs,
                "file_name AS source_file",
                "extracted_at",
                "is_loaded",
            )
        )

    def raw_rows(self, extracted_at: Column) -> DataFrame:
        """Return the accepted records as rows of the raw table."""
        return self.outcomes(extracted_at).where("is_loaded").drop("is_loaded")

    def refusals(self) -> DataFrame:
        """Return rejected files and records with their reason and text. A rejected file has a null ``record_no``."""
        return self.refusals_among(self.outcomes(col("landed_at")))

    @staticmethod
    def refusals_among(outcomes_df: DataFrame) -> DataFrame:
        """Select the rejected files and records from stored outcomes."""
        return outcomes_df.where("NOT is_loaded").selectExpr(
            "file_id",
            "source_file AS file_name",
            "record_no",
            "domain AS reason",
            "description AS text",
        )


def file_checks(files_df: DataFrame) -> DataFrame:
    """Return each file's ``status`` and, if that is ``ok``, its total, short, long and loaded record counts."""
    files_df = (
        files_df
        if _has_enough_partitions(files_df)
        else files_df.repartition("file_id")
    )
    # A valid header is neither short nor long, so it only needs to be subtracted from the total record count.
    file_records_df = files_df.withColumn("status", _header_status()).withColumn(
        "with_header",
        when(col("status") == "ok", _extract_records()).otherwise(array()),
    )
    return file_records_df.select(
        "file_id",
        "file_name",
        "status",
        expr("greatest(size(with_header) - 1L, 0) AS records"),
        size(F.filter("with_header", _is_short)).cast("bigint").alias("short_records"),
        size(F.filter("with_header", _is_long)).cast("bigint").alias("long_records"),
    ).selectExpr("*", "records - long_records AS loaded_records")


def _has_enough_partitions(files_df: DataFrame) -> bool:
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    return files_df.rdd.getNumPartitions() >= _SPLITS_PER_CORE * num_cores


def _entries(files_df: DataFrame) -> DataFrame:
    entry_texts = when(col("status") == "ok", _extract_records()).otherwise(
        array("csv_text")
    )
    return (
        files_df.withColumn("status", _header_status())
        .select(
            "file_id",
            "file_name",
            "landed_at",
            "status",
            posexplode(entry_texts).alias("record_no", "text"),
        )
        .where("record_no > 0 OR status <> 'ok'")
        .withColumn("record_no", expr("bigint(nullif(record_no, 0))"))
    )


def _with_fields(records_df: DataFrame) -> DataFrame:
    """Add the 21 parsed fields. Records with reserved characters are URL-encoded for parsing, except commas and quotes."""
    encoded_text = expr(
        """IF(is_encoded, replace(replace(url_encode(text), '%2C', ','), '%22', '"'), text)"""
    )
    decode_exprs = (
        f"IF(is_encoded, url_decode(fields.{name}), fields.{name}) AS {name}"
        for name in SOURCE_COLUMNS
    )
    return (
        records_df.withColumn(
            "is_encoded",
            col("text").contains(_NUL) | col("text").contains(_NONCHARACTER),
        )
        .withColumn(
            "fields",
            from_csv(
                when(col("is_loaded"), encoded_text), SOURCE_FIELDS, {"escape": '"'}
            ),
        )
        .selectExpr(*records_df.columns, *decode_exprs)
    )


def _header_status() -> Column:
    text = col("csv_text")
    return (
        when(text.rlike(rf"{_PREAMBLE_PATTERN}{HEADER_PATTERN}(?:\r?\n|\z)"), "ok")
        .when(text.rlike(rf"{_PREAMBLE_PATTERN}\z"), "empty")
        .otherwise("bad_header")
    )


def _extract_records() -> Column:
    return regexp_extract_all("csv_text", lit(_RECORD_PATTERN), 0)


def _is_loaded() -> Column:
    return (col("status") == "ok") & ~_is_long(col("text"))


def _is_short(record: Column) -> Column:
    return ~record.rlike(rf"\A(?:{FIELD_PATTERN},){{{NB_FIELDS - 1}}}")


def _is_long(record: Column) -> Column:
    return record.rlike(rf"\A(?:{FIELD_PATTERN},){{{NB_FIELDS}}}")
