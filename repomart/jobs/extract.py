"""Extract: load delivered CSV files as-is into the raw table, and quarantine rejected files and records."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repomart.functions.times import timestamp_literal
from repomart.jobs.parallel import parallel_map
from repomart.operators.joins import join_lookup
from repomart.operators.order_statistics import value_positions
from repomart.sources import schemas, storage
from repomart.sources.deliveries import Delivery
from repomart.sources.warehouse import Warehouse

RAW_TABLE = "raw_repos"
REJECTED_TABLE = "refused_deliveries"
TABLE_SCHEMAS = {RAW_TABLE: schemas.EXTRACTED_RECORDS, REJECTED_TABLE: schemas.REFUSALS}

logger = logging.getLogger(__name__)


def run_extract(
    warehouse: Warehouse, delivery: Delivery, extracted_at: datetime
) -> int:
    """Overwrite the raw and rejected tables, and return the number of raw rows written."""
    with storage.working_folder(warehouse.spark, warehouse.root) as staging_dir:
        staged_paths = stage_delivery(
            Warehouse(warehouse.spark, staging_dir),
            delivery,
            timestamp_literal(extracted_at),
        )

        def replace_table(name: str) -> int:
            warehouse.clear(name, TABLE_SCHEMAS[name])
            warehouse.adopt(name, staged_paths[name])
            return warehouse.read(name, TABLE_SCHEMAS[name]).count()

        loaded_count, rejected_count = parallel_map(
            warehouse.spark, replace_table, TABLE_SCHEMAS
        )
    logger.info("%s: %d rows", RAW_TABLE, loaded_count)
    if rejected_count:
        logger.warning(
            "%d files or records were set aside in %s", rejected_count, REJECTED_TABLE
        )
    return loaded_count


def stage_delivery(
    staging: Warehouse, delivery: Delivery, extracted_at: Column
) -> dict[str, str]:
    """Split and parse the delivery once, and return the directory of staged files for each table.

    Nothing is rewritten if the delivery is already staged, even if some files have since been moved out.
    """
    if not staging.has(REJECTED_TABLE):
        parse_results = staging.replace(
            RAW_TABLE, delivery.outcomes(extracted_at), partition_by=["is_loaded"]
        )
        staging.replace(REJECTED_TABLE, Delivery.refusals_among(parse_results))
    loaded_path = f"{staging.table_path(RAW_TABLE)}/is_loaded=true"
    return {RAW_TABLE: loaded_path, REJECTED_TABLE: staging.table_path(REJECTED_TABLE)}


def read_raw(warehouse: Warehouse) -> DataFrame:
    """Read the raw table from the warehouse."""
    return warehouse.read(RAW_TABLE, schemas.EXTRACTED_RECORDS)


def to_listings(raw_df: DataFrame) -> DataFrame:
    """Replace ``file_id`` and ``record_no`` with a global ``row_id`` that increases across files.

    Each file's offset depends only on earlier files, so adding a file with a higher id changes no existing ``row_id``.
    """
    file_lengths = raw_df.groupBy("file_id").agg(F.max("record_no").alias("length"))
    file_offsets = storage.materialize(
        value_positions(file_lengths, [], "file_id", weight="length")
    )
    joined_df = join_lookup(raw_df, file_offsets, ["file_id"], frequency="rows_equal")
    return joined_df.selectExpr(
        "rows_below + record_no AS row_id", *raw_df.drop("file_id", "record_no").columns
    )
