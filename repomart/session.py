"""SparkSession setup tuned for these jobs. The library's results do not depend on these settings."""

import io
import zipfile
from collections.abc import Mapping
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from repomart.sources.storage import create_scratch_folder, write_bytes

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike legacy INT96 timestamps, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Avoids several JVM calls each time a column expression is built.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full run has more stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods and would interpret them for every row.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    name: str = "repomart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master, memory and partition count are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package so executors can import it even if it is only on the driver's Python path."""
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        return  # Already running from an archive distributed with --py-files.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    scratch_dir = create_scratch_folder(spark)
    path = f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
