"""End-to-end pipeline: run extract, transform and load in order."""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Row

from repomart.jobs.extract import run_extract
from repomart.jobs.load import LoadResult, run_load
from repomart.jobs.transform import run_transform
from repomart.sources.deliveries import Delivery
from repomart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class StepFailedError(Exception):
    """Raised when a step fails. Outputs of earlier steps are persisted, so the run can resume from ``step``."""

    def __init__(self, step: str):
        super().__init__(f"The {step} step failed.")
        self.step = step


@dataclass(frozen=True)
class RunReport:
    """Row counts and audit metrics from the extract, transform and load steps."""

    raw_rows: int
    audit: Row
    tables: list[LoadResult]


def run_elt(
    warehouse: Warehouse, read_delivery: Callable[[], Delivery], as_of: datetime
) -> RunReport:
    """Rebuild every warehouse table from the delivered files, stopping at the first failed step.

    ``read_delivery`` is a callable so that the read, and any error it raises, is attributed to the extract step.
    """
    with step("extract"):
        raw_row_count = run_extract(warehouse, read_delivery(), as_of)
    with step("transform"):
        audit = run_transform(warehouse, as_of)
    with step("load"):
        load_results = run_load(warehouse)
    return RunReport(raw_row_count, audit, load_results)


@contextmanager
def step(name: str) -> Iterator[None]:
    """Log a step's duration and wrap any failure in ``StepFailedError``."""
    start_time = time.monotonic()
    try:
        yield
    except StepFailedError:
        raise
    except Exception as error:
        logger.error(
            "%s failed after %.1f s: %s", name, time.monotonic() - start_time, error
        )
        raise StepFailedError(name) from error
    logger.info("%s took %.1f s", name, time.monotonic() - start_time)
