"""Test data builders. All repositories, owners and text are synthetic; malformed values are intentional."""

import csv
import io
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repomart.sources import schemas, tables

AS_OF = datetime(2026, 3, 15, tzinfo=timezone.utc)
MORNING = datetime(2026, 3, 14, 8, tzinfo=timezone.utc)
EVENING = datetime(2026, 3, 14, 20, tzinfo=timezone.utc)
HEADER = ",".join(schemas.HEADER_TO_COLUMN)

_DEFAULT_VALUES = {
    "domain": "Robotics",
    "repository_name": "tool",
    "description": "A tool",
    "primary_language": "Quill",
    "stars": "100",
    "forks": "10",
    "watchers": "100",
    "open_issues": "1",
    "has_wiki": "True",
    "has_pages": "False",
    "has_projects": "True",
    "size_kb": "500",
    "created_at": "2020-01-01T00:00:00Z",
    "updated_at": "2026-03-10T00:00:00Z",
    "pushed_at": "2026-03-01T00:00:00Z",
    "default_branch": "main",
    "owner_login": "owner",
    "owner_type": "Organization",
    "license": "Open 1.0",
    "topics": "arm,gripper",
}

_RAW_COUNTS = [
    "0",
    "1",
    "7",
    "7",
    "1.9",
    "-0.5",
    "1e3",
    " 740 ",
    "+12",
    "1,234",
    "2.4k",
    "?",
    "1e30",
    "-1",
    None,
]
_RAW_BOOLEANS = ["True", "False", "true", "TRUE", "1", "0", "yes", "True ", None]
_RAW_TIMESTAMPS = [
    "2009-12-31T23:59:59Z",
    "2009-12-31T23:30:00-01:00",
    "2015-11-07",
    "2017-04-01 00:00:00",
    "1970-01-01T00:00:00Z",
    "2025-03-14T00:00:00Z",
    "2025-03-14T00:00:01Z",
    "2025-12-14T00:00:00Z",
    "2025-12-14T00:00:00.250+00:00",
    "2026-03-14T12:00:00Z",
    "2026-03-15T00:00:01Z",
    "2021-02-30",
    "14/03/2021",
    "2021",
    None,
]
_EDGE_CASE_VALUES = {
    "domain": ["Robotics"] * 4
    + [
        "\u00a0Robotics\t",
        "robotics",
        "Maps",
        "e-Learning",
        "Écologie",
        "*",
        " ",
        None,
    ],
    "description": [
        'say "hi", twice',
        "two\nlines",
        "crlf\r\n\r\nend",
        "back\\slash\\",
        " padded ",
        "#1",
        "地図",
        None,
    ],
    "primary_language": [
        "Quill",
        "Quill",
        "quill",
        "T++",
        "a.b",
        "x`y'z",
        "domain",
        "Élan\u3000",
        "Zed",
        " ",
        None,
    ],
    "stars": _RAW_COUNTS
    + ["5000", "5001", "20000", "50001", "100000", "100001", "400000", "400000"],
    "forks": _RAW_COUNTS + ["30", "45", "900"],
    "open_issues": _RAW_COUNTS,
    "size_kb": ["-2", "0", "1000", "1001", "10001", "100001", None],
    "has_wiki": _RAW_BOOLEANS,
    "has_pages": _RAW_BOOLEANS,
    "created_at": _RAW_TIMESTAMPS,
    "updated_at": _RAW_TIMESTAMPS,
    "pushed_at": _RAW_TIMESTAMPS,
    "default_branch": [
        "main",
        "Main",
        "main ",
        None,
        *(f"release-{i}" for i in range(10)),
    ],
    "owner_login": [
        "big",
        "big",
        "big",
        "Big",
        "big ",
        None,
        *(f"owner-{i}" for i in range(12)),
    ],
    "owner_type": ["Organization", " Organization", "User", "user", "Bot", None],
    "license": [
        'The "Fair", Use',
        "No License",
        " ",
        None,
        *(f"Open {i}.0" for i in range(21)),
    ],
    "topics": [
        "a, b,,a ,",
        "a,b",
        "b,c",
        "c,d",
        "A,\u2003e f\t",
        "x,y,z",
        "y,z",
        "ü,😀",
        ",",
        None,
    ],
}


def listing(row_id: int, full_name: str | None = "", **values) -> dict:
    """Build a valid raw listing. ``full_name`` defaults to a name derived from ``row_id``."""
    name = f"owner/tool-{row_id}" if full_name == "" else full_name
    return {
        "row_id": row_id,
        "full_name": name,
        **_DEFAULT_VALUES,
        "source_file": "a.csv",
        "extracted_at": MORNING,
        **values,
    }


def make_snapshot(
    snapshot_id: int, full_name: str | None, offset_hours: float, **values
) -> dict:
    """Build a valid snapshot fetched ``offset_hours`` after ``AS_OF``."""
    fetched_at = AS_OF + timedelta(hours=offset_hours)
    timestamps = {
        "fetched_at": fetched_at,
        "received_at": fetched_at,
        "pushed_at": AS_OF,
    }
    defaults = {
        "domain": "Robotics",
        "repository_name": "tool",
        "stars": 100,
        "forks": 10,
        "topics": ["arm"],
    }
    return {
        "snapshot_id": snapshot_id,
        "full_name": full_name,
        **timestamps,
        **defaults,
        **values,
    }


def make_delivered_file(
    file_id: int, csv_text: str, landed_at: datetime = MORNING
) -> dict:
    """Build a row for the deliveries table."""
    return {
        "file_id": file_id,
        "file_name": f"{file_id:03}.csv",
        "landed_at": landed_at,
        "csv_text": csv_text,
    }


def csv_text(listings: Iterable[Mapping], line_terminator: str = "\n") -> str:
    """Serialize listings as CSV text with a header row."""
    buffer = io.StringIO()
    csv.DictWriter(
        buffer,
        schemas.SOURCE_COLUMNS,
        extrasaction="ignore",
        lineterminator=line_terminator,
    ).writerows(listings)
    return HEADER + line_terminator + buffer.getvalue()


def awkward_listings(count: int = 600, seed: int = 1) -> list[dict]:
    """Generate shuffled listings with ties, boundary values and malformed values. One hot key has a third of the rows."""
    rng = random.Random(seed)
    names = [
        None,
        "owner/Tool-1",
        "owner/tool-1 ",
        *(f"owner/tool-{i}" for i in range(count // 2)),
    ]
    rows = [
        listing(
            3 * i + 1,
            "big/promoted" if i % 3 == 0 else rng.choice(names),
            **{
                column: rng.choice(values)
                for column, values in _EDGE_CASE_VALUES.items()
            },
        )
        for i in range(1, count)
    ]
    rows.append(listing(0, "big/promoted"))
    rng.shuffle(rows)
    return rows


def awkward_snapshots(count: int = 400, seed: int = 2) -> list[dict]:
    """Generate shuffled snapshots with duplicates, tied timestamps, late arrivals and invalid values."""
    rng = random.Random(seed)
    names = [None, "new/one", "new/two", *(f"owner/tool-{i}" for i in range(40))]
    rows = []
    for i in range(count):
        row = make_snapshot(
            i,
            "big/promoted" if i % 3 == 0 else rng.choice(names),
            rng.randrange(0, 72, 3),
        )
        row["received_at"] += timedelta(seconds=rng.choice([2, 3_600, 3_601, 200_000]))
        row["pushed_at"] = rng.choice(
            [None, row["fetched_at"], row["fetched_at"] - timedelta(days=91), AS_OF]
        )
        row["stars"] = rng.choice(
            [None, -1, 0, 1, 5_000, 5_001, 20_001, 100_000, 100_001]
        )
        row["forks"] = rng.choice([None, -1, 0, 5, 60, 700])
        row["topics"] = rng.choice(
            [None, [], ["a", " a", None, ""], ["b", "B"], ["c\u00a0", "a"]]
        )
        rows.append(
            row
            | {
                column: rng.choice(_EDGE_CASE_VALUES[column])
                for column in ("domain", "primary_language", "license")
            }
        )
    rows += rng.sample(rows, count // 10)
    rng.shuffle(rows)
    return rows


def awkward_files() -> list[dict]:
    """Build deliveries with mixed line endings, missing and extra fields, a duplicate file and invalid files."""
    first, second, third = (awkward_listings(90, seed) for seed in (3, 4, 5))
    ragged_records = (
        'Maps,short,owner/short,"None",NA,12\n\n'
        + "x," * 21
        + "\n"
        + '"a,b",' * 24
        + "end"
    )
    return [
        make_delivered_file(1, csv_text(first), EVENING),
        make_delivered_file(2, "\ufeff" + csv_text(second, "\r\n") + "\r\n"),
        make_delivered_file(4, "\n" + csv_text(third) + ragged_records),
        make_delivered_file(5, csv_text(first)),
        make_delivered_file(6, HEADER),
        make_delivered_file(7, "\r\n\n"),
        make_delivered_file(8, csv_text(first).replace("Stars Count", "Stars")),
        make_delivered_file(9, "Error 503: try again later\n", EVENING),
    ]


def make_edge_case_views() -> list[dict]:
    """Build saved views with unset, empty, duplicate, contradictory and misspelled filters."""
    settings = [
        {},
        {"domains": [], "languages": [], "top_n": 2},
        {"domains": ["Maps", "Maps", None, "*"], "is_active": False},
        {"domains": [None]},
        {"domains": ["ROBOTICS"]},
        {"owner_types": ["User", None], "is_stale": True, "top_n": 1_000},
        {"star_tiers": ["Rising (<5K)"], "languages": ["Quill", ""], "year_from": 2010},
        {"year_from": 2020, "year_to": 2015},
        {"year_to": 2015, "top_n": 0},
        {"is_active": True, "is_stale": True, "top_n": -1},
    ]
    return [{"view_id": view_id, **setting} for view_id, setting in enumerate(settings)]


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str = schemas.LISTINGS
) -> DataFrame:
    """Create a DataFrame from rows, filling missing fields with null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def add_parquet_file(
    data_dir: Path, table: tables.InputTable, rows: Iterable[Mapping]
) -> str:
    """Append one Parquet file to an input table under ``data_dir`` and return the table path."""
    path = Path(table.path_in(str(data_dir)))
    path.mkdir(parents=True, exist_ok=True)
    # Spark skips hidden files, so a running stream never reads a partially written file.
    temp_path = path / ".writing"
    pq.write_table(_to_arrow_table(rows, table.schema), temp_path)
    temp_path.rename(path / f"part-{len(list(path.iterdir()))}.parquet")
    return str(path)


def _to_arrow_table(rows: Iterable[Mapping], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))
