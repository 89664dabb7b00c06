"""Tests for CSV ingestion and export. All data is synthetic; malformed input is intentional."""

import csv
import gzip
import io
import random
from pathlib import Path

import pytest

from repomart.functions.times import timestamp_literal
from repomart.sources.csv_files import read_csv_files
from repomart.sources.deliveries import NULL_TOKENS, Delivery, file_checks
from repomart.sources.literals import literal_table
from repomart.sources.schemas import DELIVERIES, SOURCE_COLUMNS
from repomart.sources.warehouse import Warehouse
from tests.compare import assert_same_table, get_physical_plan, sorted_rows
from tests.samples import (
    AS_OF,
    HEADER,
    awkward_files,
    csv_text,
    make_delivered_file,
    create_df,
    listing,
)

FRAGMENTS = [
    "a",
    "é",
    "😀",
    " ",
    "\t",
    ",",
    '"',
    '""',
    "\\",
    "\n",
    "\r\n",
    "\n\n",
    "#",
    "'",
    "None",
]


def generate_random_text(rng: random.Random, fragments: list[str] = FRAGMENTS) -> str:
    return "".join(rng.choices(fragments, k=rng.randrange(5)))


def random_file(seed: int) -> str:
    rng = random.Random(seed)
    buffer = io.StringIO()
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=seed % 2
    )
    writer.writerow(HEADER.split(","))
    writer.writerows(
        [
            generate_random_text(rng)
            for _ in range(rng.choice([0, 1, 20, 21, 21, 21, 22]))
        ]
        for _ in range(30)
    )
    return buffer.getvalue()


@pytest.fixture(scope="module")
def texts() -> list[str]:
    unescaped_quotes_csv = f'{HEADER}\nMaps,disk,o/disk,a 5" disk,Quill\nMaps,tape,o/tape,"two\nlines",7"\n   \n'
    long_field_csv = f'{HEADER}\nMaps,long,o/long,"' + 'a ""b"",\n' * 400 + '",Quill'
    return [
        *(file["csv_text"] for file in awkward_files()[1:]),
        unescaped_quotes_csv,
        long_field_csv,
        *map(random_file, range(4)),
    ]


def parse_with_python_csv(texts: list[str]) -> list[tuple]:
    rows = []
    for file_id, text in enumerate(texts, 1):
        header, *records = [
            record
            for record in csv.reader(io.StringIO(text.removeprefix("\N{BOM}")))
            if record
        ] or [None]
        for record_no, fields in enumerate(
            records if header == HEADER.split(",") else [], 1
        ):
            if len(fields) <= 21:
                values = [None if field in NULL_TOKENS else field for field in fields]
                rows.append((file_id, record_no, *values, *[None] * (21 - len(fields))))
    return rows


def load_raw_rows(delivery: Delivery) -> list[tuple]:
    return sorted_rows(
        delivery.raw_rows(timestamp_literal(AS_OF)).select(
            "file_id", "record_no", *SOURCE_COLUMNS
        )
    )


def create_deliveries_df(spark, texts: list[str]):
    return create_df(
        spark,
        [make_delivered_file(file_id, text) for file_id, text in enumerate(texts, 1)],
        DELIVERIES,
    )


def test_parsing_matches_python_csv(spark, texts):
    assert load_raw_rows(
        Delivery.of_texts(create_deliveries_df(spark, texts))
    ) == parse_with_python_csv(texts)


def test_skips_shuffle_when_input_has_enough_partitions(spark, texts):
    files_df = create_deliveries_df(spark, texts).repartition(
        4 * spark.sparkContext.defaultParallelism
    )
    delivery = Delivery.of_texts(files_df)
    assert "hashpartitioning" not in get_physical_plan(delivery.entries)
    assert load_raw_rows(delivery) == parse_with_python_csv(texts)


@pytest.mark.parametrize("split_bytes", [2**27, 701])
def test_parsed_rows_are_independent_of_split_size(
    spark, texts, tmp_path, configure, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    for file_id, text in enumerate(texts, 1):
        (tmp_path / f"{file_id:03}.csv").write_bytes(text.encode())

    delivery = read_csv_files(spark, str(tmp_path))

    assert load_raw_rows(delivery) == parse_with_python_csv(texts)
    expected_df = Delivery.of_texts(create_deliveries_df(spark, texts)).refusals()
    assert_same_table(delivery.refusals().drop("text"), expected_df.drop("text"))


def test_reads_compressed_and_uncompressed_files_matching_glob(spark, tmp_path):
    texts = [random_file(20), random_file(21)]
    (tmp_path / "a b.csv.gz").write_bytes(gzip.compress(texts[0].encode()))
    (tmp_path / "c.csv").write_bytes(texts[1].encode())
    (tmp_path / "notes.txt").write_text(random_file(22))
    assert load_raw_rows(
        read_csv_files(spark, f"{tmp_path}/*.csv*")
    ) == parse_with_python_csv(texts)


@pytest.mark.parametrize("split_bytes", [2**27, 301])
def test_reports_all_rejected_files_and_records(
    spark, tmp_path, configure, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    valid_line = "Maps,a,o/a\n"
    unclosed_quote_line = 'Maps,b,"o/b\n'
    bodies = {
        "_a.csv": valid_line,
        "b [1].csv": valid_line + unclosed_quote_line + valid_line * 30,
        "c%20é.csv": unclosed_quote_line
        + valid_line * 30
        + 'Maps,c,o/c,"quoted"\n'
        + valid_line,
        "d.csv": unclosed_quote_line + valid_line * 200,
    }
    for name, body in bodies.items():
        (tmp_path / name).write_text(f"{HEADER}\n{body}")
    (tmp_path / "e.csv").touch()

    delivery = read_csv_files(spark, str(tmp_path), max_record_bytes=1_000)

    rejections = sorted_rows(delivery.refusals().drop("file_id"))
    assert [row[:2] for row in load_raw_rows(delivery)] == [(2, 1), (3, 2)]
    assert list(dict.fromkeys(row[:3] for row in rejections)) == [
        ("_a.csv", None, "hidden_name"),
        ("b [1].csv", 2, "broken_quotes"),
        ("c%20é.csv", 1, "broken_quotes"),
        ("d.csv", 1, "too_long"),
        ("e.csv", None, "empty"),
    ]
    assert sum(text.count("o/a") for *_, text in rejections) == 260


def test_empty_directory_returns_empty_delivery(spark, tmp_path):
    assert read_csv_files(spark, str(tmp_path)).entries.isEmpty()


def test_parser_reserved_characters_do_not_corrupt_records(spark):
    values = ["a\0b", "\0", f'50% + "{chr(0xFFFF)}", é', "\\", "a\rb", "\r", "%2C"]
    text = csv_text(
        listing(i, domain=value, description=value, license="N/A")
        for i, value in enumerate(values)
    )
    assert load_raw_rows(
        Delivery.of_texts(create_deliveries_df(spark, [text]))
    ) == parse_with_python_csv([text])


def test_very_large_field_is_not_truncated(spark):
    description = 'line, with "quotes"\n' * 150_000
    text = f'{HEADER}\nMaps,long,o/long,"' + description.replace('"', '""') + '"'
    [row] = load_raw_rows(Delivery.of_texts(create_deliveries_df(spark, [text])))
    assert row[5] == description


def test_file_truncated_inside_quotes_keeps_earlier_records(spark):
    files_df = create_deliveries_df(spark, [f'{HEADER}\nMaps,a,o/a\nMaps,b,o/b,"cut o'])
    assert [row[4] for row in load_raw_rows(Delivery.of_texts(files_df))] == [
        "o/a",
        "o/b",
    ]


def test_file_checks_count_valid_short_and_long_records(spark):
    records = ["," * 20, '"a,\nb"' + "," * 20, "," * 19, "," * 21, '"",' * 30]
    files_df = create_deliveries_df(
        spark,
        ["\n".join([HEADER, "", *records]), HEADER, "", f"{HEADER},More\n{records[0]}"],
    )
    assert sorted_rows(file_checks(files_df).drop("file_name")) == [
        (1, "ok", 5, 1, 2, 3),
        (2, "ok", 0, 0, 0, 0),
        (3, "empty", 0, 0, 0, 0),
        (4, "bad_header", 0, 0, 0, 0),
    ]


def read_exported_files(warehouse: Warehouse, name: str) -> list[list[list[str]]]:
    """Return the rows of each exported file, parsed with Python's ``csv`` module."""
    files = sorted(Path(warehouse.export_path(name)).glob("*.csv"))
    return [
        list(csv.reader(io.StringIO(file.read_bytes().decode(), newline="")))
        for file in files
    ]


def test_export_round_trips_arbitrary_text(spark, warehouse):
    rng = random.Random(8)
    values = [
        None,
        "",
        '"q"\0',
        *(generate_random_text(rng, [*FRAGMENTS, "\r", "\0"]) for _ in range(1_000)),
    ]
    rows = [(text, i, text) for i, text in enumerate(values)]
    df = warehouse.replace(
        "texts", literal_table(spark, rows, "first string, no bigint, last string")
    )

    warehouse.export("texts", df, order=["no"])

    assert_same_table(warehouse.read_export("texts"), df)
    expected_rows = [[text or "", str(i), text or ""] for i, text in enumerate(values)]
    assert read_exported_files(warehouse, "texts") == [[df.columns, *expected_rows]]


def test_exports_arrays_booleans_and_timestamps_as_text_with_source_headers(
    spark, tmp_path, configure
):
    configure("spark.sql.session.timeZone", "Asia/Kolkata")
    warehouse = Warehouse(spark, str(tmp_path), source_headers=True)
    row = {
        "topics_list": ["a", "b"],
        "has_wiki": True,
        "created_at": AS_OF.replace(microsecond=999_999),
    }
    warehouse.export(
        "repos",
        create_df(
            spark,
            [row],
            "topics_list array<string>, has_wiki boolean, created_at timestamp",
        ),
    )
    assert read_exported_files(warehouse, "repos") == [
        [
            ["topics_list", "Has Wiki", "Created At"],
            ["a,b", "True", "2026-03-15 00:00:00+00:00"],
        ]
    ]


def test_export_preserves_sort_order_across_files(spark, warehouse, configure):
    configure("spark.sql.adaptive.enabled", False)
    warehouse.export("numbers", spark.range(100), order=["-id"])
    files = read_exported_files(warehouse, "numbers")
    assert len(files) > 1
    assert [int(number) for _, *rows in files for (number,) in rows] == list(
        range(99, -1, -1)
    )
