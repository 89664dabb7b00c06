"""Test secret spans against Python's regular expressions, and the Markov model on held-out strings.

All keys, tokens and passwords in this file are synthetic test data.
"""

import hashlib
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from repomart.llm.markov import generate_training_samples, train_model
from repomart.llm.queries import DOCUMENTS, secret_findings
from repomart.llm.secret_scan import MASK, PATTERN_KINDS, mask_secrets, scan_secrets
from repomart.sources.literals import literal_table
from tests.compare import get_physical_plan, sorted_rows
from tests.llm.corpus import documents_frame, make_documents, odd_documents, prose
from tests.samples import add_parquet_file

ACCESS_KEY = "AKIA" + "TESTONLY7" * 2
HEX = "0123456789abcdef" * 2
PIECES = [
    *(
        "password",
        "API_key",
        "apikey",
        "Token",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "😀",
        "\n",
        "abc",
        "hunter22",
    ),
    *(ACCESS_KEY, ACCESS_KEY[:19], HEX, HEX[:23]),
]


def expected_pattern_spans(text: str) -> list[str]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [(assignment_pattern, 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]
    spans = [
        (match.start(), kind, match.end())
        for kind, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [
        f"{PATTERN_KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_model(
        generate_training_samples(
            documents_frame(spark, make_documents(map(prose, range(100))))
        )
    )


def test_pattern_spans_match_python_regex(spark, tmp_path):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PIECES, k=30)) for _ in range(200)]
    texts += ["token:token:abcdefg", "é passwd=hunter22 " * 3000]
    rows = [*odd_documents(), *make_documents(texts)]
    add_parquet_file(tmp_path, DOCUMENTS, rows)
    expected = {
        row["doc_id"]: expected_pattern_spans(row["text"] or "") for row in rows
    }

    findings_df = secret_findings(spark, str(tmp_path))

    findings = findings_df.collect()
    assert Counter(row.doc_id for row in findings) == Counter(
        row["doc_id"] for row in rows
    )
    for row in findings:
        spans = expected[row.doc_id]
        assert [
            span for span in row.spans.split(",") if span.startswith(PATTERN_KINDS)
        ] == spans
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans) for kind in PATTERN_KINDS
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
    assert not any(
        node in get_physical_plan(findings_df)
        for node in ("Python", "Arrow", "Exchange")
    )


def test_assignment_span_includes_name_and_min_length_applies_only_to_value(
    spark, tmp_path
):
    cases = {
        '😀 Token = "hunter22"': "assign:2:19",
        "password=short": "",
        f"secret:{HEX}": "assign:0:39,hex:7:39",
        f"{HEX}api_key={ACCESS_KEY}": "hex:0:33,assign:32:62,access:40:62",
    }
    add_parquet_file(tmp_path, DOCUMENTS, make_documents(cases))

    findings = secret_findings(spark, str(tmp_path)).orderBy("doc_id").collect()

    for row, spans in zip(findings, cases.values(), strict=True):
        assert (
            ",".join(
                span for span in row.spans.split(",") if span.startswith(PATTERN_KINDS)
            )
            == spans
        )
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()


def test_model_distinguishes_held_out_keys_from_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        "0123456789abcdef",
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 40)))
        for alphabet in alphabets * 100
    ]
    nouns = "user value buffer index config stream window request handler element query object cache json".split()
    identifiers = [
        formatter(rng.sample(nouns, 4))
        for formatter in [
            "_".join,
            "/".join,
            lambda parts: "".join(map(str.title, parts)),
            lambda parts: "_".join(parts).upper(),
        ]
        * 75
    ]
    scanned_df = scan_secrets(
        documents_frame(
            spark, make_documents(f"see {token} here" for token in keys + identifiers)
        ),
        model,
    )
    flagged_ids = [
        row.doc_id
        for row in scanned_df.filter("array_contains(secrets.kind, 'random')").collect()
    ]
    assert sum(doc_id < len(keys) for doc_id in flagged_ids) >= 0.9 * len(keys)
    assert sum(doc_id >= len(keys) for doc_id in flagged_ids) <= 0.01 * len(identifiers)


def test_model_trains_on_labeled_samples_and_empty_input(spark):
    def train_and_score(samples):
        trained_model = train_model(
            literal_table(spark, samples, "token string, is_random boolean")
        )
        ratios = (
            trained_model.log_likelihood_ratio(lit(token))
            for token in ("xyxy", "abab", "é😀")
        )
        return spark.range(1).select(*ratios).first()

    labeled_samples = [
        ("xyxyxy", True),
        ("ababab", False),
        (None, True),
        ("xy", None),
        ("", False),
    ]
    random_score, non_random_score, non_ascii_score = train_and_score(
        labeled_samples * 20
    )
    assert random_score > 0 > non_random_score and non_ascii_score == 0
    assert train_and_score([]) == (0, 0, 0)


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark, model):
    cases = {
        f'😀 token = "{HEX}" and {ACCESS_KEY}': f'😀 token = "{MASK}" and {MASK}',
        f"{HEX} é": f"{MASK} é",
        f"secret=x.{HEX}.y.{HEX}.z!": f"secret={MASK}!",
        "use q7Zk2VxP9mWb4JfR8sLq now": f"use {MASK} now",
    }
    masked_df = mask_secrets(
        documents_frame(spark, [*make_documents(cases), *odd_documents()]), model
    )
    expected_df = documents_frame(
        spark, [*make_documents(cases.values()), *odd_documents()]
    )
    assert sorted_rows(masked_df.drop("n_chars")) == sorted_rows(
        expected_df.drop("n_chars")
    )


def test_empty_input_returns_no_findings(spark):
    empty_df = documents_frame(spark, [])
    assert scan_secrets(
        empty_df, train_model(generate_training_samples(empty_df))
    ).isEmpty()
