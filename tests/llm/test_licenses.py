"""Test the containment join against brute force and phrase matching against pure Python, using synthetic notices."""

import random
import re
from collections import Counter
from itertools import product

import pytest

from repomart.llm.license_templates import TEMPLATES
from repomart.llm.licenses import PHRASES, find_matching_blocks, scan_licenses
from tests.compare import sorted_rows
from tests.llm.corpus import (
    make_document,
    documents_frame,
    make_documents,
    odd_documents,
    prose,
)


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def expected_mentions(doc_id: int, text: str | None) -> tuple:
    tokens = words(text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(tokens))
        if phrase.startswith(tokens[start])
        and tokens[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        doc_id,
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        *labels,
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(1)
    tokens = [f"w{i}" for i in range(40)]
    templates = [
        rng.choices(tokens, range(1, 41), k=length)
        for length in (1, 3, 4, 5, 9, 17, 30)
    ]
    texts = [rng.choices(tokens, range(1, 41), k=length) for length in range(0, 150, 7)]
    expected = []
    for template_id, template in enumerate(templates):
        stride = min(2**power for power in range(9) if 2**power >= len(template))
        for doc_id, text in enumerate(texts):
            for start in range(0, len(text), stride):
                overlap = len(set(template) & set(text[start : start + 2 * stride]))
                if overlap / len(set(template)) >= threshold:
                    expected.append((doc_id, start, template_id, overlap))

    documents_df = documents_frame(spark, make_documents(map(" ".join, texts)))
    matches_df = find_matching_blocks(
        documents_df,
        [("label", "family", " ".join(template)) for template in templates],
        threshold,
    )

    assert expected and sorted_rows(
        matches_df.select("doc_id", "first_word", "template", "overlap")
    ) == sorted(expected)


@pytest.fixture(scope="module")
def cases() -> dict[str, list[str]]:
    return {
        f"{prose(1)}\nLicensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
        "# Redistribution and use in source and\n# binary form, with or without\n# modification, are allowed provided"
        f"\n# that the following conditions are met. All Rights Reserved. {prose(2)}": [
            "all-rights-reserved",
            "bsd",
        ],
        "It is licensed under the GNU Lesser General Public License.": ["lgpl"],
        "Released under the BSD license": [],
        "MIT_License, cc by cc-BY; Apache\n\nLICENSE, gnu general public license": [
            "apache",
            "cc-by",
            "gpl",
            "mit",
        ],
        "MİT license, mit license, permit license, apache": [],
        "license": [],
    }


def test_labels_notices_and_phrases_with_edge_case_rows(spark, cases):
    rows = [*make_documents(cases), *odd_documents()]
    findings = scan_licenses(documents_frame(spark, rows).coalesce(1)).collect()
    expected = Counter(expected_mentions(row["doc_id"], row["text"]) for row in rows)
    assert Counter((*row[:5], *row.base_labels) for row in findings) == expected
    by_id = {row.doc_id: row for row in findings}
    assert [by_id[doc_id].labels for doc_id in range(len(cases))] == list(
        cases.values()
    )
    assert [by_id[doc_id].score for doc_id in (0, 3, 9000)] == [1, 0, 0]


@pytest.mark.parametrize("distance", [0, 3, 200])
def test_two_notices_from_same_family_yield_exactly_their_labels(spark, distance):
    pairs = [
        (first, second)
        for first, second in product(TEMPLATES, repeat=2)
        if first[1] == second[1]
    ]
    cases = {
        f"{prose(1, prefix_length)} {first[2]}\n{prose(2, distance)}\n{second[2]}": sorted(
            {first[0], second[0]}
        )
        for (first, second), prefix_length in product(pairs, [*range(8), 19, 30])
    }
    findings_df = scan_licenses(
        documents_frame(spark, make_documents(cases)), phrases={"absent phrase": "none"}
    )
    labels = [row.labels for row in findings_df.orderBy("doc_id").collect()]
    mismatches = [
        (text, actual)
        for text, actual in zip(cases, labels, strict=True)
        if actual != cases[text]
    ]
    assert not mismatches, f"{len(mismatches)} of {len(cases)}: {mismatches[:3]}"


def test_reordered_notice_yields_one_label_with_or_without_distant_notice(spark):
    reordered = "4.0 International License, of the Attribution and NonCommercial kind, as written by Creative Commons"
    texts = [reordered, f"{reordered} {prose(1)} Licensed under CC BY-SA 4.0"]
    findings = (
        scan_licenses(documents_frame(spark, make_documents(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in findings] == [
        ["cc-by-nc"],
        ["cc-by", "cc-by-nc", "cc-by-sa"],
    ]


def test_notices_in_texts_with_same_doc_id_do_not_suppress_each_other(spark):
    rows = [
        make_document(None, f"Licensed under the GNU {variant} General Public License")
        for variant in ("Lesser", "Affero")
    ]
    assert [
        row.labels for row in scan_licenses(documents_frame(spark, rows)).collect()
    ] == [["agpl", "lgpl"]] * 2


def test_handles_empty_input_and_rejects_empty_template(spark):
    assert scan_licenses(documents_frame(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(documents_frame(spark, []), [("none", "none", "...")])
