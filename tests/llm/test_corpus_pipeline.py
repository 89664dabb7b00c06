"""End-to-end tests for the corpus pipeline, with an injected test case for each stage."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from repomart.llm.__main__ import main as run_query
from repomart.llm.queries import BENCHMARK, DOCUMENTS
from repomart.llm.secret_scan import MASK
from repomart.sources.storage import materialize
from tests.llm.corpus import (
    make_document,
    documents_frame,
    make_documents,
    odd_documents,
    prose,
    replace_words,
    load_vocabulary,
)
from tests.samples import add_parquet_file


def test_each_stage_handles_its_cases_and_clean_documents_are_packed(spark, tmp_path):
    item = prose(500, 30)
    clean_docs = make_documents(map(prose, range(30)))
    injected_docs = [
        make_document(100, "αβγδ εζηθ ικλμ " * 20, lang=None),
        make_document(101, clean_docs[0]["text"]),
        make_document(102, replace_words(clean_docs[1]["text"], 0.01)),
        make_document(103, f"{prose(103)} {item} {prose(104)}"),
        make_document(104, f"{prose(105)} password=hunter22 end"),  # Dummy password.
    ]
    add_parquet_file(tmp_path, BENCHMARK, [{"item_id": 1, "text": item}])
    docs = source_docs = documents_frame(
        spark, [*clean_docs, *injected_docs, *odd_documents()]
    )

    removed = {}
    for name, stage in corpus_pipeline.STAGES:
        stage_input, docs = docs, materialize(stage(spark, docs, str(tmp_path)))
        removed[name] = {
            row.doc_id
            for row in stage_input.select("doc_id")
            .exceptAll(docs.select("doc_id"))
            .collect()
        }
        assert stage_input.columns == source_docs.columns
    assert removed == {
        "language_id": {100, 9000, 9001, 9002, 9003},
        "near_dedup": {101, 102, 9103},
        "decontamination": {103},
        "secret_scan": set(),
        "packing": set(),
    }
    assert stage_input.filter("n_chars <> length(text)").isEmpty()

    ids = defaultdict(list)
    tokenizer = Tokenizer.from_file(load_vocabulary().path)
    for chunk in docs.orderBy("piece").collect():
        ids[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert [tokenizer.decode(ids[row["doc_id"]][:-1]) for row in clean_docs] == [
        row["text"] for row in clean_docs
    ]
    assert tokenizer.decode(ids[104][:-1]) == f"{prose(105)} password={MASK} end"


@pytest.mark.parametrize(
    ("main", "names"), [(corpus_pipeline.main, []), (run_query, ["quality_verdicts"])]
)
def test_cli_handles_empty_tables(spark, tmp_path, main, names):
    for table in (DOCUMENTS, BENCHMARK):
        add_parquet_file(tmp_path, table, [])
    main([*names, "--data", str(tmp_path), "--output", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").isEmpty()
