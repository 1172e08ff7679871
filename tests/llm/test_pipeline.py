"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from reviewmill.llm.queries import SCHEMAS
from reviewmill.sources.storage import materialize_for_application
from tests.llm.corpus import (
    assert_input_columns_preserved,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_classifiers import generate_toxicity_sample
from tests.support.frames import collect_multiset, create_df

TOXIC = 1000
COPY = 1001
BOILERPLATE = 1002
REFLOWED = 1003
LEAK = 1004
SCRAP = 1007
LONG = 1008
CONFLICTING_COLUMNS = (
    "score",
    "removed_lines",
    "whole",
    "kept",
    "spans",
    "contaminated",
    "target",
    "copies",
    "taken",
)
UNIQUE_LINE = " ".join(f"own{i}" for i in range(200))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(18)
    texts = {i: generate_toxicity_sample(rng, i % 4 == 0) for i in range(300)}
    original_words = generate_text(rng, 200).split()
    benchmark_text = generate_text(rng, 30)
    texts |= {
        999: " ".join(original_words),
        TOXIC: generate_toxicity_sample(rng, True),
        COPY: texts[1],
        BOILERPLATE: f"{texts[2]}\n{UNIQUE_LINE}",
        SCRAP: f"{' '.join(original_words)}\nits own line",
        REFLOWED: "\n".join(
            " ".join(original_words[start : start + 40]) for start in range(0, 200, 40)
        ),
        LEAK: f"{generate_text(rng, 50)} {benchmark_text}",
        1005: None,
        1006: "",
    }
    tables = {
        "documents": [
            (i, text, "aa", [None, "x", "y"][i % 3], text and len(text) or 0)
            for i, text in texts.items()
        ],
        "labels": [(i, 1, int(i % 4 == 0)) for i in range(300)],
        "benchmark": [(1, benchmark_text)],
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        create_df(spark, rows, SCHEMAS[name]).write.parquet(
            str(path / f"{name}.parquet")
        )
    return str(path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    docs_df = docs_df.union(docs_df.filter("doc_id = 3")).union(
        create_df(spark, [(None,) * 5], SCHEMAS["documents"])
    )
    docs_df = with_conflicting_columns(docs_df, *CONFLICTING_COLUMNS)
    expected_removed_ids = {
        "toxicity": {TOXIC, *range(0, 300, 4)},
        "line_dedup": {COPY, SCRAP},
        "near_dedup": {REFLOWED},
        "decontamination": {LEAK},
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize_for_application(stage(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes
        assert (
            set(collect_by_id(docs_df, "text"))
            - set(collect_by_id(filtered_df, "text"))
            == expected_removed_ids[name]
        )
        docs_df = filtered_df
    assert collect_by_id(docs_df, "text", "n_chars")[BOILERPLATE] == (
        UNIQUE_LINE,
        len(UNIQUE_LINE),
    )
    assert set(collect_multiset(docs_df, "doc_id").values()) == {1}

    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert set(collect_multiset(mixed_df, "doc_id").values()) <= {1, 2}
    total_words = sum(
        len((text or "").split()) for text in collect_by_id(docs_df, "text").values()
    )
    assert mixed_df.groupBy().sum("size").first()[0] == pytest.approx(
        1.5 * total_words, rel=0.02
    )
    assert_input_columns_preserved(mixed_df, *CONFLICTING_COLUMNS)


def test_run_preserves_long_text_and_deletes_intermediate_tables(
    spark, folder, monkeypatch
):
    long_text = "\n".join(f"line{i} of{i} many{i}" for i in range(60_000))
    original_read_table = corpus_pipeline.read_table
    input_paths = []

    def read_table_with_long_text(session, path: str, table: str):
        df = original_read_table(session, path, table)
        is_documents = table == "documents"
        return (
            df.select("doc_id", "text").union(documents(spark, [(LONG, long_text)]))
            if is_documents
            else df
        )

    def track_inputs(stage):
        def wrapper(session, df, path):
            assert not any(previous_path.exists() for previous_path in input_paths[1:])
            input_paths.append(Path(urlparse(df.inputFiles()[0]).path))
            return stage(session, df, path)

        return wrapper

    monkeypatch.setattr(corpus_pipeline, "read_table", read_table_with_long_text)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, track_inputs(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    result = corpus_pipeline.run(spark, folder)
    texts = collect_by_id(result, "text")
    assert (
        result.columns == ["doc_id", "text", "size", "copy"]
        and texts[LONG] == long_text
    )
    assert set(texts) == {
        *(i for i in range(300) if i % 4),
        999,
        BOILERPLATE,
        1005,
        1006,
        LONG,
    }
    assert [path.exists() for path in input_paths] == [True, False, False, False, False]


def test_run_handles_empty_input(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        create_df(spark, [], SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "size",
        "copy",
    ]
    assert collect_multiset(result) == Counter()
