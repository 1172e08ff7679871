"""Tests for the corpus queries against the sample tables."""

from __future__ import annotations

import hashlib
import os
import re
import shutil
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from reviewmill.llm import queries, queries_sql
from reviewmill.llm.learning import is_held_out
from tests.llm.corpus import collect_by_id
from tests.llm.test_decontamination import reference_contamination_hits
from tests.llm.test_packing import (
    reference_best_fit,
    get_sequence_lengths,
    reference_pieces,
)
from tests.llm.test_passage_dedup import reference_passage_dedup
from tests.support.sql import assert_matches_sql


def rows_of(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{table}.parquet"), columns=[*columns])
            .to_pydict()
            .values()
        )
    )


def test_near_duplicate_groups_match_reference_sql(spark, medium_folder):
    result = queries.near_duplicate_groups(spark, medium_folder)
    assert_matches_sql(result, queries_sql.NEAR_DUPLICATE_GROUPS, medium_folder)


def test_nearest_vectors_match_reference_sql(spark, medium_folder):
    assert_matches_sql(
        queries.nearest_vectors(spark, medium_folder),
        queries_sql.NEAREST_VECTORS,
        medium_folder,
    )


def test_importance_sample_matches_reference_sql(spark, medium_folder):
    assert_matches_sql(
        queries.importance_sample(spark, medium_folder),
        queries_sql.IMPORTANCE_SAMPLE,
        medium_folder,
    )


def test_infilling_examples_match_reference_sql(spark, medium_folder):
    assert_matches_sql(
        queries.infilling_examples(spark, medium_folder),
        queries_sql.INFILLING_EXAMPLES,
        medium_folder,
    )


def test_packed_pieces_preserve_token_ids_and_match_reference_best_fit(
    spark, medium_folder
):
    packed_rows = queries.packed_pieces(spark, medium_folder).collect()
    expected = reference_pieces(
        rows_of(medium_folder, "documents", "doc_id", "text"), 2048
    )
    assert Counter(tuple(row[:5]) for row in packed_rows) == Counter(
        (*piece, zlib.crc32(ids)) for *piece, ids in expected
    )
    assert get_sequence_lengths(packed_rows) == reference_best_fit(
        [row.length for row in packed_rows], 2048
    )


def test_benchmark_overlap_matches_brute_force_scan(spark, small_folder):
    result = collect_by_id(
        queries.benchmark_overlap(spark, small_folder),
        "n_words",
        "n_hit",
        "n_items",
        "items_sha256",
    )
    items = rows_of(small_folder, "benchmark", "item_id", "text")
    assert any(n_hit for _, n_hit, *_ in result.values())
    for doc_id, text in rows_of(small_folder, "documents", "doc_id", "text"):
        words, hits, item_ids = reference_contamination_hits(text, items)
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        assert result[doc_id] == (len(words), len(hits), len(item_ids), digest)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifiers_are_accurate_on_held_out_data_without_label_leakage(
    spark, medium_folder, tmp_path, query, label
):
    result = collect_by_id(
        query(spark, medium_folder), "held_out", "score", "predicted"
    )
    true_labels = dict(rows_of(medium_folder, "labels", "doc_id", label))
    is_correct = [
        result[doc_id][2] == value
        for doc_id, value in true_labels.items()
        if result[doc_id][0]
    ]
    assert np.mean(is_correct) > 0.92

    shutil.copy(Path(medium_folder, "documents.parquet"), tmp_path)
    flipped_label = when(is_held_out(col("doc_id")), 1 - col(label)).otherwise(
        col(label)
    )
    labels_df = queries.read_table(spark, medium_folder, "labels").withColumn(
        label, flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    scores = collect_by_id(query(spark, str(tmp_path)), "score")
    assert scores == pytest.approx(
        {doc_id: row[1] for doc_id, row in result.items()}, abs=1e-6
    )


def test_toxicity_scores_have_high_held_out_recall_and_per_language_thresholds(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    result = collect_by_id(
        queries.toxicity_scores(spark, data_dir),
        "held_out",
        "predicted",
        "rejected",
        "threshold",
    )
    labels = rows_of(data_dir, "labels", "doc_id", "toxic")
    held_out = np.array(
        [(toxic, *result[doc_id][1:3]) for doc_id, toxic in labels if result[doc_id][0]]
    )
    is_toxic = held_out[:, 0] == 1
    assert (held_out[is_toxic].mean(axis=0) > 0.85).all() and (
        held_out[~is_toxic].mean(axis=0) < 0.02
    ).all()
    thresholds = {
        (lang, result[doc_id][3])
        for doc_id, lang in rows_of(data_dir, "documents", "doc_id", "lang")
    }
    assert len(thresholds) == 4 and len({threshold for _, threshold in thresholds}) > 1


def test_deduplicated_passages_match_reference(spark, small_folder):
    expected = reference_passage_dedup(
        rows_of(small_folder, "documents", "doc_id", "text"), 50
    )
    assert (
        collect_by_id(queries.deduplicated_passages(spark, small_folder), "text")
        == expected
    )


def test_url_verdicts_match_brute_force_rule_evaluation(spark, medium_folder):
    result = {
        row.page_id: row for row in queries.url_verdicts(spark, medium_folder).collect()
    }
    mined_rules = {
        frozenset(row.mined_rule.split()) for row in result.values() if row.mined_rule
    }
    assert mined_rules
    for page_id, url in rows_of(medium_folder, "pages", "page_id", "url"):
        parts = re.search(r"://([^/?#]*)([^?#]*)\??([^#]*)|$", url or "").groups("")
        host, path = parts[0].lower(), parts[1]
        named_parts = zip(("host", "path", "query"), parts)
        tokens = {
            f"{name}:{word}"
            for name, part in named_parts
            for word in re.findall(r"[^\W\d_]+", part.lower())
        }
        matching_rules = [
            (domain + prefix, verdict)
            for verdict, domain, prefix in queries.URL_LIST
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        fallback = (
            None,
            "block" if any(rule <= tokens for rule in mined_rules) else "allow",
        )
        assert result[page_id][1:5] == (
            host,
            path,
            *max(matching_rules, key=lambda rule: len(rule[0]), default=fallback),
        )


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.deduplicated_lines, "documents"),
        (queries.deduplicated_passages, "documents"),
        (queries.source_mix, "documents"),
        (queries.document_token_counts, "documents"),
        (queries.url_verdicts, "pages"),
    ],
)
def test_returns_one_output_row_per_input_row(spark, small_folder, query, table):
    result = query(spark, small_folder)
    key = result.columns[0]
    assert sorted(map(tuple, result.select(key).collect())) == sorted(
        rows_of(small_folder, table, key)
    )
