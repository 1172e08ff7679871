from __future__ import annotations

import random

import pytest

from reviewmill.llm import importance_models
from reviewmill.llm.resampling import (
    fit_head_vocabulary,
    fit_importance,
    add_importance_weights,
)
from tests.llm.corpus import collect_by_id, documents, generate_text
from tests.llm.test_resampling import reference_resampling_scores


@pytest.mark.parametrize("head_size", [0, 200])
def test_incrementally_updated_saved_model_matches_full_refit(
    spark, tmp_path, head_size
):
    rng = random.Random(1)
    path = str(tmp_path / "model")
    rows = [(i, generate_text(rng, rng.randint(1, 80))) for i in range(100)] + [
        (100, None),
        (101, ""),
    ]
    target_rows = [(i, generate_text(rng, 30)) for i in range(20)]
    initial_corpus = documents(spark, rows[:60])
    importance_models.save(
        spark,
        fit_importance(
            initial_corpus,
            initial_corpus,
            fit_head_vocabulary(initial_corpus, 997, head_size),
        ),
        path,
    )

    model = importance_models.extend(
        importance_models.load(spark, path), documents(spark, rows[60:])
    )
    model = importance_models.refit_target(model, documents(spark, target_rows))
    expected = {
        doc_id: scores[:2]
        for doc_id, scores in reference_resampling_scores(
            rows, target_rows, 997
        ).items()
    }
    assert (
        collect_by_id(
            add_importance_weights(documents(spark, rows), model),
            "n_features",
            "weight",
        )
        == expected
    )
