"""DuckDB SQL for the model evaluation queries."""

from reviewmill.queries.common_sql import labelled, scored

_TEST_CTE = f"""test AS MATERIALIZED ({scored(labelled("reviews_test"))})"""
_TEST_PER_VERSION_CTE = (
    f"""test AS MATERIALIZED ({scored(labelled("reviews_test"), versions="true")})"""
)

# CTEs that compute metrics per model version from ``test``. ROC AUC uses the rank-sum (Mann-Whitney U) formula.
_METRICS_CTES = """
    claimed AS (SELECT model_version, prediction::INT AS label_idx, count(*) AS n_predicted FROM test GROUP BY ALL),
    classes AS (
        SELECT model_version, label_idx, count(*) AS n_true, coalesce(max(n_predicted), 0) AS n_predicted,
               count(*) FILTER (prediction = label_idx) AS n_correct
        FROM test LEFT JOIN claimed USING (model_version, label_idx) GROUP BY model_version, label_idx
    ), quality AS (
        SELECT model_version, sum(n_correct) / sum(n_true) AS accuracy,
               sum(n_true * 2 * n_correct / (n_true + n_predicted)) / sum(n_true) AS weighted_f1
        FROM classes GROUP BY model_version
    ), ranked AS (
        SELECT model_version, label_idx,
               rank() OVER (PARTITION BY model_version ORDER BY margin)
               + (count(*) OVER (PARTITION BY model_version, margin) - 1) / 2 AS mid_rank
        FROM test
    ), area AS (
        SELECT model_version, count(*) FILTER (label_idx = 1) AS pos, count(*) FILTER (label_idx = 0) AS neg,
               (sum(mid_rank * label_idx) - pos * (pos + 1) / 2) / nullif(pos * neg, 0) AS auc_roc
        FROM ranked GROUP BY model_version
    )
"""

SCORE_TEST_REVIEWS = f"WITH {_TEST_CTE} SELECT review, label_idx, margin, probability, prediction FROM test"

CONFUSION_MATRIX = f"WITH {_TEST_CTE} SELECT label_idx, prediction, count(*) AS n_rows FROM test GROUP BY ALL"

ACCURACY_WEIGHTED_F1 = f"""
    WITH {_TEST_CTE}, {_METRICS_CTES}
    SELECT (SELECT count(*) FROM test) AS n_rows, max(accuracy) AS accuracy, max(weighted_f1) AS weighted_f1
    FROM quality
"""

PER_CLASS_METRICS = f"""
    WITH {_TEST_CTE}, {_METRICS_CTES}
    SELECT label_idx, n_true, n_predicted, n_correct,
           coalesce(n_correct / nullif(n_predicted, 0), 0) AS class_precision,
           n_correct / n_true AS class_recall, 2 * n_correct / (n_true + n_predicted) AS class_f1
    FROM classes
"""

AUC_ROC_EXACT = f"""
    WITH {_TEST_CTE}, {_METRICS_CTES}
    SELECT coalesce(max(pos), 0) AS n_positive, coalesce(max(neg), 0) AS n_negative, max(auc_roc) AS auc_roc FROM area
"""

ROC_BY_THRESHOLD = f"""
    WITH {_TEST_CTE}
    SELECT threshold_pct::INT AS threshold_pct,
           count(*) FILTER (label_idx = 1 AND probability > threshold_pct / 100) AS tp,
           count(*) FILTER (label_idx = 1 AND probability <= threshold_pct / 100) AS fn,
           count(*) FILTER (label_idx = 0 AND probability > threshold_pct / 100) AS fp,
           count(*) FILTER (label_idx = 0 AND probability <= threshold_pct / 100) AS tn
    FROM range(5, 100, 5) AS thresholds(threshold_pct) LEFT JOIN test ON true GROUP BY 1
"""

ERRORS_BY_LENGTH_BUCKET = f"""
    WITH {_TEST_CTE}
    SELECT length_bucket, count(*) AS n_rows, count(*) FILTER (prediction > label_idx) AS false_positives,
           count(*) FILTER (prediction < label_idx) AS false_negatives, avg((prediction = label_idx)::INT) AS accuracy
    FROM test GROUP BY ALL
"""

MISCLASSIFIED_REVIEWS = f"WITH {_TEST_CTE} SELECT review, label_idx, prediction FROM test WHERE prediction <> label_idx"

RUN_HISTORY_APPEND = f"""
    WITH {_TEST_PER_VERSION_CTE}, {_METRICS_CTES}
    SELECT model_version, run_name, num_features, max_iter, reg_param, elastic_net, min_doc_freq,
           accuracy AS test_accuracy, weighted_f1 AS test_f1, auc_roc AS test_auc_roc
    FROM model_versions LEFT JOIN quality USING (model_version) LEFT JOIN area USING (model_version)
"""
