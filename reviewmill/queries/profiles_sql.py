"""DuckDB SQL for the data quality audit and profiling queries."""

from reviewmill.queries.common_sql import (
    BOTH_SPLITS,
    GOLD_SPLITS,
    SPLIT_NAMES,
    VALID_ROW_FILTER,
    cleaned,
    gold,
)

_GOLD_TRAIN = gold("reviews_train")

BRONZE_QUALITY_AUDIT = f"""
    SELECT _split, count(raw._split) AS n_rows,
           count(raw._split) FILTER (label IS NULL) AS null_labels,
           count(raw._split) FILTER (coalesce(review, '') = '') AS empty_reviews
    FROM {SPLIT_NAMES} LEFT JOIN ({BOTH_SPLITS}) AS raw USING (_split) GROUP BY ALL
"""

LABEL_VALUE_CHECK = f"""
    SELECT _split,
           CASE WHEN label IS NULL THEN 'missing' WHEN label = 1 THEN 'negative'
                WHEN label = 2 THEN 'positive' ELSE 'off_scale' END AS status,
           count(*) AS n_rows, min(label) AS min_label, max(label) AS max_label
    FROM ({BOTH_SPLITS}) GROUP BY 1, 2
"""

SILVER_DROP_FUNNEL = f"""
    SELECT _split, count(raw._split) AS n_raw,
           count(raw._split) FILTER (trim(coalesce(review, ''), ' ') = '') AS n_blank_text,
           count(*) FILTER (trim(review, ' ') <> '' AND label IS NULL) AS n_null_label,
           count(*) FILTER ({VALID_ROW_FILTER}) - count(DISTINCT (review, label)) FILTER ({VALID_ROW_FILTER}) AS n_repeats,
           count(DISTINCT (review, label)) FILTER ({VALID_ROW_FILTER}) AS n_silver,
           count(DISTINCT (review, label)) FILTER ({VALID_ROW_FILTER} AND {cleaned("review")} = '') AS n_empty_after_cleaning
    FROM {SPLIT_NAMES} LEFT JOIN ({BOTH_SPLITS}) AS raw USING (_split) GROUP BY ALL
"""

SILVER_CLASS_DISTRIBUTION = f"""
    SELECT _split, label_idx, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY _split) * 100 AS pct
    FROM ({GOLD_SPLITS}) GROUP BY _split, label_idx
"""

SILVER_LENGTH_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{measure}' AS measure, min({measure}) AS min_value, quantile_disc({measure}, 0.25) AS p25,
           quantile_disc({measure}, 0.5) AS p50, quantile_disc({measure}, 0.75) AS p75,
           max({measure}) AS max_value, avg({measure}) AS mean_value
    FROM ({_GOLD_TRAIN})
    """ for measure in ("review_length", "word_count"))

GOLD_CLASS_BALANCE = f"""
    SELECT label_idx, label, count(*) AS n_rows, (count(*) / sum(count(*)) OVER () * 100)::VARCHAR::DECIMAL(5, 2) AS pct
    FROM ({_GOLD_TRAIN}) GROUP BY label_idx, label
"""

GOLD_BUCKET_COUNTS = f"SELECT label_idx, length_bucket, count(*) AS n_rows FROM ({_GOLD_TRAIN}) GROUP BY ALL"

GOLD_CLASS_LENGTH_STATS = f"""
    SELECT label_idx, count(*) AS n, avg(review_length) AS avg_length, stddev_samp(review_length) AS std_length,
           quantile_disc(review_length, 0.5) AS median_length, avg(word_count) AS avg_words,
           quantile_disc(word_count, 0.5) AS median_words
    FROM ({_GOLD_TRAIN}) GROUP BY ALL
"""

SPLIT_PROFILE_COMPARISON = f"""
    SELECT *, n_train / nullif(sum(n_train) OVER (), 0) AS train_share,
           n_test / nullif(sum(n_test) OVER (), 0) AS test_share
    FROM (SELECT label_idx, length_bucket,
                 count(*) FILTER (_split = 'train') AS n_train, count(*) FILTER (_split = 'test') AS n_test
          FROM ({GOLD_SPLITS}) GROUP BY ALL)
"""
