"""DuckDB SQL for the bronze, silver and gold layer queries."""

from reviewmill.queries.common_sql import (
    BOTH_SPLITS,
    GOLD_FEATURES,
    GOLD_SPLITS,
    NEW_REVIEWS,
    SPLIT_NAMES,
    VALID_ROW_FILTER,
    cleaned,
    gold,
)
from reviewmill.queries.profiles_sql import BRONZE_QUALITY_AUDIT

BRONZE_INGEST = f"SELECT review, label, _split FROM ({BOTH_SPLITS})"

BRONZE_WRITE_AUDIT = BRONZE_QUALITY_AUDIT

_THRESHOLD_VIOLATIONS = """concat_ws(',',
    CASE WHEN n_rows < 1 THEN 'min_rows' END,
    CASE WHEN 20 * null_labels > n_rows THEN 'max_null_label_percent' END,
    CASE WHEN 20 * empty_reviews > n_rows THEN 'max_empty_review_percent' END,
    CASE WHEN 10 * n_rows < 9 * rows_before THEN 'max_shrink_percent' END
)"""

BRONZE_QUALITY_GATE = f"""
    WITH splits AS ({BRONZE_QUALITY_AUDIT}),
    arrivals AS (
        SELECT * FROM splits WHERE _split = 'test'
        UNION ALL SELECT 'train', count(*), count(*) - count(label), count(*) - count(nullif(review, ''))
        FROM new_reviews
    ),
    first_run AS (SELECT *, {_THRESHOLD_VIOLATIONS} AS broken_limits FROM (SELECT *, 0::BIGINT AS rows_before FROM splits)),
    standing AS (
        SELECT _split, CASE WHEN bool_and(broken_limits = '') OVER () THEN n_rows ELSE 0 END AS rows_before
        FROM first_run
    )
    SELECT *, bool_and(broken_limits = '') OVER (PARTITION BY offer) AS published
    FROM (SELECT 'raw_splits' AS offer, * FROM first_run
          UNION ALL SELECT 'new_reviews', *, {_THRESHOLD_VIOLATIONS} FROM arrivals JOIN standing USING (_split))
"""

SILVER_REFRESH = f"SELECT _split, review, label, review_length, word_count, label_idx FROM ({GOLD_SPLITS})"

GOLD_REFRESH = f"SELECT {GOLD_FEATURES}, _split FROM ({GOLD_SPLITS})"

LAYERS_REFRESH = f"""
    WITH sizes AS (
        SELECT _split, count(raw._split) AS n_raw, count(DISTINCT (review, label)) FILTER ({VALID_ROW_FILTER}) AS n_clean
        FROM {SPLIT_NAMES} LEFT JOIN ({BOTH_SPLITS}) AS raw USING (_split) GROUP BY ALL
    )
    SELECT 'raw' AS layer, _split, n_raw AS n_rows, 2 AS n_columns, 0::BIGINT AS n_write_times FROM sizes
    UNION ALL SELECT 'bronze', _split, n_raw, 4, least(n_raw, 1) FROM sizes
    UNION ALL SELECT 'silver', _split, n_clean, 8, least(n_clean, 1) FROM sizes
    UNION ALL SELECT 'gold', _split, n_clean, 11, least(n_clean, 1) FROM sizes
"""

LAYERS_RESTART_AFTER_STOP = f"""
    SELECT _split, label_idx, length_bucket, count(*) AS n_rows, sum(review_length)::BIGINT AS total_length
    FROM ({GOLD_SPLITS}) GROUP BY ALL
"""

GOLD_INCREMENTAL_MERGE = gold(
    "(SELECT review, label FROM reviews_train UNION ALL SELECT review, label FROM new_reviews)"
)

TABLE_OVERWRITE_WITH_SCHEMA = (
    "SELECT review, label, 'train' AS _split FROM reviews_train"
)

DEDUP_EXACT_PAIRS = f"""
    SELECT _split, review, label, count(*) AS n_copies FROM ({BOTH_SPLITS}) WHERE {VALID_ROW_FILTER} GROUP BY ALL
"""

NORMALIZE_REVIEW_TEXT = f"""
    SELECT review_id, {cleaned("review")} AS clean_review, length(review)::INT AS raw_length,
           length(clean_review)::INT AS review_length, len(string_split(clean_review, ' '))::INT AS word_count
    FROM ({NEW_REVIEWS})
"""
