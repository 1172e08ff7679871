"""DuckDB SQL for the tokenization, feature hashing and TF-IDF queries."""

from reviewmill.queries.common_sql import (
    LATEST_VERSION_FILTER,
    NEW_REVIEWS,
    gold,
    hashed,
    labelled,
    pieces,
    terms,
)

_TRAIN_CTES = f"""
    train AS MATERIALIZED ({labelled("reviews_train")}),
    train_terms AS MATERIALIZED ({hashed("train")})
"""

_IDF_CTES = f"""
    {_TRAIN_CTES},
    idf AS (
        SELECT slot, count(DISTINCT row_id) AS doc_freq,
               CASE WHEN doc_freq >= 5 THEN ln(((SELECT count(*) FROM train) + 1) / (doc_freq + 1)) ELSE 0 END AS idf
        FROM train_terms GROUP BY slot
    )
"""

TOKENIZE_REVIEWS = f"""
    SELECT review_id, (generate_subscripts(tokens, 1) - 1)::INT AS token_pos, unnest(tokens) AS token
    FROM (SELECT review_id, {pieces("review")} AS tokens FROM ({NEW_REVIEWS}))
"""

REMOVE_STOP_WORDS = f"""
    WITH tokenized AS (
        SELECT review_id, {pieces("review")} AS tokens, (SELECT coalesce(list(word), []) FROM stop_words) AS words
        FROM ({NEW_REVIEWS})
    ), filtered AS (
        SELECT *, list_filter(tokens, lambda token: NOT list_contains(words, token)) AS kept FROM tokenized
    )
    SELECT review_id, CASE WHEN len(kept) = 0 THEN '' ELSE array_to_string(kept, ' ') END AS filtered_text,
           len(kept)::INT AS n_kept, (len(tokens) - len(kept))::INT AS n_removed
    FROM filtered
"""

HASHED_TERM_COUNTS = f"""
    SELECT review_id, slot, count(*)::INT AS term_count FROM ({hashed(f"({NEW_REVIEWS})")}) GROUP BY ALL
"""

IDF_WEIGHTS = f"WITH {_IDF_CTES} SELECT slot, doc_freq, idf FROM idf"

TFIDF_TRAIN_FEATURES = f"""
    WITH {_IDF_CTES},
    entries AS (
        SELECT row_id, count(*) * idf AS tfidf FROM train_terms JOIN idf USING (slot) WHERE idf <> 0
        GROUP BY row_id, slot, idf
    )
    SELECT review, label_idx, count(tfidf)::INT AS n_nonzero, coalesce(sum(tfidf), 0) AS value_sum,
           sqrt(coalesce(sum(tfidf * tfidf), 0)) AS l2_norm
    FROM train LEFT JOIN entries USING (row_id) GROUP BY row_id, review, label_idx
"""

TFIDF_NEW_REVIEWS = f"""
    WITH {_IDF_CTES}
    SELECT review_id, slot, term_count * idf AS tfidf FROM ({HASHED_TERM_COUNTS}) JOIN idf USING (slot) WHERE idf <> 0
"""

HELD_OUT_FEATURE_COVERAGE = f"""
    WITH {_IDF_CTES},
    test AS MATERIALIZED ({labelled("reviews_test")}),
    per_row AS (
        SELECT row_id, count(*) AS n_all, count(*) FILTER (doc_freq >= 5) AS n_known
        FROM ({hashed("test")}) LEFT JOIN idf USING (slot) GROUP BY row_id
    )
    SELECT label_idx, count(*) AS n_rows, coalesce(sum(n_all), 0)::BIGINT AS n_tokens,
           coalesce(sum(n_all - n_known), 0)::BIGINT AS n_unknown_tokens,
           count(*) FILTER (coalesce(n_known, 0) = 0) AS n_rows_without_known
    FROM test LEFT JOIN per_row USING (row_id) GROUP BY label_idx
"""

TOP_TERMS_PER_CLASS = f"""
    WITH train AS MATERIALIZED ({labelled("reviews_train")}),
    counts AS (
        SELECT label_idx, token, count(DISTINCT row_id) AS n_rows, count(*) AS n_occurrences
        FROM ({terms("train")}) GROUP BY ALL
    )
    SELECT label_idx, row_number() OVER (PARTITION BY label_idx ORDER BY n_rows DESC, token)::INT AS term_rank,
           token, n_rows, n_occurrences
    FROM counts QUALIFY term_rank <= 50
"""

SLOT_COLLISIONS = f"""
    WITH {_TRAIN_CTES}
    SELECT slot, count(*) AS n_distinct_tokens, sum(n)::BIGINT AS n_occurrences,
           first(token ORDER BY n DESC, token) AS top_token, max(n) AS top_occurrences
    FROM (SELECT slot, token, count(*) AS n FROM train_terms GROUP BY ALL)
    GROUP BY slot HAVING count(*) > 1
"""

STRONGEST_TERMS = f"""
    WITH silver AS MATERIALIZED (SELECT row_number() OVER () AS row_id, review FROM ({gold("reviews_train")})),
    candidates AS (
        SELECT token, slot, count(DISTINCT row_id) AS n_rows FROM ({hashed("silver")}) GROUP BY ALL HAVING n_rows >= 5
    ), weighted AS (
        SELECT token, n_rows, idf * coefficient AS weight,
               CASE WHEN weight > 0 THEN 'positive' ELSE 'negative' END AS direction
        FROM candidates JOIN model_weights USING (slot) WHERE {LATEST_VERSION_FILTER} AND weight <> 0
    )
    SELECT direction, row_number() OVER (PARTITION BY direction ORDER BY abs(weight) DESC, token)::INT AS term_rank,
           token, weight, n_rows
    FROM weighted QUALIFY term_rank <= 25
"""
