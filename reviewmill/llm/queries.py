"""Queries that run each corpus operator over a full table with production settings. Each takes ``(spark, folder)``.

The folder contains a ``<table>.parquet`` for each table in ``SCHEMAS``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    floor,
    sha2,
    size,
    sort_array,
    transform,
    when,
)
from pyspark.sql.types import StructType

from reviewmill.llm import url_rules
from reviewmill.llm.decontamination import find_contamination
from reviewmill.llm.encoding import TextEncoder
from reviewmill.llm.infilling import fill_in_middle, restore_original_text
from reviewmill.llm.learning import is_held_out
from reviewmill.llm.line_dedup import dedup_lines
from reviewmill.llm.mixing import assign_cyclic_weights, plan_mix
from reviewmill.llm.near_dedup import find_near_duplicates
from reviewmill.llm.packing import split_into_pieces, pack_pieces
from reviewmill.llm.passage_dedup import dedup_passages
from reviewmill.llm.pivot_search import PivotIndex
from reviewmill.llm.quality import fit_quality, score_quality
from reviewmill.llm.resampling import (
    sample_by_importance,
    fit_importance,
    add_importance_weights,
)
from reviewmill.llm.token_counts import WordPieceAutomaton, count_tokens
from reviewmill.llm.toxicity import fit_toxicity, score_toxicity
from reviewmill.runtime import create_local_dataframe
from reviewmill.sources.storage import join

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

SOURCE_WEIGHTS = (3, 1, 2)
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

# Vectors are quantised to integers at this scale. Every 20th vector is used as a query and gets 20 neighbours.
VECTOR_SCALE = 64
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20

# Curated allow/block rules, as (verdict, host, path).
URL_LIST = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# Hostname keywords for adult, gambling, pharmacy and advertising sites, used to label URLs not in the curated list.
UNWANTED_HOST_WORDS = (
    *("adult", "porn", "xxx", "escort"),
    *("casino", "poker", "bets", "betting", "lottery"),
    *("pills", "viagra", "pharma"),
    *("ads", "spam", "warez"),
)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(
        join(str(folder), f"{table}.parquet")
    )


def load_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Load ``label_col`` from the labels table as ``label``, excluding held-out documents."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out(col("doc_id")))
    return labels.select("doc_id", col(label_col).alias("label"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document and report which lines were removed."""
    deduplicated_df = dedup_lines(read_table(spark, folder, "documents"))
    return deduplicated_df.select(
        "doc_id", "text", size("removed_lines").alias("n_removed"), "removed_lines"
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicates of earlier lines and long passages from each document and report the removed spans."""
    deduplicated_df = dedup_passages(read_table(spark, folder, "documents"))
    has_repeats = (col("removed_chars") > 0).alias("has_repeats")
    return deduplicated_df.select(
        "doc_id", has_repeats, "has_passage", "removed_chars", "removed_spans", "text"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled per document for a mix 1.5 times the corpus size, using each at most twice."""
    documents = read_table(spark, folder, "documents")
    plan_df = plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on the positive labels outside the 20% holdout set."""
    documents = read_table(spark, folder, "documents")
    model = fit_quality(
        documents, load_training_labels(spark, folder, "quality").filter("label = 1")
    )
    return _select_predictions(score_quality(documents, model), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and flag those rejected by the threshold for their language."""
    documents = read_table(spark, folder, "documents")
    model = fit_toxicity(documents, load_training_labels(spark, folder, "toxic"))
    return _select_predictions(
        score_toxicity(documents, model), TOXICITY_THRESHOLD, "threshold", "rejected"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the curated list, falling back to rules mined from the list and seed keywords."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    schema = StructType.fromDDL("verdict string, host string, path string")
    curated_rules = create_local_dataframe(
        spark, [dict(zip(schema.names, rule)) for rule in URL_LIST], schema
    )
    mined_rules = url_rules.mine_rules(
        url_rules.build_seed_labels(pages, curated_rules, UNWANTED_HOST_WORDS)
    )
    return url_rules.classify_urls(pages, curated_rules, mined_rules).drop("url")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep from each group."""
    groups_df = find_near_duplicates(read_table(spark, folder, "documents"))
    return groups_df.select("doc_id", "n_shingles", "component_id", "kept")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th embedding by integer inner product, excluding self-matches."""

    def quantise(x: Column) -> Column:
        scaled = x.cast("double") * VECTOR_SCALE
        return when(F.abs(scaled) < 2.0**53, floor(scaled).cast("double")).otherwise(
            scaled
        )

    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantise).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    neighbours_df = PivotIndex.build(vectors).search(
        queries, NUM_NEIGHBOURS, skip_own_id=True
    )
    return neighbours_df.withColumn("score", col("score").try_cast("bigint"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    contamination_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words and tokens in each document using the default vocabulary."""
    counts_df = count_tokens(
        read_table(spark, folder, "documents"), WordPieceAutomaton.from_file()
    )
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark and rank the 25% sampled by those weights."""
    documents = read_table(spark, folder, "documents")
    weighted_df = add_importance_weights(
        documents, fit_importance(documents, read_table(spark, folder, "benchmark"))
    )
    sampled_df = sample_by_importance(
        weighted_df.select("doc_id", "n_words", "n_features", "weight")
    )
    return sampled_df.select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words"
    )


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle layout, with digests of the transformed and restored text."""
    return fill_in_middle(read_table(spark, folder, "documents")).select(
        "doc_id",
        col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_original_text(col("output"), col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = split_into_pieces(
        read_table(spark, folder, "documents"), TextEncoder.from_file()
    )
    return pack_pieces(
        pieces.select(
            "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")
        )
    )


def _select_predictions(
    scored_df: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        predicted,
        *extra_cols,
    )
