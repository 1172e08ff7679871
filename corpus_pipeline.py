"""Build a training mix from raw documents: filter toxic text, deduplicate, decontaminate, then weight the sources.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the labels and the benchmark,
and processes the full output of the previous stage. Every stage except the last preserves its input columns.

All stages accept null, empty and very long texts, null and duplicate ids, extra columns and empty input; see the
operator docstrings for how each case is handled. Only ``doc_id`` and ``text`` are required.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, octet_length, size, struct, when

from reviewmill.llm.decontamination import drop_contaminated
from reviewmill.llm.line_dedup import dedup_lines
from reviewmill.llm.mixing import assign_cyclic_weights, explode_copies, plan_mix
from reviewmill.llm.near_dedup import MIN_SIMILARITY_PERCENT, drop_near_duplicates
from reviewmill.llm.queries import SOURCE_WEIGHTS, read_table, load_training_labels
from reviewmill.llm.staging import optional_string_column, staging
from reviewmill.llm.toxicity import drop_toxic, fit_toxicity
from reviewmill.sources.storage import materialize_for_application, scratch_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches their language's threshold. Keep all if there are no labels."""
    return drop_toxic(
        docs, fit_toxicity(docs, load_training_labels(spark, sf_dir, "toxic"))
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines, keeping the first occurrence, and drop documents left with too little text.

    A document that loses at least 75% of its text, or all of its words, was a near duplicate that the next stage could
    no longer detect. Documents that had no words to begin with are kept. ``n_chars`` is updated for shortened texts.
    """
    # Spark does not prune struct fields before a join, so blank the nested text to avoid shuffling it twice.
    passthrough = struct("*").withField("text", lit(""))
    text_bytes = octet_length("text").cast("bigint")
    deduped_df = dedup_lines(
        docs.select(
            passthrough.alias("row"), text_bytes.alias("whole"), "doc_id", "text"
        )
    )
    is_shortened = size("removed_lines") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_shortened, length("text")).otherwise(col("row.n_chars"))
        )
    is_mostly_removed = (
        100 * (col("whole") - text_bytes) >= MIN_SIMILARITY_PERCENT * col("whole")
    ) | ~col("text").rlike(r"\S")
    return (
        deduped_df.filter(~(is_shortened & is_mostly_removed))
        .select(row.alias("row"))
        .select("row.*")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Documents without words are kept."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the benchmark. Documents without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replicate each document according to its source weight, adding its ``size`` and ``copy`` number.

    Existing columns with those names are overwritten; all others pass through. If there is no ``source`` column, all
    documents are treated as one source.
    """
    input_df = docs.select(
        struct("*").alias("row"),
        "doc_id",
        "text",
        optional_string_column(docs, "source"),
    )
    mixed_df = explode_copies(
        plan_mix(input_df, assign_cyclic_weights(input_df, SOURCE_WEIGHTS))
    )
    row = col("row").withField("size", col("size")).withField("copy", col("copy"))
    return mixed_df.select(row.alias("row")).select("row.*")


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory.

    Each intermediate table is deleted once the next is written. The final table is kept until the application ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with staging(spark), ExitStack() as cleanup_stack:
        for stage in intermediate_stages:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(
                    scratch_table(stage(spark, docs, sf_dir))
                )
        return materialize_for_application(final_stage(spark, docs, sf_dir))
