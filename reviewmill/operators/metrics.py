"""Classifier evaluation metrics, computed from scored rows with ``label_idx``, ``margin`` and ``prediction``.

The confusion matrix, accuracy, F1 and per-class metrics support any number of classes; the rest need 0/1 labels.
Every function scans its input once and returns a lazy DataFrame, so the input does not need to be cached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    lit,
    log1p,
    percentile_approx,
    posexplode,
    signum,
    sort_array,
    struct,
    when,
)

from reviewmill.functions.measures import share, total
from reviewmill.operators.profiles import preview

SAMPLE_ROWS = 10
CURVE_POINTS = 1000
THRESHOLD_PERCENTS = tuple(range(5, 100, 5))

# Maps each confusion matrix cell to its (true class, predicted class).
_CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

# Margins are ranked within log-scaled bins: this many per unit near zero, proportionally wider further out.
_BINS_PER_MARGIN_UNIT = 512


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count rows per true and predicted class. Empty cells are omitted."""
    return _count_by_label_and_prediction(scored).orderBy("label_idx", "prediction")


def class_counts(confusion: DataFrame) -> DataFrame:
    """Return ``label_idx, n_true, n_predicted, n_correct`` for each true or predicted class in a confusion matrix."""
    actual = col("label_idx").cast("int")
    predicted = col("prediction").cast("int")
    n_rows = col("n_rows")
    cells = confusion.filter(actual.isNotNull() & predicted.isNotNull())
    class_idx = col("each")
    return (
        cells.withColumn("each", explode(array_distinct(array(actual, predicted))))
        .groupBy(class_idx)
        .agg(
            total(when(actual == class_idx, n_rows)).alias("n_true"),
            total(when(predicted == class_idx, n_rows)).alias("n_predicted"),
            total(when(actual == predicted, n_rows)).alias("n_correct"),
        )
        .withColumnRenamed("each", "label_idx")
    )


def summarize_class_counts(counts: DataFrame) -> DataFrame:
    """Aggregate ``class_counts`` into ``n_rows, accuracy, weighted_f1``. Each class's F1 is weighted by its support."""
    n_rows = total(col("n_true"))
    return counts.agg(
        n_rows.alias("n_rows"),
        share(F.sum("n_correct"), n_rows).alias("accuracy"),
        share(F.sum(col("n_true") * _class_f1()), n_rows).alias("weighted_f1"),
    )


def accuracy_and_f1(scored: DataFrame) -> DataFrame:
    """Compute ``n_rows, accuracy, weighted_f1`` over all classes."""
    return summarize_class_counts(class_counts(_count_by_label_and_prediction(scored)))


def per_class_metrics(scored: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 for each class in the labels. A class never predicted has precision 0."""
    n_true = col("n_true")
    n_predicted = col("n_predicted")
    n_correct = col("n_correct")
    counts = class_counts(_count_by_label_and_prediction(scored))
    return counts.filter(n_true > 0).withColumns(
        {
            "class_precision": coalesce(share(n_correct, n_predicted), lit(0.0)),
            "class_recall": share(n_correct, n_true),
            "class_f1": _class_f1(),
        }
    )


def count_errors_by(scored: DataFrame, *keys: str) -> DataFrame:
    """Return the row count, false positives, false negatives and accuracy per group."""
    return _count_confusion_cells(scored, keys).select(
        *keys,
        _n_rows().alias("n_rows"),
        col("fp").alias("false_positives"),
        col("fn").alias("false_negatives"),
        _accuracy(),
    )


def evaluate(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class counts, accuracy, weighted F1 and exact ROC AUC, overall or per group.

    AUC is the fraction of positive-negative pairs in which the positive has the higher margin, with
    ties counting half; it is null if either class is missing. No cross join or global sort is needed:
    rows are aggregated per distinct margin, which also removes skew from duplicate texts, the margins
    are split into fixed narrow bins that are ranked in parallel, and the per-bin summaries are
    combined.
    """
    per_margin = _count_confusion_cells(scored, [*by, "margin"]).withColumns(
        {"pos": _n_positive(), "neg": _n_negative()}
    )
    margin = col("margin")
    binned = per_margin.withColumn(
        "part", floor(signum(margin) * log1p(F.abs(margin)) * _BINS_PER_MARGIN_UNIT)
    )
    cumulative_neg = F.sum("neg").over(
        Window.partitionBy(*by, "part").orderBy("margin")
    )
    per_bin = (
        binned.withColumn("wins", col("pos") * (cumulative_neg - col("neg") / 2))
        .groupBy(*by, "part")
        .agg(
            F.min("margin").alias("margin"),
            *(
                F.sum(name).alias(name)
                for name in ("pos", "neg", "wins", *_CONFUSION_CELLS)
            ),
        )
    )
    totals = per_bin.groupBy(*by).agg(
        _count_concordant_pairs(),
        *(total(col(cell)).alias(cell) for cell in _CONFUSION_CELLS),
    )
    return totals.select(
        *by,
        _n_rows().alias("n_rows"),
        _n_positive().alias("n_positive"),
        _n_negative().alias("n_negative"),
        _accuracy(),
        _weighted_f1(),
        share(col("wins"), _n_positive().cast("double") * _n_negative()).alias(
            "auc_roc"
        ),
    )


def binned_auc(scored: DataFrame, num_quantiles: int = CURVE_POINTS) -> DataFrame:
    """Return ``n_rows`` and an approximate ``auc_roc`` from per-class margin quantiles, without shuffling input rows.

    Quantiles are computed separately for each class, so the estimate is robust to ties and class
    imbalance: the error is at most ``1.2 / num_quantiles``.
    """
    # Quantile fractions must be constant; building them as one SQL array takes a single JVM call.
    midpoints = expr(
        f"array({', '.join(f'{(step + 0.5) / num_quantiles}D' for step in range(num_quantiles))})"
    )
    per_class = scored.groupBy("label_idx").agg(
        count("*").alias("n_rows"),
        percentile_approx("margin", midpoints, 10 * num_quantiles).alias("margins"),
    )
    quantiles = per_class.select(
        "label_idx", "n_rows", posexplode("margins").alias("step", "margin")
    )
    per_margin = quantiles.groupBy("margin").agg(
        count_if(col("label_idx") == 1).alias("pos"),
        count_if(col("label_idx") == 0).alias("neg"),
        total(when(col("step") == 0, col("n_rows"))).alias("n_rows"),
    )
    return (
        per_margin.withColumn("wins", col("pos") * col("neg") / 2)
        .agg(
            total(col("n_rows")).alias("n_rows"),
            _count_concordant_pairs(),
            (F.sum("pos") * F.sum("neg")).alias("pairs"),
        )
        .select("n_rows", share(col("wins"), col("pairs")).alias("auc_roc"))
    )


def roc_by_threshold(
    scored: DataFrame, threshold_percents: Sequence[int] = THRESHOLD_PERCENTS
) -> DataFrame:
    """Compute confusion matrix counts at each threshold, classifying rows with a higher probability as positive."""
    is_positive = col("label_idx") == 1

    def count_at_threshold(percent: int) -> Column:
        is_predicted_positive = col("probability") > percent / 100
        tp = count_if(is_positive & is_predicted_positive)
        fp = count_if(~is_positive & is_predicted_positive)
        return struct(
            lit(percent).alias("threshold_pct"),
            tp.alias("tp"),
            (count_if(is_positive) - tp).alias("fn"),
            fp.alias("fp"),
            (count_if(~is_positive) - fp).alias("tn"),
        )

    return scored.agg(
        array(*map(count_at_threshold, threshold_percents)).alias("curve")
    ).select(inline("curve"))


def filter_misclassified(scored: DataFrame) -> DataFrame:
    return scored.filter(col("prediction") != col("label_idx"))


def sample_predictions(
    scored: DataFrame, n: int = SAMPLE_ROWS, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n`` arbitrary scored reviews, or the first ``n`` by ``order_by``."""
    return preview(scored, n, order_by).select(
        "review", "label_idx", "prediction", "probability"
    )


def sample_errors(
    scored: DataFrame, n: int = SAMPLE_ROWS, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n`` arbitrary misclassified reviews, or the first ``n`` by ``order_by``."""
    return sample_predictions(filter_misclassified(scored), n, order_by)


def sample_predictions_and_errors(scored: DataFrame, n: int = SAMPLE_ROWS) -> DataFrame:
    """Sample predictions and errors in one pass, tagged by ``sample_kind``. Each task emits up to ``n`` of each."""
    is_error = col("prediction") != col("label_idx")
    sample_kinds = when(is_error, lit(["predictions", "errors"])).otherwise(
        lit(["predictions"])
    )
    tagged = scored.select(
        explode(sample_kinds).alias("sample_kind"),
        "review",
        "label_idx",
        "prediction",
        "probability",
    )
    row_number = F.row_number().over(
        Window.partitionBy("sample_kind").orderBy(F.hash("review", "label_idx"))
    )
    return (
        tagged.withColumn("number", row_number)
        .filter(col("number") <= n)
        .drop("number")
    )


def _count_by_label_and_prediction(scored: DataFrame) -> DataFrame:
    return scored.groupBy("label_idx", "prediction").agg(count("*").alias("n_rows"))


def _class_f1() -> Column:
    return share(2 * col("n_correct"), col("n_true") + col("n_predicted"))


def _count_confusion_cells(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return scored.groupBy(*by).agg(
        *(
            count_if(
                (col("label_idx") == actual) & (col("prediction") == predicted)
            ).alias(cell)
            for cell, (actual, predicted) in _CONFUSION_CELLS.items()
        )
    )


def _n_positive() -> Column:
    return col("tp") + col("fn")


def _n_negative() -> Column:
    return col("tn") + col("fp")


def _n_rows() -> Column:
    return _n_positive() + _n_negative()


def _accuracy() -> Column:
    return share(col("tp") + col("tn"), _n_rows()).alias("accuracy")


def _weighted_f1() -> Column:
    def f1(n_correct: Column) -> Column:
        return coalesce(
            share(2 * n_correct, 2 * n_correct + col("fp") + col("fn")), lit(0.0)
        )

    return share(
        _n_positive() * f1(col("tp")) + _n_negative() * f1(col("tn")), _n_rows()
    ).alias("weighted_f1")


def _count_concordant_pairs() -> Column:
    """Count pairs in which the positive outranks the negative, from a bounded number of per-bin summary rows.

    Each bin contributes its within-bin count (``wins``), plus its positives times the negatives in all lower bins.
    """
    sorted_bins = sort_array(collect_list(struct("margin", "pos", "neg", "wins")))

    def make_accumulator(n_negative: Column, n_concordant: Column) -> Column:
        return struct(n_negative.alias("neg"), n_concordant.alias("wins"))

    def merge_bin(acc: Column, margin_bin: Column) -> Column:
        return make_accumulator(
            acc["neg"] + margin_bin["neg"],
            acc["wins"] + margin_bin["wins"] + margin_bin["pos"] * acc["neg"],
        )

    return aggregate(
        sorted_bins,
        make_accumulator(lit(0.0), lit(0.0)),
        merge_bin,
        lambda acc: acc["wins"],
    ).alias("wins")
