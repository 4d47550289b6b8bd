"""Evaluation metrics for churn predictions.

``predictions`` has a score ``y_prob`` and a label ``y_true``; a row can be evaluated only when both are non-null.
Metrics are computed per ``by`` group, and group sizes may be heavily skewed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from tillwise.functions.measures import safe_divide
from tillwise.functions.rules import predicted_class, risk_level
from tillwise.operators.ordering import running_totals
from tillwise.operators.quantiles import sketched_quantiles
from tillwise.sources.scratch import materialize

CLASSES = (0, 1)
SCORES = ("precision_score", "recall_score", "f1_score")

# The approximate gains curve splits churners' scores into 2^8 quantile bands, limiting its error to about 0.005.
GAINS_BANDS_LOG2 = 8


def judged(predictions: DataFrame) -> DataFrame:
    return predictions.where(_has_score_and_label())


def roc_auc(
    predictions: DataFrame, by: Sequence[str] = (), weight_col: str | None = None
) -> DataFrame:
    """Compute exact ROC-AUC: the fraction of positive/negative pairs ranked correctly, with ties counting as half.

    The result is null if either class is missing. ``weight_col`` optionally gives the number of customers per row.
    """
    weight = col(weight_col) if weight_col else lit(1)
    positives = col("churned")
    negatives = col("stayed")
    counts_by_score = (
        judged(predictions)
        .groupBy(*by, "y_prob")
        .agg(
            F.sum(weight * col("y_true")).alias("churned"),
            F.sum(weight * (1 - col("y_true"))).alias("stayed"),
        )
    )
    u_statistic = F.sum(positives * (col("stayed_so_far") - negatives / 2))
    return (
        running_totals(counts_by_score, by, ["y_prob"], {"stayed_so_far": negatives})
        .groupBy(*by)
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            try_divide(
                u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("roc_auc"),
        )
    )


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows for all four combinations of actual and predicted class, including zero counts."""
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            _confusion_count(actual, predicted).alias("row_count"),
        )
        for actual in CLASSES
        for predicted in CLASSES
    ]
    return _aggregate_and_explode(judged(predictions), by, cells)


def binary_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute total and evaluated row counts, evaluated churn rate, and churn-class precision, recall and F1."""
    return predictions.groupBy(*by).agg(
        count("*").alias("predictions"),
        count_if(_has_score_and_label()).alias("evaluated"),
        avg(when(_has_score_and_label(), col("y_true"))).alias("churn_rate"),
        *(
            value.alias(name)
            for name, value in zip(SCORES, _class_scores(1), strict=True)
        ),
    )


def classification_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the number of evaluated ``customers``, ROC-AUC, precision, recall and F1."""
    auc = roc_auc(predictions, by).select(*by, "roc_auc")
    metrics = binary_metrics(predictions, by).select(
        *by, col("evaluated").alias("customers"), *SCORES
    )
    combined = auc.unionByName(metrics, allowMissingColumns=True)
    return combined.groupBy(*by).agg(
        *(F.max(name).alias(name) for name in ("customers", "roc_auc", *SCORES))
    )


def classification_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and the macro and weighted averages."""
    n_neg, n_pos = (
        _confusion_count(actual, 0) + _confusion_count(actual, 1) for actual in CLASSES
    )
    n_total = n_neg + n_pos
    score_pairs = list(zip(_class_scores(0), _class_scores(1), strict=True))
    report = {
        "0": (_class_scores(0), n_neg),
        "1": (_class_scores(1), n_pos),
        "accuracy": (
            [safe_divide(_confusion_count(0, 0) + _confusion_count(1, 1), n_total)]
            * len(SCORES),
            n_total,
        ),
        "macro_avg": ([(neg + pos) / 2 for neg, pos in score_pairs], n_total),
        "weighted_avg": (
            [
                safe_divide(neg * n_neg + pos * n_pos, n_total)
                for neg, pos in score_pairs
            ],
            n_total,
        ),
    }
    report_rows = [
        struct(
            lit(label).alias("report_row"),
            *(value.alias(name) for name, value in zip(SCORES, scores, strict=True)),
            support.alias("support"),
        )
        for label, (scores, support) in report.items()
    ]
    return _aggregate_and_explode(judged(predictions), by, report_rows)


def risk_tier_outcomes(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each risk level's mean score and the observed churn rate among its labelled rows."""
    return (
        predictions.where(isnotnull("y_prob"))
        .groupBy(*by, risk_level(col("y_prob")).alias("risk_level"))
        .agg(
            count("*").alias("predictions"),
            avg("y_prob").alias("mean_probability"),
            count("y_true").alias("known_outcomes"),
            avg("y_true").alias("churn_rate"),
        )
    )


def cumulative_gains(
    predictions: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the cumulative gain at each row, ranking by descending score and breaking ties by ``key``."""
    sums = {"contact_rank": lit(1), "cumulative_positives": col("y_true")}
    labelled = judged(predictions).select(key, *by, "y_prob", "y_true")
    return running_totals(labelled, by, [desc("y_prob"), key], sums).select(
        key,
        *by,
        *sums,
        try_divide("cumulative_positives", "cumulative_positives_total").alias(
            "cumulative_gain"
        ),
        (col("contact_rank") / col("contact_rank_total")).alias("share_targeted"),
    )


def approx_gains_curve(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate the cumulative gain at each whole percent of customers targeted, without sorting the input rows.

    Rows and churners are counted exactly per score band, and the curve is linearly interpolated within each band.
    The error is small because each band holds either a single score or a small fraction of the churners.
    """
    row_count = col("rows")
    positives = col("churned")
    percent = col("percent_targeted")
    group_window = Window.partitionBy(*by)
    preceding_count = (
        F.sum(row_count).over(group_window.orderBy(desc("band"))) - row_count
    )
    band_fraction = (col("all_rows") * percent / 100 - col("rows_ahead")) / row_count
    clamped_fraction = greatest(lit(0.0), least(lit(1.0), band_fraction))
    return (
        _with_score_band(judged(predictions), by)
        .groupBy(*by, "band")
        .agg(count("*").alias("rows"), F.sum("y_true").alias("churned"))
        .withColumns(
            {
                "all_rows": F.sum(row_count).over(group_window),
                "rows_ahead": preceding_count,
            }
        )
        .withColumn("percent_targeted", explode(sequence(lit(1), lit(100))))
        .groupBy(*by, percent)
        .agg(
            F.sum(positives).alias("positives"),
            (F.sum(positives * clamped_fraction) / F.sum(positives)).alias(
                "cumulative_gain"
            ),
        )
    )


def _with_score_band(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a ``band`` index that increases with score: odd at a churner-score quantile, even between quantiles."""
    band_count = 2**GAINS_BANDS_LOG2
    probabilities = [i / band_count for i in range(1, band_count)]
    quantiles = sketched_quantiles(
        df.where(col("y_true") == 1), "y_prob", by, probabilities
    )
    edges = materialize(quantiles.select(*by, col("quantiles").alias("edges")))

    idx = col("edges_below")
    indexed = df.join(edges, list(by)).withColumn("edges_below", lit(0))
    for stride in (2**power for power in reversed(range(GAINS_BANDS_LOG2))):
        is_above_edge = get("edges", idx + (stride - 1)) < col("y_prob")
        indexed = indexed.withColumn(
            "edges_below", idx + when(is_above_edge, stride).otherwise(0)
        )
    return indexed.withColumn(
        "band", 2 * idx + get("edges", idx).eqNullSafe(col("y_prob")).cast("int")
    )


def _has_score_and_label() -> Column:
    return isnotnull("y_prob") & isnotnull("y_true")


def _confusion_count(actual: int, predicted: int) -> Column:
    return count_if(
        (col("y_true") == actual) & (predicted_class(col("y_prob")) == predicted)
    )


def _class_scores(label: int) -> list[Column]:
    """Return precision, recall and F1 aggregates for one class, each defaulting to 0 when undefined."""
    tp = _confusion_count(label, label)
    fp = _confusion_count(1 - label, label)
    fn = _confusion_count(label, 1 - label)
    f1_score = safe_divide(2 * tp, 2 * tp + fp + fn)
    return [safe_divide(tp, tp + fp), safe_divide(tp, tp + fn), f1_score]


def _aggregate_and_explode(
    df: DataFrame, by: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    return (
        df.groupBy(*by)
        .agg(array(*aggregates).alias("_rows"))
        .select(*by, inline("_rows"))
    )
