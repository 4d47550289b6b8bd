"""Entry points for building the churn dataset and training models on it.

A customer has churned if they purchased before the cutoff but not on or after it. Features use only pre-cutoff data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.jobs import churn
from tillwise.operators import boosting, rfm, sampling
from tillwise.operators.boosting import (
    LABEL,
    SEARCH_GRID,
    SHALLOW_HYPERPARAMS,
    DEFAULT_HYPERPARAMS,
    Hyperparams,
)
from tillwise.operators.rfm import DEFAULT_CUTOFF
from tillwise.operators.sampling import DEFAULT_SEED
from tillwise.operators.scoring import churn_probability, explain, score
from tillwise.operators.trees import EFFECTS, TreeEnsemble, probability
from tillwise.sources.scratch import materialize
from tillwise.sources.store import Store
from tillwise.sources.tables import (
    read_optional_table,
    read_partitioned_facts,
    read_table,
)


def churn_labels(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Build the churn dataset: features as of the cutoff and a label for each customer who purchased before it."""
    return rfm.churn_set(read_table(spark, data_dir, "fact_sales"), cutoff)


def churn_rate_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dataset size and churn rate for a cutoff at the start of each month."""
    return rfm.churn_rate_by_cutoff(read_table(spark, data_dir, "fact_sales"))


def sample_half_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly assign an exact-size half of the buyers to 'reference' and the remainder to 'current'."""
    buyers = (
        rfm.purchases(read_table(spark, data_dir, "fact_sales"))
        .select("customer_id")
        .distinct()
    )
    return sampling.sample_split(buyers, "customer_id", seed=seed)


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the churn dataset into 80% 'train' and 20% 'test' customers, stratified by label."""
    labels = churn_labels(spark, data_dir, cutoff).select("customer_id", LABEL)
    return sampling.stratified_split(labels, "customer_id", LABEL, seed=seed)


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the churn dataset into three cross-validation folds, stratified by label."""
    labels = churn_labels(spark, data_dir, cutoff).select("customer_id", LABEL)
    return sampling.stratified_folds(labels, "customer_id", LABEL, seed=seed)


def train_churn_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
    bins: int = boosting.DEFAULT_BINS,
) -> DataFrame:
    """Train and save the default boosted-tree model on the full churn dataset, then score it with the saved model."""
    labelled = materialize(churn_labels(spark, data_dir, cutoff))
    with Store(spark, out_dir).change() as txn:
        model = churn.train(txn, labelled, [DEFAULT_HYPERPARAMS], bins=bins)
    return score(labelled, model).drop("risk_level", "scoring_mode")


def tune_churn_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
    grid: Sequence[Hyperparams] = SEARCH_GRID,
    bins: int = boosting.DEFAULT_BINS,
) -> DataFrame:
    """Run a cross-validated hyperparameter grid search on the training split, then refit and save the best model."""
    train_df = churn.assign_train_test_split(
        churn_labels(spark, data_dir, cutoff)
    ).where(col("side") == "train")
    store = Store(spark, out_dir)
    with store.change() as txn:
        churn.train(txn, train_df, grid, bins=bins)
    return store.read(churn.CHURN_TUNING)


def churn_training_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
    grid: Sequence[Hyperparams] = SEARCH_GRID,
    bins: int = boosting.DEFAULT_BINS,
) -> DataFrame:
    """Tune, train and save the churn model, store its holdout evaluation, and score the churn dataset."""
    with Store(spark, out_dir).change() as txn:
        return churn.train_and_evaluate(
            txn, churn_labels(spark, data_dir, cutoff), grid, bins=bins
        )


def retrain_and_rescore(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Retrain the churn model as a new tracked run, and score current buyers with the new and previous models.

    In a new ``out_dir``, the production model is registered as the first run. Models from all runs remain loadable.
    """
    store = Store(spark, out_dir)
    facts = read_table(spark, data_dir, "fact_sales")
    if (
        production_model := read_optional_table(spark, data_dir, "churn_trees")
    ) is not None:
        churn.register_initial_model(store, production_model)
    with store.change() as txn:
        churn.train(
            txn, materialize(rfm.churn_set(facts, cutoff)), [DEFAULT_HYPERPARAMS]
        )
    return churn.rescore(store, rfm.customer_rfm(facts).drop("last_purchase_date"))


def churn_out_of_time_validation(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    training_cutoff: str = "2011-06-01",
) -> DataFrame:
    """Score the churn dataset with a model trained at an earlier cutoff, using only data from before ``cutoff``."""
    facts = read_partitioned_facts(spark, data_dir)
    history, _ = rfm.split_by_time(facts, cutoff)
    model = _fit_shallow_model(materialize(rfm.churn_set(history, training_cutoff)))
    return rfm.churn_set(facts, cutoff).withColumn(
        "churn_probability", churn_probability(model)
    )


def explain_trained_model(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a churn model and decompose each prediction into a base value and per-feature Shapley values."""
    labelled = materialize(churn_labels(spark, data_dir, cutoff))
    scores = probability(col("log_odds")).alias("churn_probability")
    return explain(labelled, _fit_shallow_model(labelled)).select(
        *labelled.columns, scores, "base_value", *EFFECTS
    )


def _fit_shallow_model(labelled: DataFrame) -> TreeEnsemble:
    return TreeEnsemble.from_table(
        boosting.fit_trees(boosting.TrainingSet.of(labelled), SHALLOW_HYPERPARAMS)
    )
