"""Export the marts as CSV and the personas as JSON for BI tools, under a store's ``exports/`` folder.

Each export has a fixed folder that contains only current rows. A new version is written to a staging folder and then
swapped in, and the previous version is retained among the store's unused folders. An append-only update keeps the
existing files and adds new ones.
"""

import hashlib
import json
import logging
from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    from_json,
    length,
    lit,
)
from pyspark.sql.types import StructType

from tillwise.concurrency import run_concurrently
from tillwise.functions.measures import total
from tillwise.operators.cohorts import cohort_counts
from tillwise.operators.sales import sales_summary
from tillwise.sources.files import read_files, write_files
from tillwise.sources.filesystem import SharedPath
from tillwise.sources.store import MissingTableError, Store
from tillwise.sources.summaries import collect_summary, create_summary_df
from tillwise.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

SALES = "sales_summary"
COHORTS = "cohort_analysis"
CLUSTERS = "customer_clusters"
PERSONAS = "customer_personas"

EXPORT_SCHEMAS = {
    SALES: (
        "invoice_no string, invoice_date timestamp_ntz, customer_id bigint, country string, stock_code string, "
        "description string, quantity bigint, unit_price double, total_amount double"
    ),
    COHORTS: "cohort_month date, activity_month date, active_customers bigint",
    CLUSTERS: (
        "customer_id bigint, last_purchase_date timestamp_ntz, recency bigint, frequency bigint, "
        "monetary_value double, cluster_id bigint, pca1 double, pca2 double"
    ),
}
CONTROL_COLUMNS = {
    SALES: "total_amount",
    COHORTS: "active_customers",
    CLUSTERS: "monetary_value",
}

# The persona file is a single JSON object that readers load fully into memory.
MAX_PERSONAS = 100_000


def export_folder(store: Store, dataset: str) -> str:
    return f"{store.root}/exports/{dataset}"


def current_exports(store: Store) -> list[str]:
    return sorted(SharedPath(store.spark, f"{store.root}/exports").children())


def export_version(store: Store, dataset: str) -> str | None:
    """Return a hash of an export's file paths and total size, or ``None`` if the export does not exist."""
    folder = SharedPath(store.spark, export_folder(store, dataset))
    if not folder.exists():
        return None
    return hashlib.sha256(
        json.dumps([sorted(folder.children()), folder.size()]).encode()
    ).hexdigest()


def export_csv(
    store: Store, datasets: Mapping[str, DataFrame], append_to: Collection[str] = ()
) -> None:
    """Write UTF-8 CSV exports with a header, appending to those named in ``append_to`` and overwriting the rest.

    All datasets are staged before any export is modified.
    """
    staging_dirs = {name: store.spare_folder(name) for name in datasets}
    run_concurrently(
        store.spark,
        (
            partial(write_files, df, staging_dirs[name], "csv")
            for name, df in datasets.items()
        ),
    )
    for name, staging_dir in staging_dirs.items():
        (_append_to_export if name in append_to else _publish_export)(
            store, name, staging_dir
        )


def export_marts(
    store: Store,
    facts_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    clusters_df: DataFrame | None,
    unexported_df: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the sales, cohort and customer exports, then read them back and return them by name.

    If ``clusters_df`` is ``None``, any existing customer export is unpublished, as it would be inconsistent with the
    other two. If ``unexported_df`` is given, it holds the facts missing from the sales export, and only those sales
    are written and appended.
    """
    lines_df, append_to = (
        (facts_df, []) if unexported_df is None else (unexported_df, [SALES])
    )
    datasets = {
        SALES: sales_summary(lines_df, customers_df, products_df),
        COHORTS: cohort_counts(facts_df),
    }
    if clusters_df is not None:
        datasets[CLUSTERS] = clusters_df
    typed_datasets = {
        name: df.to(StructType.fromDDL(EXPORT_SCHEMAS[name]))
        for name, df in datasets.items()
    }
    export_csv(store, typed_datasets, append_to)
    if clusters_df is None:
        log.warning(
            "There is no segment table yet, so %s is not exported; run segment_customers first.",
            CLUSTERS,
        )
        _unpublish_export(store, CLUSTERS)
    return {name: read_export(store, name) for name in datasets}


def read_export(store: Store, dataset: str) -> DataFrame:
    """Read a CSV export with its declared schema. Raises ``MissingTableError`` if it is not currently published."""
    folder = export_folder(store, dataset)
    if not SharedPath(store.spark, folder).exists():
        raise MissingTableError(
            f"{folder} was not found; run the job that writes it first."
        )
    return read_files(store.spark, folder, "csv", EXPORT_SCHEMAS[dataset])


def control_totals(export_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each export's row count, control total and text length from the files as a BI tool would read them."""

    def compute_totals(dataset: str) -> DataFrame:
        df = export_dfs[dataset]
        all_text = concat_ws(
            "", lit(""), *(name for name, dtype in df.dtypes if dtype == "string")
        )
        return df.agg(
            lit(dataset).alias("dataset"),
            count("*").alias("row_count"),
            total(CONTROL_COLUMNS[dataset]).alias("control_total"),
            coalesce(F.sum(length(all_text)), lit(0)).alias("text_chars"),
        )

    return reduce(DataFrame.unionByName, map(compute_totals, export_dfs))


def export_personas(store: Store, personas_df: DataFrame) -> None:
    """Overwrite the persona file, a UTF-8 JSON object mapping each ``cluster_id`` (as a string) to its ``persona``."""
    personas = collect_summary(
        personas_df.select("cluster_id", "persona"),
        ["cluster_id"],
        MAX_PERSONAS,
        "personas",
    )
    staging_dir = store.spare_folder(PERSONAS)
    file = SharedPath(store.spark, f"{staging_dir}/{PERSONAS}.json")
    file.create_text(
        json.dumps(
            {str(cluster_id): text for cluster_id, text in personas},
            ensure_ascii=False,
            indent=2,
        )
    )
    _publish_export(store, PERSONAS, staging_dir)


def read_personas(store: Store) -> DataFrame:
    """Read the persona file as ``cluster_id`` and ``persona`` columns. A missing or malformed file yields no rows."""
    spark = store.spark
    folder = export_folder(store, PERSONAS)
    if not SharedPath(spark, folder).exists():
        return create_summary_df(spark, [], SCHEMAS["persona_texts"])
    entries = explode(from_json("value", "map<string, string>")).alias(
        "cluster_id", "persona"
    )
    personas_df = spark.read.text(folder, wholetext=True).select(entries)
    return personas_df.withColumn(
        "cluster_id", col("cluster_id").try_cast("bigint")
    ).dropna()


def _publish_export(store: Store, dataset: str, draft: str) -> None:
    _unpublish_export(store, dataset)
    SharedPath(store.spark, draft).move_to(export_folder(store, dataset))


def _append_to_export(store: Store, dataset: str, draft: str) -> None:
    """Append the staged files in ``draft`` while the export is unpublished, so readers never see a partial append."""
    merged_dir = store.spare_folder(dataset)
    SharedPath(store.spark, export_folder(store, dataset)).move_to(merged_dir)
    for file in SharedPath(store.spark, draft).children():
        if file.endswith(".csv"):
            SharedPath(store.spark, file).move_to(merged_dir + file.removeprefix(draft))
    _publish_export(store, dataset, merged_dir)


def _unpublish_export(store: Store, dataset: str) -> None:
    export_path = SharedPath(store.spark, export_folder(store, dataset))
    if export_path.exists():
        export_path.move_to(store.spare_folder(dataset))
