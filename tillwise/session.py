"""SparkSession setup with tuned defaults. None of these settings affect job results."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Customer and product join keys can be heavily skewed, so AQE must split skewed partitions at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Late data is never dropped, so streaming state is unbounded. Keep it on disk and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Model fitting runs hundreds of short Python tasks, and Unix domain sockets have lower latency than TCP. This is
# opt-in on a cluster, where executor temp directories may exceed the socket path length limit.
LOCAL_SPARK_CONF = (
    {"spark.python.unix.domain.socket.enabled": "true"} if os.name == "posix" else {}
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    defaults = DEFAULT_SPARK_CONF | (
        LOCAL_SPARK_CONF if master and master.partition("[")[0] == "local" else {}
    )
    builder = SparkSession.builder.appName("tillwise").config(
        map={**defaults, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    # Streams keep a state store per shuffle partition, and Spark's default of 200 overloads a single machine.
    if sc.master.startswith("local") and not sc.getConf().contains(
        "spark.sql.shuffle.partitions"
    ):
        spark.conf.set("spark.sql.shuffle.partitions", sc.defaultParallelism)
    return spark


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
