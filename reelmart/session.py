"""SparkSession setup for the CLI, and helpers for submitting Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings do not affect job results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}

CONCURRENT_ACTIONS = 8


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the recommended settings. `master` defaults to spark-submit's value."""
    builder = SparkSession.builder.appName("reelmart")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so small tables don't leave executors idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def for_each_table(
    spark: SparkSession, names: Iterable[str], action: Callable[[str], Result]
) -> dict[str, Result]:
    """Run an action for each table concurrently and return the results by table name.

    Actions are submitted in reverse order so that fact tables, which are listed last, start first.
    """
    names = list(names)
    results = run_concurrently(
        spark, [partial(action, name) for name in reversed(names)]
    )
    return dict(zip(names, reversed(results)))
