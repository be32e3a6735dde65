"""Helpers for creating Spark sessions and running independent actions concurrently."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from itertools import count
from threading import Lock
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings never affect results. Skew join handling requires adaptive query execution; the
# codegen cache and debugging settings reduce planning time in jobs that run many similar plans.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

CONCURRENT_ACTIONS = 8

_ACTIONS_PER_RELEASE = 12

# Maps each session to its clone and the config last applied to that clone.
_cloned_sessions: WeakKeyDictionary[
    SparkSession, tuple[SparkSession, dict[str, str]]
] = WeakKeyDictionary()
_cloned_sessions_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings.

    ``master`` defaults to the one set by ``spark-submit``.
    """
    builder = SparkSession.builder.appName("chartsweep")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Return a size config value, such as ``10m`` or ``-1``, in bytes."""
    value = spark.conf.get(name).strip().lower().removesuffix("b")
    return int(value.rstrip("kmgtp")) * 1024 ** ("kmgtp".find(value[-1]) + 1)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes; negative if auto-broadcast is disabled."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def get_file_per_task_session(spark: SparkSession) -> SparkSession:
    """Return a clone of the session whose scans never pack multiple files into one task.

    The setting is session-wide, and other jobs may be using the original session concurrently.
    """
    target_conf = spark.conf.getAll
    target_conf["spark.sql.files.openCostInBytes"] = spark.conf.get(
        "spark.sql.files.maxPartitionBytes"
    )
    target_conf.pop("spark.sql.files.maxPartitionNum", None)
    with _cloned_sessions_lock:
        clone, current_conf = _cloned_sessions.get(spark) or (
            clone := spark.newSession(),
            clone.conf.getAll,
        )
        for name in filter(
            clone.conf.isModifiable, current_conf.keys() - target_conf.keys()
        ):
            clone.conf.unset(name)
        for name, value in target_conf.items() - current_conf.items():
            if clone.conf.isModifiable(name) or not name.startswith("spark."):
                clone.conf.set(name, value)
        _cloned_sessions[spark] = clone, target_conf
    return clone


def release_finished(spark: SparkSession) -> None:
    """Trigger GC so Spark frees the broadcasts, plans and shuffle files of completed actions.

    Spark retains them until the driver JVM garbage-collects their references, and a busy JVM grows
    its heap instead of collecting. Spark's own periodic GC runs only every 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run ``actions`` concurrently and wait for all, then return their results or raise an error.

    A cascade writes many tables of very different sizes. If submitted sequentially, the small
    ones would leave the cluster idle. Driver resources held by completed actions are released
    periodically.
    """
    completion_counter = count(1)

    def run_action(action: Callable[[], Result]) -> Result:
        result = action()
        if next(completion_counter) % _ACTIONS_PER_RELEASE == 0:
            release_finished(spark)
        return result

    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_action), action
            )
            for action in actions
        ]
    return [future.result() for future in futures]
