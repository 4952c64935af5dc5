"""Spark session utilities: session creation, shared storage, temporary settings and concurrent jobs."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_MAX_CONCURRENT_JOBS = 8

_settings_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[int, str]] = Counter()


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. `master` defaults to the one set by `spark-submit`."""
    builder = SparkSession.builder.appName("quayside").config(
        map={"spark.ui.enabled": "false", **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: `spark.checkpoint.dir`. Only a local session can do without."""
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="quayside-")
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_run_folder(spark: SparkSession, output: str | None = None) -> str:
    """Return `output` if given, otherwise a unique path under the folder from `get_shared_folder`."""
    return output or f"{get_shared_folder(spark)}/quayside-{uuid.uuid4().hex}"


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily apply a SQL setting, unless it is explicitly configured on the session.

    Contexts may overlap across threads. The setting is reference-counted and unset when the last one exits.
    """
    ref_key = (id(spark), key)
    with _settings_lock:
        should_apply = (
            ref_key in _setting_ref_counts or spark.conf.get(key, None) is None
        )
        if should_apply:
            _setting_ref_counts[ref_key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        if should_apply:
            with _settings_lock:
                _setting_ref_counts[ref_key] -= 1
                if not _setting_ref_counts[ref_key]:
                    del _setting_ref_counts[ref_key]
                    spark.conf.unset(key)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply multiple SQL settings using `default_setting`."""
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(default_setting(spark, key, value))
        yield


def full_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily stop AQE from coalescing small shuffles into one task. Use when each row requires file I/O."""
    return default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k"
    )


def wide_table_codegen(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap codegen method size at the JVM's JIT compilation limit, which wide tables would exceed."""
    return default_setting(spark, "spark.sql.codegen.hugeMethodLimit", "8000")


def prefer_hash_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily prefer shuffled hash joins, which avoid sorting, when every partition of one side is small enough.

    The threshold is AQE's advisory partition size. Larger inputs still use sort-merge joins, which can spill to disk.
    """
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return default_setting(
        spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", advisory_size
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs, waiting for all to finish before raising the first failure."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
