"""SparkSession setup with defaults tuned for this library. Any other session also works."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
PARTITIONS_PER_CORE = 4

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording a Python call site for every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Training repeats the same plans every epoch, and jobs share most of their stages.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Per (session, config key): the original value under the key None, followed by the active overrides, oldest first.
_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_overrides_lock = Lock()


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the ``spark-submit`` master, or in local mode if ``local_cores`` is set."""
    builder = SparkSession.builder.appName("creditloom").config(map=DEFAULT_SPARK_CONF)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            SHUFFLE_PARTITIONS_KEY, local_cores
        )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    if all(
        spark.conf.get(key, None) is None
        for key in (SHUFFLE_PARTITIONS_KEY, INITIAL_PARTITIONS_KEY)
    ):
        # Start with enough shuffle partitions for the largest tables; AQE coalesces the small ones.
        spark.conf.set(
            INITIAL_PARTITIONS_KEY,
            max(200, PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism),
        )
    return spark


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value and restore it on exit.

    Contexts in different threads may exit in any order; the most recent active override takes precedence.
    """
    token = object()
    with _overrides_lock:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        values_by_token = _overrides.setdefault((spark, name), {None: previous_value})
        values_by_token[token] = value
    try:
        yield
    finally:
        with _overrides_lock:
            del values_by_token[token]
            if len(values_by_token) == 1:
                del _overrides[spark, name]
            if (value_to_restore := next(reversed(values_by_token.values()))) is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value_to_restore)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(
        spark.conf.get(INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    )
