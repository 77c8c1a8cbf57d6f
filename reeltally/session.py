"""Spark session setup and tuned default settings for the jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings only affect performance, never results.
RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to sort-merge when all lookup partitions fit this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Spark regenerates the plan description after every stage; simple mode is far cheaper.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and cluster config override ``RUNTIME_DEFAULTS``."""
    builder = (
        SparkSession.builder.appName("reeltally")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # One report overflows the default codegen cache, which would force reruns to recompile.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the whole session, restoring the old values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    overrides = {
        name: str(value)
        for name, value in settings.items()
        if str(value) != previous[name]
    }
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name in overrides:
            if previous[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous[name])
