"""Spark session creation and temporary configuration overrides."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_lock = threading.Lock()
# Override stack per (session, key): the original value under None, then one per active context.
_conf_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session that defaults to UTC. Master and sizing are left to the cluster."""
    options = {"spark.sql.session.timeZone": "UTC", **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within the context and restore the previous values on exit.

    Contexts in different threads may overlap. The most recent active one takes precedence.
    """
    token = object()
    try:
        with _lock:
            for key, value in settings.items():
                stack = _conf_overrides.setdefault(
                    (spark, key), {None: spark.conf.get(key, None)}
                )
                stack[token] = value
                spark.conf.set(key, value)
        yield
    finally:
        with _lock:
            for key in settings:
                if token in (stack := _conf_overrides.get((spark, key), {})):
                    del stack[token]
                    _set_or_unset_conf(spark, key, next(reversed(stack.values())))
                    if len(stack) == 1:
                        del _conf_overrides[spark, key]


def fixed_shuffle_conf(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Disable AQE and pin the partition count for a loop with pre-sized, balanced shuffles."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
        # Let identical stages reuse compiled code across iterations.
        "spark.sql.codegen.useIdInClassName": "false",
    }
    return temporary_settings(spark, settings)


def _set_or_unset_conf(spark: SparkSession, key: str, value: str | None) -> None:
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)
