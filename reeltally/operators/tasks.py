"""Input-based task sizing for stages that hold an entire partition in memory.

Spark sizes tasks by compressed bytes. Narrow rows expand about twentyfold in a sort or a hash
table, so these stages need smaller tasks, and more of them as the tables grow.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators.paths import input_bytes
from reeltally.session import changed_settings

TASK_BYTES_SETTING = "spark.reeltally.taskBytes"
_DEFAULT_TASK_BYTES = "8m"
_MAX_TASKS = 1 << 17
# The size that Spark reports for an input without statistics.
_UNKNOWN_BYTES = (1 << 63) - 1
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SIZE_LIMIT_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def tasks_for(rows: DataFrame) -> int:
    """Return the task count: one per ``spark.reeltally.taskBytes`` of input, or 0 if unknown."""
    size_bytes = input_bytes(rows)
    if size_bytes >= _UNKNOWN_BYTES:
        return 0
    return min(math.ceil(size_bytes / _get_task_bytes(rows.sparkSession)), _MAX_TASKS)


@contextmanager
def small_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Temporarily cap scan and shuffle partition sizes in the sessions of ``inputs``.

    The cap is ``spark.reeltally.taskBytes``. Unlike a repartition, this preserves map-side
    aggregation, which mitigates key skew.
    """
    num_tasks = min(sum(map(tasks_for, inputs)), _MAX_TASKS)
    with ExitStack() as stack:
        for spark in {df.sparkSession for df in inputs}:
            max_bytes = _get_task_bytes(spark)
            settings = {
                name: min(_parse_bytes(spark.conf.get(name)), max_bytes)
                for name in _SIZE_LIMIT_SETTINGS
            }
            settings[_SHUFFLE_PARTITIONS_SETTING] = max(
                int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)), num_tasks
            )
            stack.enter_context(changed_settings(spark, settings))
        yield


def _get_task_bytes(spark: SparkSession) -> int:
    return _parse_bytes(spark.conf.get(TASK_BYTES_SETTING, _DEFAULT_TASK_BYTES))


def _parse_bytes(size: str) -> int:
    """Parse a Spark size string, such as "64MB", "8m" or "1024", into bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
