"""Default Spark session configuration and library-specific row limits."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_GROUP_ROWS_KEY = "spark.gradeloom.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 250_000
TASK_ROWS_KEY = "spark.gradeloom.taskRows"
_DEFAULT_TASK_ROWS = 500_000

_DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to spark-submit."""
    builder = SparkSession.builder.appName("gradeloom")
    return builder.config(map={**_DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group that one task may process; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(_DEFAULT_MAX_GROUP_ROWS)))


def get_task_rows(spark: SparkSession) -> int:
    """Return the target rows per task for steps that sort or buffer a whole partition."""
    return int(spark.conf.get(TASK_ROWS_KEY, str(_DEFAULT_TASK_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive execution coalesces them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to improve cluster utilisation."""
    with ThreadPoolExecutor(len(actions)) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
