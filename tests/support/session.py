"""Shared SparkSession and query plan helpers for tests."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from turnfold.workspace import setting

# Small enough that a 40-row group triggers skew handling.
TINY_SLICE_ROWS = "20"

# The tests run thousands of tiny jobs, for which the JVM's optimizing compiler is not worth the overhead.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def create_local_session(base_dir: Path) -> SparkSession:
    """Create a local SparkSession whose time zone has a half-hour offset and DST, to expose time zone bugs."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including scan details."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plans of the queries run in the block."""
    plans = []
    status_store = spark._jsparkSession.sharedState().statusStore()
    job_description = uuid.uuid4().hex
    spark.sparkContext.setJobDescription(job_description)
    try:
        with (
            setting(spark, "spark.sql.adaptive.enabled", "false"),
            setting(spark, "spark.sql.maxMetadataStringLength", "9999"),
        ):
            yield plans
    finally:
        spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    recent_executions = status_store.executionsList().takeRight(100)
    executions = map(recent_executions.apply, range(recent_executions.size()))
    plans += [
        execution.physicalPlanDescription()
        for execution in executions
        if execution.description() == job_description
    ]


def count_field_scans(plans: list[str], field: str) -> int:
    """Count the scans whose read schema includes the given field."""
    return sum(
        len(re.findall(rf"^ReadSchema: .*\b{field}:", plan, re.MULTILINE))
        for plan in plans
    )
