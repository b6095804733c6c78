"""SparkSession setup for the CLI. Library functions use the caller's session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark delete a checkpoint once no DataFrame refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and streaming jobs repeatedly reuse the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def open_session(
    app_name: str, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    The master, memory and shared directory are configured via ``spark-submit`` or ``settings``.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SETTINGS, **(settings or {})}
    )
    return builder.getOrCreate()
