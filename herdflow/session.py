"""Spark session setup for the CLI and tests. The library works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams and caches run in cloned sessions. Sharing one class loader and enlarging the
    # codegen cache avoids recompiling generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # A small young generation keeps reusing the same memory instead of touching new pages.
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -Xmn768m -XX:ReservedCodeCacheSize=768m",
    # Hadoop's local file system spawns a subprocess for every file it creates or renames. These
    # two settings avoid writing checksum files and spawning subprocesses for checkpoint renames.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("herdflow").config(map=DEFAULTS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_DEFAULTS)
    return builder.config(map=dict(settings or {})).getOrCreate()
