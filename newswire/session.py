"""Session settings the jobs expect, and where jobs keep what they store."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every newswire session should carry.  UTC matters: feed keys are
# UTC and results are timestamps; AQE turns small join sides into broadcasts
# from measured sizes and splits skewed shuffle partitions at run time.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

STORE_CONF = "spark.newswire.store"


def build_session(app_name: str = "newswire", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def store_root(spark: SparkSession) -> str:
    """Folder under which jobs write stored tables, results and stream state.

    ``spark.newswire.store`` when set; otherwise a ``newswire`` folder in the
    session's warehouse directory, which a cluster points at shared storage.
    """
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/newswire"
    return root.rstrip("/")

