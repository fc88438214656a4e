"""A SparkSession with the settings the catalogue jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins on measured sizes, coalesces small shuffle
# partitions and splits skewed join partitions; the jobs rely on all three.
# Broadcasts of tables that grow with the catalogue are decided only on the
# size adaptive execution measures at run time, not on file-size estimates
# made before the job starts; explicit broadcasts in the operators follow
# their own size checks.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10485760",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "larder",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with ``RECOMMENDED_CONF`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
