"""Spark session setup for the CLI."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Applied only if not set in the cluster config. cleanCheckpoints makes Spark delete unreferenced checkpoints.
_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "offblock", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` or ``settings``."""
    conf = SparkConf().setAll(list((settings or {}).items()))
    # The spark-submit config can be read only after the JVM gateway is initialized.
    SparkContext._ensure_initialized(conf=conf)
    cluster_conf = SparkConf()
    defaults = {
        key: value
        for key, value in _DEFAULT_CONFIG.items()
        if not cluster_conf.contains(key)
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )
