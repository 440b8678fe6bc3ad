"""Load and register a warehouse's existing Hive functions, which are JVM classes."""

from __future__ import annotations

from pyspark.sql import SparkSession

from sluiceway.session import clone_session, make_unique_name
from sluiceway.sources.catalog import quote_sql_string
from sluiceway.sources.databases import embedded_database


def create_hive_session(spark: SparkSession) -> SparkSession:
    """Create an isolated session that can load Hive functions.

    If ``spark`` was started without Hive support, the new session runs on the same executors
    with a private, empty catalog.
    """
    if spark.conf.get("spark.sql.catalogImplementation") == "hive":
        return clone_session(spark)
    # PySpark's builder always returns the active session; only the JVM builder can create another.
    builder = (
        spark._jvm.org.apache.spark.sql.classic.SparkSession.builder().enableHiveSupport()
    )
    metastore_url = embedded_database(spark, make_unique_name("metastore"))
    jvm_session = builder.config(
        "javax.jdo.option.ConnectionURL", metastore_url
    ).create()
    return SparkSession(spark.sparkContext, jvm_session)


def register_hive_function(
    spark: SparkSession, name: str, class_name: str, jar: str | None = None
) -> None:
    """Register a Hive UDF, UDAF or UDTF for use in SQL in a session from ``create_hive_session``."""
    jar_clause = f" USING JAR {quote_sql_string(jar)}" if jar else ""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION IDENTIFIER({quote_sql_string(name)}) "
        f"AS {quote_sql_string(class_name)}{jar_clause}"
    )
