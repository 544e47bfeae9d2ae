"""The readings table in the catalog, and catalog connector settings.

Offline the readings table is a Parquet table in the session catalog whose
data files sit in one folder per ingest micro-batch (``recursiveFileLookup``
lets the table read them all).  :mod:`tidewater.sources.versions` records its commits
and replaces its contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.schema import reading_ddl

READINGS_TABLE = "iot_events_iceberg"
DEFAULT_NAMESPACE = "default"

# The snapshot property that names the micro-batch a commit came from.
COMMIT_MARK = "ingest-batch"


def qualified(namespace: str, table: str) -> str:
    return f"{namespace}.{table}"


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create a namespace if it does not exist."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}{where}")


def create_table_if_absent(
    spark: SparkSession,
    name: str,
    location: str | None,
    ddl: str | None = None,
    fmt: str = "parquet",
    properties: dict[str, str] | None = None,
) -> None:
    """Ensure the readings table exists under ``name``; an existing table keeps its rows.

    ``fmt`` is ``parquet`` offline; with an Iceberg catalog configured (see
    :func:`iceberg_catalog_conf`) pass ``iceberg`` and ``{'format-version': '2'}``, and
    no location to let the catalog place the table in its warehouse.
    """
    ddl = ddl or reading_ddl()
    options = " OPTIONS ('recursiveFileLookup' = 'true')" if fmt == "parquet" else ""
    where = f" LOCATION '{location}'" if location else ""
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in properties.items()) + ")"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING {fmt}{options}{where}{props}")


def append_commit(rows: DataFrame, name: str, mark: str) -> None:
    """Append ``rows`` to an Iceberg table in one commit labelled ``mark``, once.

    The label is kept in the snapshot's summary, so a batch replayed after its commit
    is found there and not appended again.
    """
    snapshots = rows.sparkSession.table(f"{name}.snapshots")
    if snapshots.where(F.col("summary")[COMMIT_MARK] == mark).isEmpty():
        rows.writeTo(name).option(f"snapshot-property.{COMMIT_MARK}", mark).append()


def table_location(spark: SparkSession, name: str) -> str:
    """The storage folder of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def show_tables(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Permanent tables of a namespace; temporary views are left out."""
    return spark.sql(f"SHOW TABLES IN {namespace}").where("NOT isTemporary")


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """Column names and lower-case type names of a table, in table order."""
    described = spark.sql(f"DESCRIBE TABLE {name}")
    columns = described.where("col_name <> '' AND NOT startswith(col_name, '#')")
    return columns.select("col_name", "data_type")


def iceberg_catalog_conf(
    catalog: str,
    jdbc_uri: str,
    warehouse: str,
    jdbc_user: str | None = None,
    jdbc_password: str | None = None,
    s3_endpoint: str | None = None,
    s3_access_key: str | None = None,
    s3_secret_key: str | None = None,
) -> dict[str, str]:
    """Session settings that attach a JDBC-backed Iceberg catalog with an S3-compatible warehouse.

    Needs the Iceberg Spark runtime and AWS bundle on the classpath.  Credentials
    come from the caller, never from constants.
    """
    prefix = f"spark.sql.catalog.{catalog}"
    conf = {
        prefix: "org.apache.iceberg.spark.SparkCatalog",
        f"{prefix}.catalog-impl": "org.apache.iceberg.jdbc.JdbcCatalog",
        f"{prefix}.uri": jdbc_uri,
        f"{prefix}.warehouse": warehouse,
        f"{prefix}.io-impl": "org.apache.iceberg.aws.s3.S3FileIO",
        "spark.sql.extensions": "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions",
    }
    if jdbc_user is not None:
        conf[f"{prefix}.jdbc.user"] = jdbc_user
    if jdbc_password is not None:
        conf[f"{prefix}.jdbc.password"] = jdbc_password
    if s3_endpoint:
        conf[f"{prefix}.s3.endpoint"] = s3_endpoint
        conf[f"{prefix}.s3.path-style-access"] = "true"
    if s3_access_key is not None:
        conf[f"{prefix}.s3.access-key-id"] = s3_access_key
    if s3_secret_key is not None:
        conf[f"{prefix}.s3.secret-access-key"] = s3_secret_key
    return conf


def s3a_conf(endpoint: str, access_key: str, secret_key: str, path_style: bool = True) -> dict[str, str]:
    """Hadoop S3A settings for an S3-compatible object store."""
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }


__all__ = [
    "append_commit",
    "create_table_if_absent",
    "describe_columns",
    "iceberg_catalog_conf",
    "s3a_conf",
    "show_tables",
    "table_location",
]
