"""Publish results to the Spark catalog and to JDBC tables."""

from pyspark.sql import DataFrame


def register_external_table(df: DataFrame, path: str, name: str) -> None:
    """Register the Parquet directory containing ``df`` as the external table ``name``.

    Creates the table if it does not exist. Otherwise, updates its location atomically, or drops and
    recreates it if the schema differs. Data files are never modified. Raises ``ValueError`` if
    ``name`` is a managed table or a view.
    """
    spark = df.sparkSession
    quoted_name = quote_identifier(name)
    if spark.catalog.tableExists(quoted_name):
        if spark.catalog.getTable(quoted_name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        if spark.table(quoted_name).dtypes == df.dtypes:
            escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {quoted_name} SET LOCATION '{escaped_path}'")
            spark.catalog.refreshTable(quoted_name)
            return
        spark.sql(f"DROP TABLE {quoted_name}")
    spark.catalog.createTable(quoted_name, path, "parquet", df.schema)


def append_by_jdbc(
    df: DataFrame, url: str, table: str, max_connections: int = 8
) -> None:
    """Batch-insert rows over at most ``max_connections``. Task retries may insert duplicates."""
    options = {
        "url": url,
        "dbtable": table,
        "numPartitions": max_connections,
        "batchsize": 10_000,
    }
    df.write.format("jdbc").options(**options).mode("append").save()


def quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))
