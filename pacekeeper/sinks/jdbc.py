"""The relational target: create the activity table if absent, then append.

The append is plain ``DataFrameWriter.jdbc``: executors insert their partitions
in batches; ``num_partitions`` caps open connections.  Each partition commits on
its own, so a retried task can insert its rows twice: the load is at-least-once,
as an append-only, keyless table implies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacekeeper.schema import TABLE_NAME, mysql_create_table


def connection_properties(user: str, password: str, driver: str | None = None, **extra: str) -> dict[str, str]:
    """JDBC connection properties; keep the password out of logs and plans."""
    props = {"user": user, "password": password, **extra}
    if driver:
        props["driver"] = driver
    return props


def run_statement(connection, sql: str) -> None:
    """Execute one statement on an open ``java.sql.Connection`` and close the connection."""
    try:
        connection.createStatement().execute(sql)
    finally:
        connection.close()


def open_connection(jvm, url: str, properties: dict[str, str]):
    """A ``java.sql.Connection``.

    A driver named in the properties is loaded as Spark's own classes are, so that one added
    with ``spark.jars`` is found; ``DriverManager`` knows only those on the JVM's own path."""
    settings = jvm.java.util.Properties()
    for key, value in properties.items():
        settings.setProperty(key, value)
    if "driver" not in properties:
        return jvm.java.sql.DriverManager.getConnection(url, settings)
    loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
    connection = loader.loadClass(properties["driver"]).newInstance().connect(url, settings)
    if connection is None:
        raise ValueError(f"{properties['driver']} does not accept this kind of URL")
    return connection


def ensure_table(spark: SparkSession, url: str, properties: dict[str, str], table: str = TABLE_NAME) -> None:
    """Create the MySQL ``table`` with the declared column types when it does not exist;
    an existing table is left as it is."""
    run_statement(open_connection(spark._jvm, url, properties), mysql_create_table(table))


def append_jdbc(df: DataFrame, url: str, properties: dict[str, str], table: str = TABLE_NAME, *,
                batch_size: int = 1000, num_partitions: int = 8) -> None:
    """Append every row of ``df`` to ``table`` (``jdbc:mysql://host:port/db`` or any JDBC URL).

    The shuffle before the write keeps the parse as parallel as its input; only the
    inserts run in ``num_partitions`` tasks."""
    (df.repartition(num_partitions).write.mode("append")
     .option("batchsize", str(batch_size))
     .option("numPartitions", str(num_partitions))
     .jdbc(url, table, properties=properties))
