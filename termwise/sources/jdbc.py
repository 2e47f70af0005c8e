"""Parallel reads and writes of relational database tables over JDBC."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from termwise.session import is_local_mode

# Settings under this prefix are passed through as JDBC options (url, user, password, etc.).
SETTINGS_PREFIX = "spark.termwise.jdbc."

# Derby reports a successful database drop by raising an exception with this SQLSTATE.
_DERBY_DROPPED_SQLSTATE = "08006"

# A large insert takes a table lock, so concurrent tasks must wait for it instead of timing out.
_DERBY_DISABLE_LOCK_TIMEOUT_SQL = (
    "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.locks.waitTimeout', '-1')"
)


@dataclass(frozen=True)
class Database:
    """A JDBC database. The caller's connection options are never persisted and are excluded from ``repr``."""

    options: Mapping[str, str] = field(repr=False)
    connections: int = 8
    batch_rows: int = 10_000

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Build an instance from the ``spark.termwise.jdbc.*`` settings, or return ``None`` if no URL is set."""
        config_keys = [
            key for key in spark.conf.getAll if key.startswith(SETTINGS_PREFIX)
        ]
        options = {
            key.removeprefix(SETTINGS_PREFIX): spark.conf.get(key)
            for key in config_keys
        }
        return cls(options) if "url" in options else None

    def replace_table(
        self,
        table_name: str,
        df: DataFrame,
        column_types: Mapping[str, str] | None = None,
    ) -> None:
        """Drop, recreate and load a table. ``column_types`` overrides the database's default types."""
        writer = df.write.format("jdbc").options(
            numPartitions=self.connections, batchsize=self.batch_rows
        )
        if column_types:
            writer = writer.option(
                "createTableColumnTypes", ", ".join(map(" ".join, column_types.items()))
            )
        writer.options(**self.options).save(dbtable=table_name, mode="overwrite")

    def read_query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Push a query down to the database and read the result over a single connection."""
        return self._reader(spark).load(query=sql)

    def read_table(
        self, spark: SparkSession, table_name: str, partition_col: str
    ) -> DataFrame:
        """Read a table in parallel, range-partitioned on the integer column ``partition_col``."""
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )
        quoted_col = dialect.quoteIdentifier(partition_col)
        lower, upper = self.read_query(
            spark,
            f"SELECT min({quoted_col}) AS lo, max({quoted_col}) AS hi FROM {table_name}",
        ).first()
        return self._reader(spark).load(
            dbtable=table_name,
            partitionColumn=partition_col,
            lowerBound=lower or 0,
            upperBound=upper or 0,
            numPartitions=self.connections,
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return (
            spark.read.format("jdbc")
            .option("fetchsize", self.batch_rows)
            .options(**self.options)
        )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a new in-memory Derby database for local-mode runs and drop it on exit. No port is opened."""
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Executors cannot share an embedded database; name one in {SETTINGS_PREFIX}url"
        )
    url = f"jdbc:derby:memory:termwise_{uuid.uuid4().hex}"
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    connect = spark._jvm.java.sql.DriverManager.getConnection
    with closing(connect(f"{url};create=true")) as connection:
        connection.createStatement().execute(_DERBY_DISABLE_LOCK_TIMEOUT_SQL)
    try:
        yield Database({"url": url})
    finally:
        try:
            connect(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise
