"""Read and write relational database tables through Spark's JDBC connector."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, closing, contextmanager, nullcontext

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, IntegralType, StructType

from tastemill.scratch import stored
from tastemill.sources.sql import Statement, table_and_query
from tastemill.sources.store import (
    TableNotFoundError,
    TableStore,
    align_to_table_schema,
)

JDBC_PREFIX = "spark.tastemill.jdbc."

# SQLSTATE codes for a missing table in PostgreSQL, MySQL, Derby and Db2.
_TABLE_NOT_FOUND_STATES = {"42P01", "42S02", "42X05", "42704"}
# SQLSTATE code that Derby raises after successfully shutting down or dropping a database.
_DERBY_SHUTDOWN_STATE = "08006"
# Bulk writes to Derby are twice as fast with table-level locking as with row-level locking.
_DERBY_PROPERTIES = {
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "-1",
}
_DEFAULT_CONNECTIONS = 8
_MAX_WRITE_ATTEMPTS = 3


class Database(TableStore):
    """Table store for the database at a JDBC `url`, using up to `connections` in parallel.

    `options` are Spark JDBC options, such as `user` and `password`. Writes are atomic: tasks write
    to a staging table, which is then published in a single transaction. For `replace`, this
    requires a database that supports transactional `DROP TABLE`.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = _DEFAULT_CONNECTIONS,
    ) -> None:
        self.spark = spark
        self.url = url
        self.connections = connections
        self._options = {"batchsize": "10000", "fetchsize": "10000", **(options or {})}
        self._dialect = (
            spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
        )

    def __str__(self) -> str:
        # Omit the URL because it may contain a password.
        return "the database"

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Create a `Database` from the session's `spark.tastemill.jdbc.url` setting.

        `spark.tastemill.jdbc.connections` is optional, and every other key with that prefix is a
        JDBC option. Spark redacts the values of keys containing 'password' from its logs.
        """
        options = {
            key.removeprefix(JDBC_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(JDBC_PREFIX)
        }
        if "url" not in options:
            raise ValueError(f"set {JDBC_PREFIX}url to the address of the database")
        url = options.pop("url")
        connections = int(options.pop("connections", _DEFAULT_CONNECTIONS))
        return cls(spark, url, options, connections)

    def exists(self, name: str) -> bool:
        return self._schema(name) is not None

    def read(self, name: str, partition_predicates: Sequence[str] = ()) -> DataFrame:
        """Read the table in parallel partitions, using the schema reported by the database.

        By default, partitions are ranges over the first two integral or decimal columns, so reads
        can use an index on them. If `partition_predicates` is given, each row must match exactly one.
        """
        schema = self._schema(name)
        if schema is None:
            raise TableNotFoundError(f"there is no table {name} in the database")
        predicates = list(partition_predicates) or self._key_ranges(name, schema)
        return self.spark.read.jdbc(
            self.url, name, predicates=predicates, properties=self._options
        )

    def query(self, statement: str) -> DataFrame:
        """Push down a query written in the database's SQL dialect and return the result."""
        return self.spark.read.format("jdbc").load(
            url=self.url, query=statement, **self._options
        )

    def execute(self, *statements: str) -> None:
        """Execute native SQL statements in one transaction. Roll back and re-raise on failure."""
        jvm = self.spark.sparkContext._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", jvm.PythonUtils.toScalaMap(self._options)
        )
        with closing(
            self._dialect.createConnectionFactory(options).apply(-1)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def select_into(self, statement: Statement) -> str:
        """Run `SELECT ... INTO` or `CREATE TABLE ... AS` and return the target table name.

        The statement is rewritten as standard SQL and runs entirely inside the database.
        """
        name, query, allow_replace = table_and_query(statement)
        self.execute(
            *(self._dropping(name) if allow_replace else ()),
            f"CREATE TABLE {name} AS {query}\nWITH NO DATA",
            f"INSERT INTO {name} {query}",
        )
        return name

    def replace(self, name: str, df: DataFrame) -> None:
        with self._staging(name, df) as staging_table:
            self.execute(*self._dropping(name), self._renaming(staging_table, name))

    def append(self, name: str, df: DataFrame, along_with: Sequence[str] = ()) -> None:
        """Append `df` and execute the `along_with` statements in the same transaction."""
        schema = self._schema(name)
        df = df if schema is None else align_to_table_schema(df, schema, name)
        with self._staging(name, df) as staging_table:
            insert_sql = f"INSERT INTO {name} SELECT * FROM {staging_table}"
            self.execute(
                self._renaming(staging_table, name) if schema is None else insert_sql,
                *along_with,
            )

    def drop(self, name: str) -> None:
        for statement in self._dropping(name):
            self.execute(statement)

    @contextmanager
    def _staging(self, name: str, df: DataFrame) -> Iterator[str]:
        """Write `df` to a new staging table, yield its name and drop it on exit.

        If an executor is lost just after committing, its task is retried and writes duplicate
        rows. A row count check detects this, and the staging table is then rewritten.
        """
        staging_table = f"{name}_new_{uuid.uuid4().hex[:12]}"
        df = stored(df)
        expected = df.count()
        try:
            for _ in range(_MAX_WRITE_ATTEMPTS):
                self._write(staging_table, df, "overwrite")
                if (actual := self._count(staging_table)) == expected:
                    break
            else:
                raise RuntimeError(
                    f"{expected} rows were written for {name}, but {actual} arrived"
                )
            yield staging_table
        finally:
            self.drop(staging_table)

    def _dropping(self, name: str) -> list[str]:
        return [f"DROP TABLE {name}"] if self.exists(name) else []

    def _renaming(self, old_name: str, new_name: str) -> str:
        template = (
            "RENAME TABLE {}"
            if self.url.startswith("jdbc:derby:")
            else "ALTER TABLE {} RENAME"
        )
        return f"{template.format(old_name)} TO {new_name.rpartition('.')[2]}"

    def _count(self, source: str) -> int:
        return int(self.query(f"SELECT COUNT(*) AS n FROM {source}").first()[0])

    def _write(self, name: str, df: DataFrame, mode: str) -> None:
        options = {"numPartitions": str(self.connections), **self._options}
        df.write.jdbc(self.url, name, mode=mode, properties=options)

    def _schema(self, name: str) -> StructType | None:
        try:
            return self.spark.read.jdbc(self.url, name, properties=self._options).schema
        except Py4JJavaError as error:
            if _sql_state(self.spark, error) in _TABLE_NOT_FOUND_STATES:
                return None
            raise

    def _key_ranges(self, name: str, schema: StructType) -> list[str] | None:
        """Build partition predicates for evenly sized key ranges, plus one for null keys.

        Each row matches exactly one predicate. Ids are sparse, so the boundaries are quantiles
        computed in the database. The data is also skewed (one user may have a third of the rows),
        so a boundary can split a user's rows on the second column.
        """
        numeric_columns = [
            f.name
            for f in schema
            if isinstance(f.dataType, (IntegralType, DecimalType))
        ]
        if not (
            keys := [
                self._dialect.quoteIdentifier(column) for column in numeric_columns[:2]
            ]
        ):
            return None
        keys_sql = ", ".join(keys)
        not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
        rows_per_range = self._count(f"{name} WHERE {not_null}") // self.connections + 1
        bounds_df = self.query(f"""SELECT {keys_sql} FROM (
                SELECT {keys_sql}, ROW_NUMBER() OVER () AS row_no
                FROM (SELECT {keys_sql} FROM {name} WHERE {not_null} ORDER BY {keys_sql}) ordered
            ) numbered WHERE MOD(row_no, {rows_per_range}) = 0""")
        first_key, last_key = keys[0], keys[-1]
        upper_bound_predicates = [
            f"{first_key} <= {bound[0]} AND ({first_key} < {bound[0]} OR {last_key} <= {bound[-1]})"
            for bound in sorted(set(bounds_df.collect()))
        ]
        ranges = itertools.pairwise(["1 = 0", *upper_bound_predicates, "1 = 1"])
        return [
            f"NOT ({not_null})",
            *[f"{not_null} AND NOT ({lo}) AND {hi}" for lo, hi in ranges],
        ]


def session_database(spark: SparkSession) -> AbstractContextManager[Database]:
    """Open the database at `spark.tastemill.jdbc.url`, or an embedded one if it is not set."""
    if spark.conf.get(f"{JDBC_PREFIX}url", None):
        return nullcontext(Database.from_session(spark))
    return embedded_database(spark)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a new in-memory Derby database and drop it on exit.

    It runs inside the driver JVM and opens no port, so only a local session can use it.
    """
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"executors cannot reach an embedded database; set {JDBC_PREFIX}url"
        )
    jvm = spark.sparkContext._jvm
    # Prevent Derby from writing a log file to the working directory.
    jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:tastemill_{uuid.uuid4().hex}"

    def close_database(action: str) -> None:
        try:
            jvm.java.sql.DriverManager.getConnection(f"{url};{action}=true")
        except Py4JJavaError as error:
            if _sql_state(spark, error) != _DERBY_SHUTDOWN_STATE:
                raise

    with closing(
        jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    ) as connection:
        for key, value in _DERBY_PROPERTIES.items():
            connection.createStatement().execute(
                f"CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('{key}', '{value}')"
            )
    # The properties take effect when the next connection restarts the database.
    close_database("shutdown")
    try:
        yield Database(spark, url)
    finally:
        close_database("drop")


def _sql_state(spark: SparkSession, error: Py4JJavaError) -> str | None:
    """Return the SQLSTATE of the first `SQLException` in the cause chain, if any."""
    cause = error.java_exception
    while cause is not None:
        if is_instance_of(spark.sparkContext._gateway, cause, "java.sql.SQLException"):
            return cause.getSQLState()
        cause = cause.getCause()
    return None
