"""Read and write source tables in a relational database over JDBC."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from farelake.operators.columns import conform_to_schema
from farelake.schemas import Table
from farelake.session import is_local_mode

URL_SETTING = "spark.farelake.jdbc.url"

_FETCH_SIZE = 10_000
_PREFIX_DIGITS = 4
# Characters that need no escaping in a string literal in any SQL dialect.
_PLAIN_TEXT = re.compile(r"[\w:/. -]*")


@dataclass(frozen=True)
class Database:
    """Connection settings for a JDBC database that every executor can reach.

    ``options``, such as ``user`` and ``password``, are passed to Spark's JDBC source.
    ``connections`` limits the number of concurrent connections. Set ``doubles_as_text`` for
    databases whose floating-point type does not support NaN and infinity.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    doubles_as_text: bool = False

    def replace_rows(self, table: Table, df: DataFrame) -> None:
        """Truncate and reload the table, creating it if it does not exist.

        Each connection commits independently, so a failed load must be rerun.
        """
        text_cols = table.columns_of_type("double") if self.doubles_as_text else []
        df = conform_to_schema(df, table.types | dict.fromkeys(text_cols, "string"))
        options = {"truncate": "true", "batchsize": str(_FETCH_SIZE)}
        # Use VARCHAR for keys: some databases cannot compare values of their unbounded text type.
        if text_keys := [
            name for name in table.columns_of_type("string") if name in table.key
        ]:
            options["createTableColumnTypes"] = ", ".join(
                f"{k} VARCHAR(255)" for k in text_keys
            )
        writer = df.repartition(self.connections, *(table.key or table.columns)).write
        writer.jdbc(self.url, table.name, "overwrite", {**options, **self.options})

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the whole table in parallel, range-partitioned on its single key column."""
        (key,) = table.key
        options = {"fetchsize": str(_FETCH_SIZE), "preferTimestampNTZ": "true"}
        options |= self.options
        bounds_sql = f'(SELECT MIN("{key}") AS low, MAX("{key}") AS high FROM {table.name}) key_ends'
        min_key, max_key = spark.read.jdbc(
            self.url, bounds_sql, properties=options
        ).first()
        predicates = build_partition_predicates(
            key, self.connections, min_key or "", max_key or ""
        )
        df = spark.read.jdbc(
            self.url, table.name, predicates=predicates, properties=options
        )
        return conform_to_schema(df, table.types)


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by ``spark.farelake.jdbc.url``.

    If it is unset, a local-mode session gets an embedded Derby database for the duration of the
    block. That database is held in the driver JVM's memory, so cluster executors cannot reach it.
    """
    if url := spark.conf.get(URL_SETTING, None):
        yield Database(url)
        return
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    try:
        yield Database(f"{url};create=true", connections=4, doubles_as_text=True)
    finally:
        # Derby reports a successful drop with an exception.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")


def build_partition_predicates(
    key: str, num_partitions: int, min_key: str, max_key: str
) -> list[str]:
    """Build SQL predicates so that every row matches exactly one, regardless of its key value.

    The ranges are balanced for ids that are hexadecimal after their common prefix, and the
    database can serve them from its key index.
    """
    column = f'"{key}"'
    prefix = _PLAIN_TEXT.match(os.path.commonprefix([min_key, max_key]))[0]
    split_points = {
        i * 16**_PREFIX_DIGITS // num_partitions for i in range(1, num_partitions)
    }
    bounds = [f"'{prefix}{point:0{_PREFIX_DIGITS}x}'" for point in sorted(split_points)]
    if not bounds:
        return ["1 = 1"]
    inner = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    ]
    return [
        f"({column} < {bounds[0]} OR {column} IS NULL)",
        *inner,
        f"{column} >= {bounds[-1]}",
    ]
