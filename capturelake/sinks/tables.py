"""Catalog tables for change logs and the event table.

Targets are named ``database.table``; a :class:`TableSink` places every database below one
location root, optionally with a suffix on database names so that separate runs stay apart.

* ``append_by_position``: ``INSERT INTO`` by column position, after checking the column count
  and order, because a positional write silently misplaces values otherwise.
* ``replace_table``: ``INSERT OVERWRITE`` of the whole table, partitioned or not (static mode).
* ``replace_partitions``: ``INSERT OVERWRITE`` of only the partitions present in the data
  (dynamic mode). Loading a slice into its own partition this way is idempotent: running the
  slice again replaces its rows instead of adding them twice.
* ``create_or_append``: create the table if it is missing, then append by name. The empty table is
  registered before any file lands, so a stop during the first write never blocks a restart.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def _q(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


@contextmanager
def overwrite_mode(spark: SparkSession, mode: str):
    """Overwrites by ``spark`` use ``mode`` meanwhile; pass the session of the frame that is written.

    Frames of a stream's batches have a session of their own, which ignores settings of the sink's.
    """
    old = spark.conf.get(OVERWRITE_MODE, "static")
    spark.conf.set(OVERWRITE_MODE, mode)
    try:
        yield
    finally:
        spark.conf.set(OVERWRITE_MODE, old)


def by_partition(df: DataFrame, column: str) -> DataFrame:
    """The rows of each table partition side by side, so a write makes few files in it; Spark splits large partitions.

    Otherwise every task writes a file into nearly every partition, and small files cost more than their rows.
    """
    return df.hint("rebalance", column)


class TableSink:
    def __init__(self, spark: SparkSession, location: str, database_suffix: str = ""):
        self.spark = spark
        self.location = location.rstrip("/")
        self.suffix = database_suffix

    def qualified(self, name: str) -> str:
        db, _, table = name.rpartition(".")
        db = (db or "default") + self.suffix
        return f"{db}.{table}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def _ensure_database(self, qualified: str) -> None:
        db = qualified.rpartition(".")[0]
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.location}/{db}.db'")

    def ensure(self, name: str, columns: list[str], partition_columns: tuple[str, ...] = ()) -> str:
        """Create the table (all columns nullable strings) unless it exists; return its name."""
        plain = [c for c in columns if c not in partition_columns]
        return self._create(name, {c: "string" for c in [*plain, *partition_columns]}, partition_columns)

    def _create(self, name: str, types: dict[str, str], partition_columns: tuple[str, ...]) -> str:
        q = self.qualified(name)
        self._ensure_database(q)
        cols = ", ".join(f"`{c}` {t}" for c, t in types.items())
        part = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_columns)})" if partition_columns else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {_q(q)} ({cols}) USING parquet{part}")
        return q

    def columns(self, name: str) -> list[str]:
        return self.spark.table(self.qualified(name)).columns

    def check_layout(self, df: DataFrame, name: str) -> None:
        """Refuse a positional write whose columns differ in number or order from the table's."""
        target = self.columns(name)
        if [c.lower() for c in df.columns] != [c.lower() for c in target]:
            raise ValueError(f"columns {df.columns} do not match {self.qualified(name)} columns {target}")

    def append_by_position(self, df: DataFrame, name: str) -> None:
        self.check_layout(df, name)
        df.write.insertInto(self.qualified(name), overwrite=False)

    def replace_table(self, df: DataFrame, name: str) -> None:
        self.check_layout(df, name)
        with overwrite_mode(df.sparkSession, "static"):
            df.write.insertInto(self.qualified(name), overwrite=True)

    def replace_partitions(self, df: DataFrame, name: str) -> None:
        self.check_layout(df, name)
        with overwrite_mode(df.sparkSession, "dynamic"):
            df.write.insertInto(self.qualified(name), overwrite=True)

    def empty_partition(self, name: str, column: str, value: str) -> None:
        """Overwrite one partition with no rows."""
        q = self.qualified(name)
        nulls = ", ".join(f"CAST(NULL AS {t})" for c, t in self.read(name).dtypes if c != column)
        label = value.replace("'", "''")
        with overwrite_mode(self.spark, "static"):
            self.spark.sql(f"INSERT OVERWRITE TABLE {_q(q)} PARTITION (`{column}` = '{label}') SELECT {nulls} WHERE false")

    def create_or_append(self, df: DataFrame, name: str, partition_columns: tuple[str, ...] = ()) -> None:
        if not self.exists(name):
            types = dict(df.dtypes)
            self._create(name, {c: types[c] for c in [*[c for c in df.columns if c not in partition_columns], *partition_columns]},
                         partition_columns)
        table_cols = self.columns(name)
        if sorted(c.lower() for c in df.columns) != sorted(c.lower() for c in table_cols):
            raise ValueError(f"columns {df.columns} do not match {self.qualified(name)} columns {table_cols}")
        df.select(*table_cols).write.insertInto(self.qualified(name), overwrite=False)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))
