"""Typed warehouse tables in a Spark catalog schema."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, length, lit, raise_error, when

from trendloom.operators.lineage import Scratch
from trendloom.operators.ranking import top_n_rows
from trendloom.session import map_concurrently, unique_name, work_folder
from trendloom.sources import files
from trendloom.sources.batches import BatchTable

REJECTS_SCHEMA = "file string, line string, reason string"


class ConstraintError(ValueError):
    """Raised when rows violate a NOT NULL or length constraint of the target table."""


@dataclass(frozen=True)
class Field:
    """A column definition. ``required`` is NOT NULL; ``width`` is the max length in characters."""

    name: str
    data_type: str = "string"
    required: bool = False
    width: int | None = None

    @property
    def declaration(self) -> str:
        data_type = f"varchar({self.width})" if self.width else self.data_type
        return f"`{self.name}` {data_type}{' NOT NULL' if self.required else ''}"

    def as_declared(self) -> Column:
        """Return the column, restoring NOT NULL if required, as Parquet reads make it nullable."""
        if not self.required:
            return col(self.name)
        # The placeholder is never reached. It makes Spark infer a non-nullable result.
        is_temporal = self.data_type.startswith(("date", "time"))
        placeholder = expr(f"{self.data_type} '1970-01-01'") if is_temporal else lit(0)
        null_error = raise_error(f"{self.name} is null").cast(self.data_type)
        return coalesce(self.name, null_error, placeholder.cast(self.data_type)).alias(
            self.name
        )


@dataclass(frozen=True)
class Table:
    """A table definition. As in most warehouses, ``key`` is informational and not enforced.

    A ``batched`` table is partitioned by batch ID and loaded with :meth:`Warehouse.append_once`.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    batched: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{field.name}` {field.data_type}" for field in self.fields)

    def conform(self, df: DataFrame) -> DataFrame:
        """Rename and cast the columns of ``df`` by position to match the table schema."""
        typed_columns = [col(field.name).cast(field.data_type) for field in self.fields]
        return df.toDF(*self.columns).select(*typed_columns)

    def broken_rule(self) -> Column:
        """Return a message for a row's first NOT NULL or length violation, or null if valid."""
        null_checks = [
            when(col(field.name).isNull(), f"{field.name} is null")
            for field in self.fields
            if field.required
        ]
        length_checks = [
            when(
                length(field.name) > field.width,
                f"{field.name} is over {field.width} long",
            )
            for field in self.fields
            if field.width
        ]
        return coalesce(*null_checks, *length_checks, lit(None).cast("string"))

    def check(self, df: DataFrame) -> None:
        """Raise :class:`ConstraintError` if the conformed ``df`` violates any constraint."""
        violations = (
            df.select(self.broken_rule().alias("reason")).dropna().distinct().collect()
        )
        if violations:
            reasons = ", ".join(sorted(row.reason for row in violations))
            raise ConstraintError(f"Rows for {self.name} were refused: {reasons}")

    def sort_out(
        self, parsed_df: DataFrame, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame]:
        """Stage ``parsed_df`` and split it into valid rows and rejects (``REJECTS_SCHEMA``)."""
        is_rejected = col("reason").isNotNull()
        validated_df = (
            parsed_df.withColumn("reason", coalesce("reason", self.broken_rule()))
            .withColumns(
                {name: when(is_rejected, col(name)) for name in ("file", "line")}
            )
            .select(
                *self.columns, "file", "line", "reason", is_rejected.alias("refused")
            )
        )
        staged_df = scratch.store(validated_df, partition_by=["refused"])
        valid_df = staged_df.filter(~col("refused")).select(*self.columns)
        return valid_df, staged_df.filter("refused").select("file", "line", "reason")


@dataclass(frozen=True)
class Database:
    """A schema in an external database. ``properties`` are passed to Spark and the JDBC driver."""

    url: str
    schema: str
    properties: Mapping[str, str] | None = None


def _is_replace_mode(mode: str) -> bool:
    if mode not in ("replace", "append"):
        raise ValueError(f"Unknown load mode {mode!r}; use 'replace' or 'append'")
    return mode == "replace"


class Warehouse:
    """A set of declared tables in the catalog schema ``schema``, stored under ``location``.

    The schema is created if it does not exist. Missing tables are created on first use.
    """

    def __init__(
        self, spark: SparkSession, schema: str, location: str, tables: Iterable[Table]
    ):
        if not schema.isidentifier():
            raise ValueError(f"{schema!r} is not a valid schema name")
        self.spark = spark
        self.schema = schema
        self.location = files.make_folder(spark, location)
        self.tables = {table.name: table for table in tables}
        self._created: set[str] = set()
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION {{path}}",
            path=self.location,
        )

    @classmethod
    def fresh(cls, spark: SparkSession, tables: Iterable[Table]) -> "Warehouse":
        """Create an empty warehouse with a unique schema in the session's shared folder."""
        return cls(
            spark, unique_name("warehouse"), work_folder(spark, "warehouse"), tables
        )

    def table(self, name: str) -> Table:
        """Return a table's definition, raising ``ValueError`` for an unknown name."""
        if name not in self.tables:
            raise ValueError(
                f"Unknown table {name!r}; choose from {sorted(self.tables)}"
            )
        return self.tables[name]

    def create(self, name: str) -> str:
        """Create a table from its definition if it is missing, and return its qualified name."""
        table = self.table(name)
        columns_ddl = ", ".join(field.declaration for field in table.fields)
        return self._create(name, columns_ddl, table.batched)

    def read(self, name: str) -> DataFrame:
        """Read a table as a DataFrame."""
        return self.spark.table(self.create(name))

    def read_all(self) -> dict[str, DataFrame]:
        """Return a DataFrame for every table, keyed by table name."""
        return {name: self.read(name) for name in self.tables}

    def rejects(self, name: str) -> DataFrame:
        """Read the rows rejected by :meth:`load_accepted`, with their source file and reason."""
        return self.spark.table(self._create_rejects(name))

    def load(
        self,
        name: str,
        df: DataFrame,
        mode: str = "replace",
        limit: int | None = None,
        order_by: Sequence[str] = (),
    ) -> None:
        """Insert ``df`` by column position, raising before the write on a constraint violation.

        ``limit`` loads only the first rows by ``order_by``, for trial runs. The remaining columns
        break ties, so the selection is deterministic.
        """
        table = self.table(name)
        overwrite = _is_replace_mode(mode)
        df = table.conform(df)
        table.check(df)
        if limit is not None:
            df = top_n_rows(df, list(dict.fromkeys([*order_by, *table.columns])), limit)
        df.write.insertInto(self.create(name), overwrite)

    def load_accepted(
        self, name: str, parsed_df: DataFrame, mode: str = "replace"
    ) -> int:
        """Insert valid rows, quarantine the rest in the rejects table, and return the reject count.

        Besides the table's columns, ``parsed_df`` must have ``file``, ``line`` and a ``reason``
        that is null unless the reader already rejected the row. The input is parsed once and staged
        in the shared folder, so a parsing failure leaves the table's existing rows intact.
        """
        table = self.table(name)
        overwrite = _is_replace_mode(mode)
        with Scratch(self.spark) as scratch:
            valid_df, rejects_df = table.sort_out(parsed_df, scratch)
            actions = [
                rejects_df.count,
                lambda: rejects_df.write.insertInto(
                    self._create_rejects(name), overwrite
                ),
                lambda: valid_df.write.insertInto(self.create(name), overwrite),
            ]
            return map_concurrently(self.spark, lambda action: action(), actions)[0]

    def append_once(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Idempotently append ``df`` to a batched table, skipping an already loaded ``batch_id``.

        The partition is registered only after its files are fully written, so the batch becomes
        visible to readers atomically.
        """
        table = self.table(name)
        batch_table = self._batches(name)
        if not table.batched:
            raise ValueError(f"{name} is not declared as a batched table")
        qualified_name = self.create(name)
        batch_table.write(batch_id, table.conform(df))
        self._register(qualified_name, [batch_id])

    def has_batch(self, name: str, batch_id: int) -> bool:
        """Return whether the batch's partition is registered and therefore visible to readers."""
        query = f"SHOW PARTITIONS {self.create(name)} PARTITION (batch = {batch_id:d})"
        return bool(self.spark.sql(query).collect())

    def copy_to_jdbc(
        self, name: str, database: Database, mode: str = "replace"
    ) -> None:
        """Copy a table to an external database, creating the target from its definition if needed.

        Replace mode truncates the target table and keeps its definition. String columns without a
        declared width use the database's unbounded text type.
        """
        table = self.table(name)
        df = self.read(name).select(*[field.as_declared() for field in table.fields])
        column_types = [
            f"`{field.name}` varchar({field.width})"
            for field in table.fields
            if field.width
        ]
        options = {"truncate": "true", **(database.properties or {})}
        if column_types:
            options.setdefault("createTableColumnTypes", ", ".join(column_types))
        mode = "overwrite" if _is_replace_mode(mode) else "append"
        df.write.jdbc(database.url, f"{database.schema}.{name}", mode, options)

    def _batches(self, name: str) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.location}/{name}", self.table(name).schema
        )

    def _create_rejects(self, name: str) -> str:
        return self._create(f"{self.table(name).name}_rejects", REJECTS_SCHEMA)

    def _create(self, name: str, columns_ddl: str, batched: bool = False) -> str:
        qualified_name = f"`{self.schema}`.`{name}`"
        if name not in self._created:
            partition_clause = "PARTITIONED BY (batch bigint)" if batched else ""
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {qualified_name} ({columns_ddl}) "
                f"USING parquet {partition_clause} LOCATION {{path}}",
                path=files.make_folder(self.spark, f"{self.location}/{name}"),
            )
            if batched:
                self._register(qualified_name, self._batches(name).batches())
            self._created.add(name)
        return qualified_name

    def _register(self, qualified_name: str, batch_ids: list[int]) -> None:
        if batch_ids:
            partitions = " ".join(
                f"PARTITION (batch = {batch_id:d})" for batch_id in batch_ids
            )
            self.spark.sql(
                f"ALTER TABLE {qualified_name} ADD IF NOT EXISTS {partitions}"
            )
