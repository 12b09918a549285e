"""Manage a namespace of Parquet tables with declared schemas in the Spark catalog."""

import json
import re
import threading
import uuid
from collections.abc import Collection, Iterable, Mapping
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchfirst.runtime.scratch import materialize, create_scratch_folder
from patchfirst.sinks.copies import TablePaths
from patchfirst.sinks.table import SchemaDriftError, Table
from patchfirst.sources.files import Folder


def _to_sql_literal(text: str) -> str:
    """Quote text as a SQL literal that is safe from escape sequences and variable substitution."""
    return (
        "'" + re.sub(r"['\\${}]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"
    )


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{_to_sql_literal(key)} = {_to_sql_literal(value)}"
        for key, value in properties.items()
    )


def _format_partition_spec(table: Table, values: Iterable[Any]) -> str:
    pairs = (
        f"`{name}` = {_to_sql_literal(str(v))}"
        for name, v in zip(table.partitioned_by, values)
    )
    return f"PARTITION ({', '.join(pairs)})"


def _get_properties_path(table: Table) -> str:
    return f"properties/{table.layer}.{table.name}.json"


class Lakehouse:
    """Tables named ``<namespace>_<layer>.<name>`` and stored in ``<location>/<layer>/<name>``.

    Schemas and tables are created on first use. Existing files at a table's location are
    registered with their saved properties, so jobs can resume in a new application even if the
    catalog is session-scoped. Writes preserve a table's comments, properties and tags, and a
    failed write leaves its rows intact.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ):
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", namespace):
            raise ValueError(
                f"A namespace takes letters, digits and underscores: {namespace!r}"
            )
        self.spark = spark
        self.namespace = namespace
        self.folder = Folder(
            spark,
            location or f"{spark.conf.get('spark.sql.warehouse.dir')}/{namespace}",
        )
        is_local = spark.sparkContext.master.startswith("local")
        if not location and not is_local and self.folder.path.startswith("file:"):
            raise ValueError(
                "Name a folder that all executors share; the warehouse is a local one"
            )
        self._locations: dict[Table, str] = {}
        self._locks: dict[object, threading.RLock] = {}
        self._layers: set[str] = set()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty namespace in shared scratch space, scoped to this application."""
        location = create_scratch_folder(spark, "lakehouse").path
        return cls(spark, f"patchfirst_{uuid.uuid4().hex[:12]}", location)

    def _lock(self, resource: object) -> threading.RLock:
        return self._locks.setdefault(resource, threading.RLock())

    def _schema(self, layer: str) -> str:
        schema = f"`{self.namespace}_{layer}`"
        with self._lock(layer):
            if layer not in self._layers:
                path = self.folder.path_of(layer)
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_to_sql_literal(path)}"
                )
                location = unquote(self.spark.catalog.getDatabase(schema).locationUri)
                if Folder(self.spark, location).path != path:
                    raise ValueError(
                        f"Schema {schema} belongs to another lakehouse, at {location}"
                    )
                self._layers.add(layer)
        return schema

    def schemas(self) -> DataFrame:
        """List the namespace's schemas in the catalog, one for each layer in use."""
        return self.spark.sql(f"SHOW SCHEMAS LIKE '{self.namespace}_*'").toDF(
            "schema_name"
        )

    def name(self, table: Table) -> str:
        """Ensure that the table exists as declared and return its qualified SQL name."""
        name = f"{self._schema(table.layer)}.`{table.name}`"
        with self._lock(table):
            live_path = TablePaths(self.folder, table).live
            if table not in self._locations:
                if self.spark.catalog.tableExists(name):
                    table.check_stored(self.spark.table(name))
                    if self._catalog_location(name) != self.folder.path_of(live_path):
                        self._point_at(name, table, live_path)
                else:
                    self._create(name, table, live_path)
            elif self._locations[table] != live_path:
                self._point_at(name, table, live_path)
            self._locations[table] = live_path
        return name

    def _catalog_location(self, name: str) -> str:
        description = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[
            0
        ]
        return Folder(self.spark, json.loads(description)["location"]).path

    def _point_at(self, name: str, table: Table, live_path: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {name} SET LOCATION {_to_sql_literal(self.folder.path_of(live_path))}"
        )
        if table.partitioned_by:
            # Each partition has its own location. Dropping it from the catalog keeps its files.
            partition_specs = [
                _format_partition_spec(
                    table,
                    (unquote(segment.split("=")[1]) for segment in path.split("/")),
                )
                for (path,) in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
            ]
            if partition_specs:
                self.spark.sql(f"ALTER TABLE {name} DROP {', '.join(partition_specs)}")
            self.spark.catalog.recoverPartitions(name)

    def _create(self, name: str, table: Table, live_path: str) -> None:
        location_exists = self.folder.exists(live_path)
        if location_exists:
            self._check_layout(table, live_path)
        self.folder.make(live_path)
        properties = {"quality": table.quality, **self._saved_properties(table)}
        columns_ddl = ", ".join(
            f"`{column.name}` {column.data_type} COMMENT {_to_sql_literal(column.comment)}"
            for column in table.stored_columns
        )
        partition_cols = ", ".join(f"`{column}`" for column in table.partitioned_by)
        partition_clause = (
            f"PARTITIONED BY ({partition_cols})" if partition_cols else ""
        )
        self.spark.sql(f"""CREATE TABLE {name} ({columns_ddl})
                USING parquet OPTIONS (partitionOverwriteMode 'static') {partition_clause}
                LOCATION {_to_sql_literal(self.folder.path_of(live_path))}
                COMMENT {_to_sql_literal(table.comment)}
                TBLPROPERTIES ({_format_properties(properties)})""")
        if location_exists and table.partitioned_by:
            self.spark.catalog.recoverPartitions(name)

    def _check_layout(self, table: Table, live_path: str) -> None:
        """Prevent mixing partitioned and unpartitioned files, as Spark would read only one kind."""
        if self.folder.matching(live_path, "part-*" if table.partitioned_by else "*=*"):
            raise SchemaDriftError(
                f"{table.layer}.{table.name}: the stored table is not partitioned as declared"
            )

    def create(self, *tables: Table) -> None:
        """Create any missing tables, so that they can be queried even when empty."""
        for table in tables:
            self.name(table)

    def read(self, table: Table) -> DataFrame:
        name = self.name(table)
        # Micro-batches write through their own sessions, leaving this session's file listing stale.
        self.spark.catalog.refreshTable(name)
        return table.pick(self.spark.table(name))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Atomically overwrite a table. Schema drift or a failed write leaves it unchanged."""
        table.check(df)
        with self._lock(table):
            self.create(table)
            paths = TablePaths(self.folder, table)
            self._write(table, df, paths.spare, "static")
            paths.switch()
            self.name(table)

    def _write(
        self, table: Table, df: DataFrame, subfolder: str, overwrite_mode: str
    ) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*table.partitioned_by).parquet(
            self.folder.path_of(subfolder)
        )

    def replace_partition(self, table: Table, value: Any, df: DataFrame) -> None:
        """Overwrite a partition with ``df``, which omits the partition column and may be empty."""
        column = table.stored_columns[-1]
        table.check_stored(
            df.withColumn(column.name, F.lit(value).cast(column.data_type))
        )
        if self.has_partition(table, value):
            # Spark clears the partition before writing, so materialize first to surface failures.
            df = materialize(df)
        with self._lock(table):
            target = f"{self.name(table)} {_format_partition_spec(table, [value])}"
            df.sparkSession.sql(
                f"INSERT OVERWRITE {target} SELECT * FROM {{rows}}", rows=df
            )

    def replace_partitions(
        self, table: Table, keys: Collection[tuple], df: DataFrame
    ) -> None:
        """Overwrite only the partitions in ``keys``, truncating those with no rows in ``df``."""
        table.check(df)
        partition_cols = table.partitioned_by
        df = materialize(df.hint("rebalance", *partition_cols))
        populated_keys = set(
            map(tuple, df.select(*partition_cols).distinct().collect())
        )
        if not populated_keys <= set(keys):
            raise ValueError(
                f"Rows fall outside the partitions to replace: {populated_keys - set(keys)}"
            )
        with self._lock(table):
            name = self.name(table)
            if populated_keys:
                self._write(table, df, self._locations[table], "dynamic")
                partition_specs = " ".join(
                    _format_partition_spec(table, key) for key in populated_keys
                )
                self.spark.sql(
                    f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}"
                )
            for key in set(keys) - populated_keys:
                if self.has_partition(table, *key):
                    df.sparkSession.sql(
                        f"INSERT OVERWRITE {name} {_format_partition_spec(table, key)} SELECT * FROM {{none}}",
                        none=df.drop(*partition_cols).limit(0),
                    )

    def has_partition(self, table: Table, *key: Any) -> bool:
        """Check if a partition was ever written. Key values must be words, numbers or dates."""
        segments = (
            f"{name}={value}"
            for name, value in zip(table.partitioned_by, key, strict=True)
        )
        return self.folder.exists(
            "/".join([TablePaths(self.folder, table).live, *segments])
        )

    def set_properties(self, table: Table, properties: Mapping[str, str]) -> None:
        """Set table properties and persist them for applications that re-register the table."""
        if not properties:
            return
        with self._lock(table):
            name = self.name(table)
            self.spark.sql(
                f"ALTER TABLE {name} SET TBLPROPERTIES ({_format_properties(properties)})"
            )
            serialized = json.dumps(
                {**self._saved_properties(table), **properties}, sort_keys=True
            )
            self.folder.write_text(_get_properties_path(table), serialized)

    def _saved_properties(self, table: Table) -> dict[str, str]:
        return json.loads(self.folder.read_text(_get_properties_path(table)) or "{}")

    def properties(self, table: Table) -> DataFrame:
        """Return the table's stored properties as ``key`` and ``value`` columns."""
        return self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}")
