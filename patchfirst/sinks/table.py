"""Table definitions and schema validation for published tables."""

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame


class SchemaDriftError(ValueError):
    """Raised when column names, order or types differ from a table's declared schema."""


class ColumnSpec(NamedTuple):
    """A column definition. ``data_type`` uses the same format as ``DataFrame.dtypes``."""

    name: str
    data_type: str
    comment: str


@dataclass(frozen=True)
class Table:
    """A table definition: its layer, name, schema and partitioning."""

    layer: str
    name: str
    comment: str
    columns: tuple[ColumnSpec, ...]
    partitioned_by: tuple[str, ...] = ()
    is_quarantine: bool = False

    @property
    def quality(self) -> str:
        """The value of the table's ``quality`` property."""
        return "quarantine" if self.is_quarantine else self.layer

    @property
    def subfolder(self) -> str:
        """The table's path relative to the lakehouse root."""
        return f"{self.layer}/{self.name}"

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def data_column_names(self) -> list[str]:
        """The names of the non-partition columns."""
        return [name for name in self.column_names if name not in self.partitioned_by]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string accepted by Spark readers."""
        return ", ".join(f"{column.name} {column.data_type}" for column in self.columns)

    @property
    def stored_columns(self) -> list[ColumnSpec]:
        """The columns in Spark's storage order, with partition columns last."""
        by_name = {column.name: column for column in self.columns}
        return [
            by_name[name] for name in (*self.data_column_names, *self.partitioned_by)
        ]

    def with_columns(self, *columns: ColumnSpec) -> "Table":
        return replace(self, columns=(*self.columns, *columns))

    def with_partition(self, column: ColumnSpec) -> "Table":
        partition_cols = (*self.partitioned_by, column.name)
        return replace(self.with_columns(column), partitioned_by=partition_cols)

    def pick(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the declared columns in order, followed by ``extra_cols``."""
        return df.selectExpr(
            *(f"`{name}`" for name in (*self.column_names, *extra_cols))
        )

    def check(self, df: DataFrame) -> None:
        """Raise ``SchemaDriftError`` unless ``df`` exactly matches the declared schema."""
        self._compare("result", df, list(self.columns))

    def check_stored(self, df: DataFrame) -> None:
        """Raise ``SchemaDriftError`` if an existing table was created with a different schema."""
        self._compare("stored table", df, self.stored_columns)

    def _compare(self, label: str, df: DataFrame, columns: list[ColumnSpec]) -> None:
        expected = [f"{column.name} {column.data_type}" for column in columns]
        actual = [f"{name} {data_type}" for name, data_type in df.dtypes]
        if actual == expected:
            return
        mismatches = [f"lacks {column}" for column in expected if column not in actual]
        mismatches += [
            f"has undeclared {column}" for column in actual if column not in expected
        ]
        detail = ", ".join(mismatches) or "has its columns in another order"
        raise SchemaDriftError(f"{self.layer}.{self.name}: the {label} {detail}")
