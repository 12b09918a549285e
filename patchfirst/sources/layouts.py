"""Define a feed's expected file format and parse files according to their actual layout."""

from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchfirst.functions import csv
from patchfirst.functions.parsing import extract_first_group

_CONTENT_LINE_PATTERN = r"\A(?!#)[\x00- ]*+[^\x00- ]"

# The two metadata fields in a score file's comment line.
_MODEL_VERSION_PATTERN = "model_version:([^,]+)"
_SCORE_DATE_PATTERN = "score_date:([0-9]{4}-[0-9]{2}-[0-9]{2})"


@dataclass(frozen=True)
class FileFormat:
    """The file selection rules and expected fields of a feed.

    Files must be directly under ``folder`` and match ``name_glob``, where ``*`` is the only
    wildcard. Names starting with a dot or an underscore are ignored as hidden. Files with a
    preamble have ``#`` comment lines and one record per line. In other files, quoted fields may
    span lines and ``#`` is ordinary text.
    """

    folder: str
    name_glob: str
    fields: tuple[str, ...]
    has_preamble: bool = False

    def selects(self, path: str) -> bool:
        folder, _, name = path.rpartition("/")
        is_hidden = name.startswith((".", "_"))
        return (
            folder == self.folder
            and not is_hidden
            and fnmatchcase(name, self.name_glob)
        )

    def is_selected(self, path: Column) -> Column:
        """Return the column expression equivalent of ``selects``."""
        is_visible_child = path.rlike(rf"\A\Q{self.folder}\E/[^./_][^/]*\z")
        return is_visible_child & path.like(
            f"{self.folder}/{self.name_glob.replace('*', '%')}"
        )

    def is_content(self, line: Column) -> Column:
        """Check if a line at a record boundary starts a header or a record."""
        return line.rlike(_CONTENT_LINE_PATTERN) if self.has_preamble else line != ""


def build_preamble_sort_key(line: Column) -> Column:
    """Build a (score date, text) sort key for comment lines. A file's maximum is its preamble."""
    return F.struct(
        extract_first_group(line, _SCORE_DATE_PATTERN).alias("score_date"),
        line.alias("line"),
    )


def build_file_metadata_columns(
    file_format: FileFormat, header: Column
) -> list[Column | str]:
    """Build metadata columns from ``file_name``, ``file_modification_time`` and ``preamble``."""
    # File names are percent-encoded. Escape plus signs so that they are not decoded as spaces.
    decoded_name = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
    columns = [
        "file_name",
        F.concat(F.lit(f"{file_format.folder}/"), decoded_name).alias("source_file"),
        F.col("file_modification_time").alias("file_modified_at"),
        csv.values(header).alias("header"),
    ]
    if file_format.has_preamble:
        columns += [
            F.col("preamble.line").alias("header_line"),
            extract_first_group(F.col("preamble.line"), _MODEL_VERSION_PATTERN).alias(
                "model_version"
            ),
            "preamble.score_date",
        ]
    return columns


def extract_file_metadata(file_format: FileFormat, lines_df: DataFrame) -> DataFrame:
    """Aggregate numbered lines into one row per file, with its lineage, header and preamble."""
    line = csv.without_line_end(F.col("value"))
    indexed_line = F.struct("file_block_start", "line_no", line.alias("line"))
    files_df = lines_df.groupBy("file_name").agg(
        # The modification time is constant per file. Using mode() makes Spark choose hash
        # aggregation instead of sorting all lines first.
        F.mode("file_modification_time").alias("file_modification_time"),
        F.min(F.when(file_format.is_content(line), indexed_line)).alias("first"),
        F.max(F.when(line.startswith("#"), build_preamble_sort_key(line))).alias(
            "preamble"
        ),
    )
    return files_df.select(
        *build_file_metadata_columns(file_format, F.col("first.line"))
    )


def with_layout(file_format: FileFormat, metadata_df: DataFrame) -> DataFrame:
    """Replace each file's header with the positions of its expected and unexpected columns."""
    fields = file_format.fields
    columns = F.transform(
        "header", lambda name, i: F.struct(name.alias("name"), i.alias("at"))
    )
    unexpected = F.filter(
        columns, lambda column: ~F.lower(column["name"]).isin(*fields)
    )
    positions = {
        f"{f}_at": F.expr(f"int(array_position(names, '{f}')) - 1") for f in fields
    }
    return (
        metadata_df.withColumn("names", F.transform("header", F.lower))
        .withColumns({**positions, "unexpected": unexpected})
        .drop("names", "header", "header_line")
    )


def parse_records(file_format: FileFormat, records_df: DataFrame) -> DataFrame:
    """Parse each ``record`` into named fields and lineage, using its file's layout columns."""

    def get_value(position: Column) -> Column:
        cell = F.get("cells", position)
        return F.when(~cell.isin("", '""'), csv.unquote(cell))

    def parse_unknown_field(column: Column) -> Column:
        return F.struct(
            column["name"].alias("name"), get_value(column["at"]).alias("value")
        )

    unknown_fields = F.transform("unexpected", parse_unknown_field)
    return records_df.withColumn("cells", csv.split_fields(F.col("record"))).select(
        *(get_value(F.col(f"{field}_at")).alias(field) for field in file_format.fields),
        *(["model_version", "score_date"] if file_format.has_preamble else []),
        F.filter(unknown_fields, lambda field: field["value"].isNotNull()).alias(
            "unknown_fields"
        ),
        F.expr(
            "transform(unknown_fields, it -> it.name || '=' || it.value) AS rescued_fields"
        ),
        "source_file",
        "file_modified_at",
    )
