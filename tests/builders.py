"""Builders for small test inputs. All vendors, products and vulnerabilities are fictional."""

import gzip
import os
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patchfirst.datasets import EXTRACT_SCHEMAS
from patchfirst.plans.feeds import EPSS, KEV

KEV_HEADER = (
    "cveID,vendorProject,product,vulnerabilityName,dateAdded,shortDescription,requiredAction,"
    "dueDate,knownRansomwareCampaignUse,forensicTriage,notes,cwes"
)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text + ("Z" if "T" in text else "T00:00Z"))


def day(number: int) -> date:
    """Return the given day of January 2026. Out-of-range values roll over into other months."""
    return date(2025, 12, 31) + timedelta(number)


def cve(number: int) -> str:
    return f"CVE-2026-{number:04d}"


def _make_arrow_table(ddl: str, records: Iterable[tuple | Mapping]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    row_dicts = [
        r if isinstance(r, Mapping) else dict(zip(schema.names, r)) for r in records
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def make_df(
    spark: SparkSession, ddl: str, records: Iterable[tuple | Mapping]
) -> DataFrame:
    return spark.createDataFrame(_make_arrow_table(ddl, records))


def _make_lineage(source_file: str, day_number: int) -> dict:
    modified_at = parse_utc(f"{day(day_number)}T09:00")
    ingested_at = modified_at + timedelta(hours=4)
    return {
        "source_file": source_file,
        "file_modified_at": modified_at,
        "ingested_at": ingested_at,
    }


def make_kev_record(cve_id: str | None, dump: int = 1, **fields) -> dict:
    """Build a raw KEV record for snapshot day ``dump``. ``fields`` override the valid defaults."""
    defaults = {
        "vendorproject": "Acme",
        "dateadded": "2025-06-01",
        "duedate": "2025-06-22",
    }
    return {
        "cveid": cve_id,
        **defaults,
        **_make_lineage(f"kev/{dump}.csv", dump),
        **fields,
    }


def score(cve_id: str | None, dump: int, epss: float | str | None, **fields) -> dict:
    """Build a raw EPSS record for snapshot day ``dump``."""
    epss_text = f"{epss:.5f}" if isinstance(epss, float) else epss
    metadata = {
        "score_date": day(dump).isoformat(),
        **_make_lineage(f"epss/{dump}.csv", dump),
    }
    return {
        "cve": cve_id,
        "epss": epss_text,
        "model_version": "v1",
        **metadata,
        **fields,
    }


def kev_raw(spark: SparkSession, *records: Mapping) -> DataFrame:
    return make_df(spark, KEV.bronze.ddl, records)


def epss_raw(spark: SparkSession, *records: Mapping) -> DataFrame:
    return make_df(spark, EPSS.bronze.ddl, records)


def write_extract(folder: Path, tables: Mapping[str, Iterable[tuple | Mapping]]) -> str:
    """Write an extract as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in EXTRACT_SCHEMAS.items():
        pq.write_table(
            _make_arrow_table(ddl, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_landing_file(
    folder: Path, name: str, *lines: str, dump: int = 1, line_end: str = "\n"
) -> None:
    """Write a landing file with its mtime on day ``dump``, gzipped if ``name`` ends in ``.gz``."""
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(line + line_end for line in lines).encode()
    path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
    mtime = parse_utc(f"{day(dump)}T09:00").timestamp()
    os.utime(path, (mtime, mtime))


def make_score_file_lines(dump: int, *records: str) -> list[str]:
    """Build the lines of an EPSS file for snapshot day ``dump``."""
    preamble = f"#model_version:v1,score_date:{day(dump)}T00:00:00+0000"
    return [preamble, "cve,epss,percentile", *records]
