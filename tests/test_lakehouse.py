from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from patchfirst.runtime.scratch import materialize, create_scratch_folder
from patchfirst.sinks.lakehouse import Lakehouse
from patchfirst.sinks.table import ColumnSpec, SchemaDriftError, Table
from tests.builders import make_df
from tests.support import rows

SPECIAL_CHARS_TEXT = "it's \\n ${spark.app.name} {x}; é"
NOTES = Table(
    "gold",
    "notes",
    SPECIAL_CHARS_TEXT,
    (
        ColumnSpec("shelf", "int", SPECIAL_CHARS_TEXT),
        ColumnSpec("note", "string", "The text."),
    ),
)
PARTITIONED_NOTES = replace(NOTES, name="shelved", partitioned_by=("shelf",))


def notes(spark, *records):
    return make_df(spark, NOTES.ddl, records)


def test_failed_write_preserves_existing_partition(spark, house):
    house.replace(PARTITIONED_NOTES, notes(spark, (1, "good")))
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('made-up failure')) AS note"
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        house.replace_partition(PARTITIONED_NOTES, 1, failing_df)
    assert rows(house.read(PARTITIONED_NOTES)) == [(1, "good")]


def test_read_sees_writes_from_another_application(spark, house):
    house.replace(NOTES, notes(spark, (1, "first")))
    other_house = Lakehouse(spark, f"{house.namespace}_other", house.folder.path)
    other_house.replace(NOTES, house.read(NOTES).withColumn("note", F.upper("note")))
    assert rows(house.read(NOTES)) == [(1, "FIRST")]


def test_cluster_requires_shared_location(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors share"):
        Lakehouse(spark, "anywhere")


def test_write_rejects_schema_drift_and_leaves_table_unchanged(spark, house):
    valid_df = notes(spark, (1, "kept"))
    house.replace(NOTES, valid_df)
    drift_cases = {
        "lacks note string": valid_df.drop("note"),
        "has undeclared shelf string": valid_df.withColumn(
            "shelf", F.col("shelf").cast("string")
        ),
        "has undeclared extra": valid_df.withColumn("extra", F.lit(1)),
        "another order": valid_df.select("note", "shelf"),
    }
    for expected_error, drifted_df in drift_cases.items():
        with pytest.raises(SchemaDriftError, match=expected_error):
            house.replace(NOTES, drifted_df)
    assert rows(house.read(NOTES)) == [(1, "kept")]


def test_read_rejects_stored_schema_mismatch(spark, house):
    house.create(NOTES)
    with pytest.raises(SchemaDriftError, match="stored table"):
        house.read(NOTES.with_columns(ColumnSpec("added", "int", "A new column.")))


def test_namespace_cannot_be_reused_for_another_folder(spark, house, tmp_path):
    house.replace(NOTES, notes(spark, (1, "kept")))
    with pytest.raises(ValueError, match="another lakehouse"):
        Lakehouse(spark, house.namespace, str(tmp_path)).replace(NOTES, notes(spark))
    assert rows(Lakehouse(spark, house.namespace, house.folder.path).read(NOTES)) == [
        (1, "kept")
    ]


def test_folder_name_supports_special_characters(spark, tmp_path):
    house = Lakehouse(spark, "Awkward", str(tmp_path / "it's 100% é"))
    house.replace(NOTES, notes(spark, (1, "kept")))
    assert rows(house.read(NOTES)) == [(1, "kept")]


def test_replace_partitions_overwrites_only_target_partitions(spark, house):
    house.replace(
        PARTITIONED_NOTES, notes(spark, (1, "kept"), (2, "old"), (3, "emptied"))
    )
    partitions = [(2,), (3,), (4,), (5,)]
    house.replace_partitions(
        PARTITIONED_NOTES, partitions, notes(spark, (2, "new"), (4, "added"))
    )
    assert rows(house.read(PARTITIONED_NOTES)) == [
        (1, "kept"),
        (2, "new"),
        (4, "added"),
    ]
    with pytest.raises(ValueError, match="outside"):
        house.replace_partitions(PARTITIONED_NOTES, [(2,)], notes(spark, (1, "stray")))
    house.replace(PARTITIONED_NOTES, notes(spark, (9, "only")))
    assert rows(house.read(PARTITIONED_NOTES)) == [(9, "only")]


def test_scratch_data_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in create_scratch_folder(spark, "test").path
    assert (
        "ReliableCheckpointRDD"
        in materialize(spark.range(3)).rdd.toDebugString().decode()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
