"""Turn raw documents into clean, tokenized training data.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR [--work-dir FOLDER]

Each stage takes the Spark session, the previous stage's output, and the data directory containing
``documents``, ``labels`` and ``benchmark``. Every stage except the last preserves its input columns.
Null text is treated as an empty string, other nulls and extra columns pass through, and empty input
produces empty output.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchfirst.llm import decontamination, quality, secret_scan, simhash, tokenization
from patchfirst.llm.expressions import sanitized_text
from patchfirst.llm.frames import unique_column_name
from patchfirst.llm.queries import load_tokenizer, read_table, train_quality_model
from patchfirst.runtime.scratch import releasing_shuffles, create_scratch_folder, staged
from patchfirst.runtime.session import build_session, sized_shuffles
from patchfirst.sources.files import Folder, escape_glob


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``."""
    return quality.drop_low_quality(docs, train_quality_model(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words come from benchmark items."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping rows, and update ``n_chars`` where the text changed."""
    original_col = unique_column_name(docs, "_original")
    redacted_df = secret_scan.redact_secrets(
        docs.withColumn(original_col, F.col("text")), secret_scan.train_on_corpus(docs)
    )
    if "n_chars" in docs.columns:
        new_length = F.when(F.col("text") != F.col(original_col), F.length("text"))
        new_length = new_length.cast(docs.schema["n_chars"].dataType)
        redacted_df = redacted_df.withColumn(
            "n_chars", F.coalesce(new_length, "n_chars")
        )
    return redacted_df.drop(original_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding restores the text)."""
    decoded_col = unique_column_name(docs, "_decoded")
    return (
        tokenization.round_trip(docs, load_tokenizer(spark), decoded_col)
        .withColumn("n_tokens", F.size("token_ids").cast("long"))
        .withColumn("round_trips", F.col(decoded_col) == sanitized_text())
        .drop(decoded_col)
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", redact_secrets),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging each output in shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def write(
    spark: SparkSession, data_dir: str, output_dir: str, work_dir: str | None = None
) -> dict[str, int]:
    """Write the same output as ``run`` to a new directory and return per-stage document counts.

    If ``work_dir`` is set, intermediate results are checkpointed there and a rerun resumes after
    the last completed stage. A work directory is tied to one corpus, which must not change between
    runs. It is never cleaned up: each stage attempt writes to its own subdirectory.
    """
    if Folder(spark, output_dir).exists():
        raise FileExistsError(f"{output_dir} exists")
    work_folder = (
        Folder(spark, work_dir)
        if work_dir
        else create_scratch_folder(spark, "pipeline")
    )
    corpus_path = Folder(spark, data_dir).path
    if work_folder.read_text("corpus") not in (None, corpus_path):
        raise ValueError(f"{work_dir} holds the stages of another corpus")
    work_folder.write_text("corpus", corpus_path)

    docs = read_table(spark, data_dir, "documents")
    counts = {"documents": docs.count()}
    *intermediate_stages, (last_name, last_stage) = STAGES
    for name, stage in intermediate_stages:
        attempt_dir = work_folder.read_text(f"{name}/finished")
        if not attempt_dir or not work_folder.exists(attempt_dir):
            attempt_dir = f"{name}/{uuid.uuid4().hex}"
            _write_parquet(
                stage(spark, docs, data_dir), work_folder.path_of(attempt_dir)
            )
            work_folder.write_text(f"{name}/finished", attempt_dir)
        docs = spark.read.parquet(escape_glob(work_folder.path_of(attempt_dir)))
        counts[name] = docs.count()
    _write_parquet(last_stage(spark, docs, data_dir), output_dir)
    return counts | {last_name: spark.read.parquet(escape_glob(output_dir)).count()}


def _write_parquet(docs: DataFrame, path: str) -> None:
    with releasing_shuffles(docs.sparkSession):
        docs.write.parquet(path, compression="zstd")


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="where to write the result; it must not exist"
    )
    parser.add_argument(
        "--work-dir", help="keep the stages' results here, to resume a failed run"
    )
    args = parser.parse_args()
    spark = build_session()
    with sized_shuffles(spark, [f"{args.data_dir}/documents.parquet"]):
        counts = write(spark, args.data_dir, args.output_dir, args.work_dir)
    for name, count in counts.items():
        print(f"{name}: {count:,}")


if __name__ == "__main__":
    main()
