import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from patchfirst.llm.queries import read_table
from patchfirst.runtime.scratch import staged
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_sorted_rows,
    documents,
    make_edge_case_documents,
    stored,
    with_colliding_columns,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_each_stage_is_applied_and_retains_clean_documents(spark, data_dir, library):
    output_df = corpus_pipeline.run(spark, data_dir)
    input_columns = read_table(spark, data_dir, "documents").columns
    assert output_df.columns == [*input_columns, "token_ids", "n_tokens", "round_trips"]
    assert 700 < output_df.count() < 850
    clean_df = output_df.filter(
        "n_chars BETWEEN 3000 AND 6000 AND text NOT LIKE '%[SECRET]%'"
    )
    first, second, third = (row.text for row in clean_df.orderBy("doc_id").head(3))

    benchmark_text = max(
        (text for (text,) in stored(data_dir, "benchmark", "text")), key=len
    )
    # The low-quality text and the password are synthetic.
    rows = [
        (1, first),
        (2, "### ".join(second.split())),
        (3, first.replace(". ", ".\n", 1)),
        (4, f"{second[:900]} {benchmark_text}"),
        (5, f"{third} password=made-up-42"),
    ]
    docs_df, ids_by_stage = (
        documents(spark, rows).withColumn("n_chars", F.length("text").cast("long")),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        docs_df = staged(stage(spark, docs_df, data_dir))
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]
        )
    assert ids_by_stage == [[1, 3, 4, 5], [1, 4, 5], [1, 5], [1, 5], [1, 5]]
    assert collect_sorted_rows(docs_df) == [
        (doc_id, text, len(text), library.encode(text), len(library.encode(text)), True)
        for doc_id, text in [(1, first), (5, f"{third} [SECRET]")]
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES, ids=STAGE_NAMES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, stage):
    docs_df = with_colliding_columns(
        documents(spark, make_edge_case_documents())
    ).withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.lit(None).cast("long")}
    )
    result_df = staged(stage(spark, docs_df, data_dir))
    if name == STAGE_NAMES[-1]:
        assert_columns_preserved(result_df.toArrow(), "token_ids")
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert set(collect_sorted_rows(result_df)) <= set(collect_sorted_rows(docs_df))
    assert stage(spark, docs_df.limit(0), data_dir).collect() == []


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    started_stages, failing_stages = [], {2}

    def make_drop_stage(doc_id: int):
        def stage(spark, docs_df, data_dir):
            started_stages.append(doc_id)
            if doc_id in failing_stages:
                return docs_df.withColumn(
                    "text", F.raise_error("made-up failure").cast("string")
                )
            return docs_df.filter(F.col("doc_id") != doc_id)

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(doc_id) for doc_id in (1, 2, 3)]
    )
    corpus_dir, output_dir, work_dir = (
        str(tmp_path / name) for name in ("corpus", "out [1]", "work [1]")
    )
    documents(spark, [(n, "text") for n in range(4)]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        corpus_pipeline.write(spark, corpus_dir, output_dir, work_dir)
    with pytest.raises(ValueError, match="another corpus"):
        corpus_pipeline.write(spark, str(tmp_path), output_dir, work_dir)

    failing_stages.clear()
    counts = corpus_pipeline.write(spark, corpus_dir, output_dir, work_dir)
    assert started_stages == [1, 2, 2, 3]
    assert counts == {"documents": 4, "without_1": 3, "without_2": 2, "without_3": 1}
    assert pq.read_table(output_dir).to_pylist() == [{"doc_id": 0, "text": "text"}]
    with pytest.raises(FileExistsError):
        corpus_pipeline.write(spark, corpus_dir, output_dir, work_dir)
