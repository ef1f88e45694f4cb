from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from strayscope.llm.token_dataset import read_token_dataset
from tests.llm.corpus import (
    documents,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

# Synthetic benchmark item.
BENCHMARK_ITEM = generate_text("ka", 30, 9999)


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


@pytest.fixture
def docs(spark):
    languages = ["ka", "öl"] * 20
    rows = [
        (i, generate_text(lang, 200, i), lang, "few" if i < 4 else "big")
        for i, lang in enumerate(languages)
    ]
    rows += [
        (100, None, None, None),
        (101, "12 34", "ka", "big"),
        rows[7],
        (102, rows[8][1].upper(), None, "big"),
    ]
    rows += [(103, f"{generate_text('ka', 90, 103)} {BENCHMARK_ITEM}", "ka", None)]
    ids, texts, languages, sources = zip(*rows, strict=True)
    return with_conflicting_columns(
        documents(spark, texts, ids, lang=languages, source=sources)
    )


def test_each_stage_transforms_previous_stage_output(spark, docs, data_dir):
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        ]
        assert docs.dtypes == input_dtypes or name == "token_output"
    assert ids_by_stage["language_id"] == sorted([*range(40), 7, 102, 103])
    assert ids_by_stage["near_dedup"] == [*range(40), 103]
    assert ids_by_stage["decontamination"] == list(range(40))
    copy_counts = Counter(ids_by_stage["source_mixing"])
    assert [copy_counts.pop(doc_id) for doc_id in range(4)] == [3] * 4 and list(
        copy_counts.values()
    ) == [1] * 28
    assert [
        doc_id for _, doc_id in collect_sorted_rows(docs, "start", "doc_id")
    ] == ids_by_stage["source_mixing"]


def test_cli_runs_all_stages_on_empty_corpus(spark, docs, data_dir, capsys):
    docs.limit(0).write.parquet(f"{data_dir}/documents.parquet")
    corpus_pipeline.main(["--data", data_dir, "--output", f"{data_dir}/tokens"])
    assert "wrote 0 documents" in capsys.readouterr().out
    assert read_token_dataset(spark, f"{data_dir}/tokens").collect() == []
