from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_clashing_columns,
    write_corpus,
)
from tests.support import collect_rows

BENCHMARK_TEXT = " ".join(random_words(1000, 12))
CLEAN_DOCS = [
    (n, " ".join(random_words(n, 100)), ["a", "b", None][n % 3]) for n in range(48)
]
LOW_QUALITY_DOCS = [
    (None, "buy now " * 50_000, "b"),
    *((n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS, 99)),
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1], "b"),
    (201, CLEAN_DOCS[1][1] + " and more", None),
    CLEAN_DOCS[2],
]
CONTAMINATED_DOCS = [(300, f"{' '.join(random_words(300, 60))} {BENCHMARK_TEXT}", "a")]


def test_each_stage_produces_expected_output(spark, tmp_path):
    data_dir = write_corpus(tmp_path, benchmark=[(1, BENCHMARK_TEXT)])
    docs = with_clashing_columns(
        documents(
            spark, CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
        )
    )
    *filter_stages, (_, write_shards) = corpus_pipeline.STAGES
    stage_outputs = []
    for name, stage in filter_stages:
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        input_dtypes = docs.dtypes
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == input_dtypes
        stage_outputs.append(
            Counter(collect_rows(docs.select("doc_id", "text", "source")))
        )

    assert stage_outputs[:3] == [
        Counter(CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS),
        Counter(CLEAN_DOCS + CONTAMINATED_DOCS),
        Counter(CLEAN_DOCS),
    ]
    assert Counter(source for *_, source in stage_outputs[3].elements()) == {
        "a": 30,
        "b": 12,
        None: 6,
    }
    sequences = write_shards(spark, docs, data_dir).collect()
    assert sorted(row.slot for row in sequences) == list(range(len(sequences)))
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == {
        row[0] for row in stage_outputs[3]
    }


def test_returns_no_sequences_when_all_documents_are_filtered_out(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=LOW_QUALITY_DOCS, benchmark=[(1, BENCHMARK_TEXT)]
    )
    assert corpus_pipeline.run(spark, data_dir, f"{tmp_path}/output").count() == 0
    assert (tmp_path / "output" / "manifest").exists()
