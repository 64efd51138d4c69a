"""Test the queries against reference SQL on sample and edge-case corpora, and on empty tables."""

from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import duckdb
import pytest

from barrelbook.llm import queries
from barrelbook.llm.__main__ import main
from barrelbook.sql_specs import load_sql_spec
from tests.llm.support import EDGE_CASE_TEXTS, SCHEMAS, random_words, write_corpus
from tests.support import assert_same_rows, collect_rows

SQL_SPEC_BY_QUERY = {
    queries.near_duplicates: "near_duplicate_groups",
    queries.repetition_quality: "repeated_word_counts",
    queries.secret_spans: "plain_secret_counts",
    queries.benchmark_contamination: "benchmark_hits",
    queries.language_model_scores: "unigram_scores",
}
OTHER_QUERIES = [
    queries.training_shards,
    queries.pages_without_boilerplate,
    queries.unigram_token_counts,
    queries.toxicity_scores,
    queries.source_mix,
]


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    passage = " ".join(random_words(1, 30))
    # These are fake test credentials.
    secrets = f"é Token: 'abc' API_KEY=\"{'0a' * 12}\" passwd=AKIA{'Z' * 16} AKIA12 {'f' * 23}"
    texts = [
        *EDGE_CASE_TEXTS,
        secrets,
        passage,
        passage.upper(),
        f"{passage}\n \n \n{passage}\n<#>|",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=enumerate(texts * 3),
        benchmark=[(2, passage), (10, passage[40:]), (3, "One!"), (4, None)],
    )


@pytest.mark.parametrize("corpus", ["sample_dir", "odd_corpus"])
def test_queries_match_sql_specs(request, spark, corpus):
    data_dir = request.getfixturevalue(corpus)

    def run_and_compare(query):
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                )
            expected = connection.sql(
                load_sql_spec(SQL_SPEC_BY_QUERY[query])
            ).to_arrow_table()
        result = query(spark.newSession(), data_dir).toArrow()
        actual = result.select(range(expected.num_columns))
        assert actual.column_names == expected.column_names
        assert actual.schema.types == expected.schema.types
        assert_same_rows(collect_rows(actual), collect_rows(expected))
        return result

    with ThreadPoolExecutor() as pool:
        results = dict(
            zip(SQL_SPEC_BY_QUERY, pool.map(run_and_compare, SQL_SPEC_BY_QUERY))
        )
    scores = results[queries.language_model_scores].to_pylist()
    held_out = [row for row in scores if row["held_out"]]
    assert (
        0
        > sum(row["score"] for row in held_out)
        > sum(row["base_score"] for row in held_out)
    )


def test_empty_tables_return_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    with ThreadPoolExecutor(5) as pool:
        all_queries = [*SQL_SPEC_BY_QUERY, *OTHER_QUERIES]
        results = pool.map(
            lambda query: collect_rows(query(spark.newSession(), data_dir)), all_queries
        )
        assert list(results) == [[]] * 10


def test_cli_writes_sorted_spans_with_digest_of_plaintext_spans(spark, tmp_path):
    # These are fake test credentials.
    text = f"\U0001f600 token={'0a' * 12} secret%3Dmadeup"
    data_dir = write_corpus(tmp_path, documents=[(7, text)])
    main(["secret_spans", f"--data={data_dir}", f"--output={tmp_path}/out"])
    plaintext_spans = "assign:2:32,hex:8:32"
    expected = (
        7,
        1,
        0,
        1,
        sha256(plaintext_spans.encode()).hexdigest(),
        f"{plaintext_spans},assign:33:48",
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out")) == [expected]


def test_assignment_spans_full_match_but_is_validated_on_value(spark, tmp_path):
    # These are fake test credentials.
    cases = [
        ('é "API_KEY" : "madeup"', (1, 0, 0), "assign:3:21"),
        (f"passwd=AKIA{'Z' * 16}", (1, 1, 0), "assign:0:27,access:7:27"),
        ("password = short", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    data_dir = write_corpus(tmp_path, documents=enumerate(text for text, *_ in cases))
    expected = [
        (doc_id, *counts, sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]
    assert_same_rows(collect_rows(queries.secret_spans(spark, data_dir)), expected)
