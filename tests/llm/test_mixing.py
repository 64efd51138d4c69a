from collections import Counter

import pytest

from barrelbook.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_documents,
    mix_report,
    named_weights,
)
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    random_words,
    with_clashing_columns,
)
from tests.support import assert_rows, collect_rows

RECIPE = MixConfig(cyclic_weights([5, 2, 1]))
# Sorted by code point with nulls last, these sources get weights 5, 2, 1, 5 and 2.
SOURCE_SIZES = {"B": 10, "a": 300, "b": 600, "é": 0, None: 90}
ROWS = [
    (
        1000 * source_idx + n,
        " ".join(random_words(n, 5 + 10 * (n % 2))) if n < size else None,
        source,
    )
    for source_idx, (source, size) in enumerate(SOURCE_SIZES.items())
    for n in range(size + 1)
]


@pytest.fixture(scope="module")
def report(spark):
    return collect_by_doc_id(mix_report(documents(spark, ROWS), RECIPE))


def test_redistributes_shortfall_to_other_sources(report):
    targets = {row["source"]: row["target"] for row in report.values()}
    assert targets == pytest.approx(
        {"B": 300, "a": 14000 / 3, "b": 7000 / 3, "é": 0, None: 2700}
    )
    for source, target in targets.items():
        source_rows = [row for row in report.values() if row["source"] == source]
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 15
        copy_counts = [len(row["offsets"]) for row in source_rows if row["size"]] or [0]
        assert max(copy_counts) <= min(3, min(copy_counts) + 1)


def test_every_prefix_matches_target_proportions(report):
    copies = sorted(
        (offset, doc_id) for doc_id, row in report.items() for offset in row["offsets"]
    )
    running_totals = Counter()
    for offset, doc_id in copies:
        row = report[doc_id]
        assert offset == running_totals.total()
        running_totals[row["source"]] += row["size"]
        assert (
            abs(
                running_totals[row["source"]]
                - row["target"] * running_totals.total() / 10_000
            )
            <= 30
        )
    assert 10_000 - 15 < running_totals.total() <= 10_000


def test_output_matches_report_regardless_of_input_order_and_partitioning(
    strained, report
):
    docs = with_clashing_columns(documents(strained, reversed(ROWS))).repartition(5)
    mixed = mix_documents(docs, RECIPE)
    copies = sorted(
        (offset, doc_id) for doc_id, row in report.items() for offset in row["offsets"]
    )
    assert mixed.dtypes == docs.dtypes
    assert collect_rows(mixed.select("doc_id")) == [(doc_id,) for _, doc_id in copies]


def test_treats_duplicate_rows_and_null_ids_as_separate_documents(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c " * 50_000, "x"),
        (2, "d e", "y"),
    ]
    report = mix_report(
        documents(spark, rows), MixConfig(named_weights({"x": 1}), 9.0, max_epochs=2)
    )
    assert_rows(
        report.select("doc_id", "taken"), [(1, 4), (1, 4), (None, 100_000), (2, 0)]
    )
