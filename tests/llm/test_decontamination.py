import re

import pytest

from barrelbook.llm.decontamination import contamination_report, drop_contaminated
from barrelbook.llm.phrase_index import build_postings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    ascii_lower,
    collect_by_doc_id,
    documents,
    random_words,
    with_clashing_columns,
)
from tests.support import assert_rows, create_df, get_physical_plan


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_hits_match_brute_force_ngram_search(request, session):
    spark = request.getfixturevalue(session)
    items = [(n, " ".join(random_words(n, 3 + n, vocabulary=4))) for n in range(8)]
    items += [
        (8, "ONE"),
        (9, "?!"),
        (10, None),
        (11, items[7][1]),
        (12, "w0 " * 9),
        (13, "é 字"),
    ]
    texts = [
        ", ".join(random_words(seed, 70, vocabulary=4)).upper()
        for seed in range(20, 50)
    ]
    texts += [*EDGE_CASE_TEXTS, "w0 " * 300, items[7][1], "É 字", "é_字"]
    benchmark = create_df(spark, SCHEMAS["benchmark"], items + items[:2])
    report = collect_by_doc_id(
        contamination_report(documents(spark, enumerate(texts)), benchmark, 5)
    )
    for doc_id, words in enumerate(map(words_of, texts)):
        hit_positions, matched_ids = set(), set()
        for item_id, item_words in (
            (item_id, words_of(text)) for item_id, text in items
        ):
            for ngram in filter(
                None,
                (item_words[i : i + 5] for i in range(max(len(item_words) - 4, 1))),
            ):
                for start in range(len(words)):
                    if words[start : start + len(ngram)] == ngram:
                        hit_positions.update(range(start, start + len(ngram)))
                        matched_ids.add(item_id)
        row = report[doc_id]
        assert row["n_words"] == len(words)
        assert (row["hit_words"], row["item_ids"]) == (
            sorted(hit_positions),
            sorted(matched_ids),
        )


def test_persisted_index_finds_near_matches_with_inserted_or_swapped_words(
    spark, tmp_path
):
    item_words = random_words(1, 10)
    variants = [
        item_words,
        [*item_words[:5], "indeed", *item_words[5:]],
        [*item_words[:8], item_words[9], item_words[8]],
        [*item_words[:5], "and", "so", "indeed", *item_words[5:]],
    ]
    docs = documents(spark, enumerate(map(" ".join, variants)))
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(build_postings(docs))
    )
    build_postings(docs).write.parquet(f"{tmp_path}/index")
    benchmark = create_df(spark, SCHEMAS["benchmark"], [(4, " ".join(item_words))])
    report = contamination_report(
        docs, benchmark, index=spark.read.parquet(f"{tmp_path}/index")
    )
    assert_rows(
        report.select("doc_id", "item_ids", "near_item_ids"),
        [(0, [4], []), (1, [], [4]), (2, [], [4]), (3, [], [])],
    )


def test_drop_contaminated_evaluates_rows_independently(spark):
    leaked_text = " ".join(random_words(1, 10))
    clean_text = " ".join(random_words(2, 50_000))
    rows = [
        (1, f"{clean_text} {leaked_text}"),
        (1, clean_text),
        (None, leaked_text),
        *[(None, "fine")] * 2,
        (2, None),
    ]
    docs = with_clashing_columns(documents(spark, [*rows, rows[0]]))
    filtered = drop_contaminated(
        docs, create_df(spark, SCHEMAS["benchmark"], [(None, leaked_text)])
    )
    assert filtered.dtypes == docs.dtypes
    assert_rows(filtered.select("doc_id", "text"), [rows[1], *rows[3:]])
