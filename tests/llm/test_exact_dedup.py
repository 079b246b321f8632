import hashlib
import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_documents,
)
from wishlens.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
    misra_gries,
)


@pytest.mark.parametrize("counters", [3, None])
def test_keeps_largest_id_with_and_without_heavy_hitter_detection(spark, counters):
    texts = [
        *EDGE_CASE_TEXTS,
        "éa éa İ ß ẞ K",
        "Éa éa İ ß ẞ K",
        "Long " * 400_000,
        "long " * 400_000,
        *["Hot", "hot"] * 40,
    ]
    normalized = [(text or "").encode().lower() for text in texts]
    max_ids = {text: doc_id for doc_id, text in enumerate(normalized)}
    docs = documents(spark, texts)
    assert collect_sorted_by_id(mark_exact_duplicates(docs, counters)) == [
        (
            doc_id,
            max_ids[text],
            normalized.count(text),
            doc_id == max_ids[text],
            hashlib.sha256(text).hexdigest(),
        )
        for doc_id, text in enumerate(normalized)
    ]
    deduped_df = drop_exact_duplicates(docs, counters)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_by_id(deduped_df) == [
        row for row in collect_sorted_by_id(docs) if row.doc_id in max_ids.values()
    ]


def test_misra_gries_summary_is_bounded_and_includes_all_heavy_hitters(spark):
    values = [*["a"] * 700, *["b"] * 340, *["c"] * 60, *map(str, range(900))]
    random.Random(0).shuffle(values)
    digests_df = spark.createDataFrame(
        list(enumerate(values)), "doc_id bigint, digest string"
    )
    summary = dict(misra_gries(digests_df, len(values), counters=5).collect())
    assert len(summary) <= 5
    assert all(
        0 <= count - summary.get(value, 0) <= len(values) / 6
        for value, count in Counter(values).items()
    )
    assert {
        row.digest: row.group_size
        for row in find_heavy_hitters(digests_df, 5).collect()
    } == {"a": 700, "b": 340}


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = make_documents(spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b")])
    assert Counter(row[:4] for row in mark_exact_duplicates(docs).collect()) == {
        (1, 1, 3, True): 2,
        (None, 1, 3, False): 1,
        (None, None, 1, True): 1,
    }
    assert [row[:2] for row in collect_sorted_by_id(drop_exact_duplicates(docs))] == [
        (1, "a"),
        (None, "b"),
    ]
