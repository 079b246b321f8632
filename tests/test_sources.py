"""Tests for file sources and stored tables. All records are synthetic, and some are deliberately malformed."""

import csv
import os
import random
import re
import tracemalloc
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import day, table, values, write_files
from tests.comparison import assert_same_rows, get_physical_plan
from wishlens.jobs import ingest
from wishlens.scaling.folders import Folder
from wishlens.scaling.scratch import materialize, get_checkpoint_dir
from wishlens.sources import csv_pieces, tables
from wishlens.sources.csv_pieces import SPLIT_BYTES, read_pieces
from wishlens.sources.inputs import RAW_REVIEW_TYPES
from wishlens.sources.review_csv import (
    conform_reviews,
    read_reviews_csv,
    rejected_records,
)
from wishlens.sources.tables import StoredTable
from wishlens.sources.text_files import TextFolder

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.mark.parametrize("split_bytes", [SPLIT_BYTES, 700, 7])
def test_csv_records_round_trip_at_any_split_size(spark, tmp_path, split_bytes):
    rng = random.Random(11)
    tokens = [
        "a",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\n\n",
        "\r",
        "\\",
        "é😀",
        "long " * 4,
    ]
    columns = ["author_id", "review_text", "review_title"]
    expected = []
    file_specs = [
        (150, "\n", "utf-8-sig"),
        (120, "\r\n", "utf-8"),
        (9, "\r\n", "utf-8-sig"),
        (0, "\n", "utf-8"),
    ]

    def generate_field() -> str:
        return "".join(rng.choices(tokens, k=rng.randrange(6)))

    for i, (num_records, line_terminator, encoding) in enumerate(file_specs):
        name = f"export {i}+é%.csv"
        records = [
            {column: generate_field() for column in columns} for _ in range(num_records)
        ]
        records += [dict.fromkeys(columns, "spans several splits\n" * 99)] * (
            num_records > 100
        )
        with open(tmp_path / name, "w", encoding=encoding, newline="") as file:
            file.write(line_terminator * i)
            writer = csv.DictWriter(
                file, rng.sample([*columns, "extra"], 4), lineterminator=line_terminator
            )
            writer.writeheader()
            writer.writerows(records)
        expected += [(name, False, *record.values()) for record in records]

    result = read_reviews_csv(spark, str(tmp_path), split_bytes)

    assert_same_rows(
        result.select("file_name", "is_rejected", *columns).collect(), expected
    )


@pytest.mark.parametrize("split_bytes", [SPLIT_BYTES, 50])
def test_unescaped_quote_does_not_corrupt_subsequent_records(
    spark, tmp_path, split_bytes
):
    folder = write_files(
        tmp_path,
        {
            "a.csv": "rating,review_text\n"
            + '1,a 5" brush\n2,plain\n3,"two\nlines"\n' * 9
        },
    )
    records = read_reviews_csv(spark, folder, split_bytes).select(
        "rating", "review_text"
    )
    assert_same_rows(
        records.collect(),
        [("1", 'a 5" brush'), ("2", "plain"), ("3", "two\nlines")] * 9,
    )


def test_unclosed_quote_affects_one_record_and_splits_stay_bounded(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"a.csv": 'rating,review_text\n1,"never closed\n' + "2,plain\n" * 1000},
    )
    for split_bytes in (SPLIT_BYTES, 100):
        texts = values(read_reviews_csv(spark, folder, split_bytes), "review_text")
        assert sorted(texts) == ['"never closed', *["plain"] * 1000]
    assert max(values(read_pieces(spark, folder, 100), F.length("text"))) < 150


def test_malformed_csv_yields_same_records_and_rejects_at_any_split_size(
    spark, tmp_path
):
    rng = random.Random(5)
    tokens = ["a", "b", ",", ",", '"', '"', '""', "\n", "\n", "\r\n", "\r"]
    files = {
        f"{i}.csv": "rating,author_id\n" + "".join(rng.choices(tokens, k=80))
        for i in range(150)
    }
    folder = write_files(tmp_path, files)
    unsplit_df, *split_dfs = (
        read_reviews_csv(spark, folder, split_bytes)
        for split_bytes in (SPLIT_BYTES, 4, 23)
    )
    records = unsplit_df.drop("place").collect()
    rejects = rejected_records(unsplit_df).collect()
    assert len(rejects) == sum(row.is_rejected for row in records) > 50
    for split_df in split_dfs:
        assert_same_rows(split_df.drop("place").collect(), records)
        assert_same_rows(rejected_records(split_df).collect(), rejects)


def test_split_reader_yields_small_batches_with_bounded_memory(spark, tmp_path):
    exports = {
        f"{i}.csv": "rating,review_text\n" + f"{i},lovely\n" * 10_000
        for i in range(203)
    }
    folder = TextFolder(spark, write_files(tmp_path, exports))
    splits = [
        {"file_name": name, "start": 0, "size": size, "header": None}
        for name, size in folder.sizes().items()
    ]
    input_batch = pa.RecordBatch.from_pylist(splits)
    unread_files = dict(exports)

    tracemalloc.start()
    try:
        for batch in csv_pieces._read_splits(iter([input_batch]), folder):
            assert batch.nbytes < 2 * 2**20
            for name, text in zip(batch["file_name"], batch["text"]):
                assert text.as_py().decode() == unread_files.pop(name.as_py())
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert peak_bytes < 4 * 2**20
    assert not unread_files


def test_reads_exports_with_special_characters_in_file_names(spark, tmp_path):
    names = ["_a.csv", ".b.csv", "c:d.csv", "e[1].csv", "f?{g}.csv", "h.txt"]
    folder = write_files(
        tmp_path / "a folder",
        dict.fromkeys([*names, "_SUCCESS", ".h.txt.crc"], "rating\n5"),
    )
    assert sorted(values(read_reviews_csv(spark, folder), "file_name")) == sorted(names)
    assert values(read_reviews_csv(spark, f"{folder}/*.txt"), "file_name") == ["h.txt"]
    with pytest.raises(FileNotFoundError):
        read_reviews_csv(spark, f"{folder}/missing")


def test_load_casts_pads_and_rejects_records(spark, tmp_path):
    csv_lines = [
        "rating,author_id,price_usd,review_text",
        '5.0,007,32.50,"NA"',
        "4.5,na,$32.00, kept as is ",
        'five,None,1e3,a 5" brush',
        "99999999999,short",
        "1,long,2,text,",
        f"3,cut,7,{'😀' * 5001}",
    ]
    folder = write_files(
        tmp_path / "exports", {"a.csv": "\n".join(csv_lines), "empty.csv": ""}
    )

    for _ in range(2):
        loaded = ingest.load_review_files(spark, folder, str(tmp_path))

    assert dict(loaded.dtypes) == RAW_REVIEW_TYPES
    assert loaded.select(
        "rating", "author_id", "price_usd", "review_text", "brand_name"
    ).collect() == [
        (5, "007", 32.5, None, None),
        (None, "na", None, " kept as is ", None),
        (None, None, None, 'a 5" brush', None),
        (None, "short", None, None, None),
        (3, "cut", 7.0, "😀" * 5000, None),
    ]
    rejects = tables.read_table(spark, f"{tmp_path}/{ingest.REJECTED_RECORDS}")
    assert rejects.collect() == [("a.csv", 5, 4, 5, "1,long,2,text,")]


def test_conform_reviews_adds_missing_columns_and_drops_extras(spark):
    conformed = conform_reviews(
        table(spark, "channel string, rating string", [("web", "4")])
    )
    assert conformed.first().asDict() == dict.fromkeys(RAW_REVIEW_TYPES) | {"rating": 4}


def test_read_snapshots_preserves_content_and_skips_invalid_files(spark, tmp_path):
    text = "\N{BYTE ORDER MARK}# Tître\r\n\r\nlast line\r"
    invalid = dict.fromkeys(
        ["a-2026-02-30.md", "a-2026-01-05.md.bak", "-2026-01-05.md", "a-2026-01-05.MD"],
        "text",
    )
    folder = write_files(
        tmp_path,
        {
            "café 50%+-2025-12-31-2026-01-05.md": text,
            "empty-2026-01-05.md": "",
            **invalid,
        },
    )
    assert ingest.read_snapshots(spark, folder).collect() == [
        ("café 50%+-2025-12-31", day("2026-01-05"), text)
    ]


def test_upsert_replaces_or_deletes_all_rows_for_a_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_UPDATES", 3)
    stored = StoredTable(spark, str(tmp_path))
    stored.replace(
        table(
            spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 1), ("b", 2), ("c", 1), (None, 1)]
        ),
        ["key"],
    )
    first_version = stored.read()

    def count_superseded_dirs() -> int:
        return sum(map(os.path.isdir, stored.superseded_paths()))

    stored.upsert(
        table(spark, KEY_VALUE_SCHEMA, [("b", 3), (None, 2), ("d", 1)]),
        remove=table(spark, "key string", [("c",)]),
    )
    stored.upsert(table(spark, KEY_VALUE_SCHEMA, [("d", 2), ("d", 3)]))
    expected = [("a", 1), ("b", 3), (None, 2), ("d", 2), ("d", 3)]
    assert_same_rows(stored.read().collect(), expected)
    assert count_superseded_dirs() == 0

    stored.upsert(table(spark, KEY_VALUE_SCHEMA, [("c", 9)]), tag="third")
    assert_same_rows(stored.read().collect(), [*expected, ("c", 9)])
    assert (
        count_superseded_dirs() == 4
        and stored.written_by("third")
        and not stored.written_by(None)
    )
    assert first_version.count() == 5


def test_partitioned_table_read_joins_only_updated_partitions(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path))
    stored.replace(
        spark.range(30).selectExpr("id", "0 AS value"), ["id"], split_by="id DIV 10"
    )
    stored.upsert(
        spark.range(25, 26).selectExpr("id", "1 AS value"), remove=spark.range(26, 27)
    )
    assert sorted(stored.read().collect()) == [
        (key, int(key == 25)) for key in range(30) if key != 26
    ]
    assert re.search(
        r"LeftAnti(?s:.*?)PartitionFilters: \[[^]]*_part#\d+L = 2",
        get_physical_plan(stored.read()),
    )
    assert sorted(values(stored.read(around=spark.range(12, 13)), "id")) == list(
        range(10, 20)
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path))
    stored.replace(spark.range(2), ["id"])
    failing_df = spark.range(0, 100, 1, 4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    for write in (stored.replace, stored.upsert):
        with pytest.raises(PySparkException):
            write(failing_df)
        assert sorted(values(stored.read(), "id")) == [0, 1]


@pytest.mark.parametrize("rows", [[], [(True, 1), (None, 2)]])
def test_partitioned_table_preserves_schema(spark, tmp_path, rows):
    stored = tables.write_table(
        table(spark, "flag boolean, value int", rows), str(tmp_path), ["flag"]
    )
    assert stored.dtypes == [("flag", "boolean"), ("value", "int")]
    assert_same_rows(stored.collect(), rows)


def test_reading_missing_table_or_upserting_without_key_raises(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        stored.read()
    stored.replace(spark.range(1))
    with pytest.raises(ValueError, match="no key"):
        stored.upsert(spark.range(1))


def test_existing_paths_are_not_overwritten_or_marked_for_deletion(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    with pytest.raises(FileExistsError):
        folder.create_until_exit()
    assert folder.read_text("note") == "first"


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
