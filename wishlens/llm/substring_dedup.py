"""Remove passages that occur more than once in a corpus.

Each fixed-size sliding window of words gets two Rabin-Karp hashes: one assigns it to a bucket, and the other is used to
count occurrences within that bucket. The number of buckets scales with the corpus while their size stays fixed, so
per-task memory is constant. Duplicate windows are then repartitioned by document and merged into maximal intervals.

Windows are shuffled as arrays, one row per batch and bucket. If there are so many buckets that those rows would be
nearly empty, one row is emitted per batch and task instead, and each task splits its input into local buckets. The
false-positive probability per window is 1e-13, or 1e-11 per GB of text per task with local bucketing.

Each batch sends at most two occurrences of a window to its bucket, so even a passage that appears in a third of all
documents causes no bucket skew.
"""

import functools
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wishlens.llm import arrays
from wishlens.llm.corpus import text_or_empty
from wishlens.scaling.scratch import materialize
from wishlens.scaling.sizes import get_shuffle_partitions

WINDOW_WORDS = 35
TEXT_BYTES_PER_BUCKET = 8 * 2**20
TEXT_BYTES_PER_BATCH = 8 * 2**20

# Up to this bucket count, a batch averages over 100 windows per bucket.
MOST_DIRECT_BUCKETS = 8192

# Odd bases of the two rolling hashes.
_COUNTED_BASE = 0x9E3779B97F4A7C15
_ROUTING_BASE = 0xD1342543DE82EF95

# Sentinel hash for a window already identified as a duplicate within its own batch.
_KNOWN_DUPLICATE = 0

_WINDOW_SCHEMA = "bucket int, keys array<bigint>, starts array<int>"
_SPAN_SCHEMA = "spans array<struct<start: int, stop: int>>"

_Partitioner = Callable[[dict[str, np.ndarray]], np.ndarray]
_BucketTransform = Callable[[pa.Table], pa.Table]


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove repeated passages and return (doc_id, n_words, n_removed, spans, text) for each input row.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it belongs to a sequence of
    ``window`` words that also occurs at another position in any document, including its own. All occurrences are
    removed. ``spans`` lists the removed words as zero-based, half-open (start, stop) ranges. Whitespace after each
    span is also removed, and the rest of the text is unchanged.

    Null text is treated as empty, and texts shorter than one window are unchanged. Duplicate rows count as repeats
    of each other. Rows with a null ID are processed normally. If different texts share an ID, their combined spans
    are removed from each. Texts are never truncated, extra columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        "doc_id", F.coalesce("doc_id", F.xxhash64("text")).alias("key"), text_or_empty()
    )
    spans = materialize(_find_repeated_spans(texts.drop("doc_id"), window))
    texts_with_spans = texts.join(spans, "key", "left").selectExpr(
        "bigint(doc_id) AS doc_id", "spans", "text"
    )
    return texts_with_spans.mapInArrow(
        _remove_spans,
        f"doc_id bigint, n_words bigint, n_removed bigint, {_SPAN_SCHEMA}, text string",
    )


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return (key, spans) for documents that contain a duplicate window."""
    n_tasks = get_shuffle_partitions(texts.sparkSession)
    text_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    buckets_per_task = text_bytes // (n_tasks * TEXT_BYTES_PER_BUCKET) + 1
    n_buckets, n_splits = (
        (n_tasks * buckets_per_task, 1)
        if n_tasks * buckets_per_task <= MOST_DIRECT_BUCKETS
        else (n_tasks, buckets_per_task)
    )

    assign_buckets = functools.partial(
        _bucket_windows, window=window, buckets=n_buckets
    )
    hashed = texts.mapInArrow(assign_buckets, f"{_WINDOW_SCHEMA}, hashes array<bigint>")
    duplicates = _apply_per_bucket(
        hashed,
        n_splits,
        _partition_by_hash,
        lambda bucket: _find_duplicate_windows(bucket, n_buckets),
        _WINDOW_SCHEMA,
    )
    return _apply_per_bucket(
        duplicates,
        n_splits,
        _partition_by_key,
        lambda bucket: _merge_intervals(bucket, window),
        f"key bigint, {_SPAN_SCHEMA}",
    )


def _apply_per_bucket(
    windows: DataFrame,
    n_splits: int,
    partitioner: _Partitioner,
    transform: _BucketTransform,
    schema: str,
) -> DataFrame:
    """Shuffle windows by bucket and apply ``transform`` to each bucket.

    If ``n_splits`` > 1, each task holds one bucket and uses ``partitioner`` to split it into that many sub-buckets,
    which are transformed separately. Sub-bucket rows are grouped by a sort, which spills to disk as needed.
    """
    shuffled = windows.repartitionById(
        get_shuffle_partitions(windows.sparkSession), "bucket"
    )
    if n_splits == 1:
        return shuffled.groupBy("bucket").applyInArrow(transform, schema)

    def split_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {
                name: arrays.flatten_lists(batch[name])
                for name in batch.schema.names
                if name != "bucket"
            }
            yield _pack_buckets(partitioner(columns), n_splits, **columns)

    def transform_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[start:stop]
            for batch in batches
            for start, stop in itertools.pairwise(
                arrays.run_length_encode(batch["bucket"].to_numpy())[1]
            )
        )
        for _, bucket_batches in itertools.groupby(
            sub_batches, lambda sub_batch: sub_batch["bucket"][0].as_py()
        ):
            yield from transform(pa.Table.from_batches(bucket_batches)).to_batches()

    return (
        shuffled.mapInArrow(split_bucket, windows.schema)
        .sortWithinPartitions("bucket")
        .mapInArrow(transform_buckets, schema)
    )


def _partition_by_hash(windows: dict[str, np.ndarray]) -> np.ndarray:
    """Co-locate identical windows. Known duplicates need no further comparison and are partitioned by position."""
    position_hashes = (
        arrays.mix64(windows["keys"].view(np.uint64)).view(np.int64) + windows["starts"]
    )
    return arrays.mix64(
        np.where(
            windows["hashes"] == _KNOWN_DUPLICATE, position_hashes, windows["hashes"]
        ).view(np.uint64)
    )


def _partition_by_key(windows: dict[str, np.ndarray]) -> np.ndarray:
    """Co-locate each document's windows. Keys are hashed one more time than for task assignment."""
    return arrays.mix64(arrays.mix64(windows["keys"].view(np.uint64)))


def _bucket_windows(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches, TEXT_BYTES_PER_BATCH):
        hashed = [
            _hash_windows(sub_batch, window)
            for sub_batch in arrays.split_text_batches([batch])
        ]
        keys, starts, hashes, routing_hashes = map(np.concatenate, zip(*hashed))

        sort_indices = np.argsort(hashes)
        sorted_hashes = hashes[sort_indices]
        excess_indices = sort_indices[2:][sorted_hashes[2:] == sorted_hashes[:-2]]
        hashes[excess_indices] = _KNOWN_DUPLICATE
        routing_hashes[excess_indices] = arrays.mix64(
            (keys[excess_indices] ^ (excess_indices >> 12)).view(np.uint64)
        )
        yield _pack_buckets(
            routing_hashes,
            buckets,
            keys=keys,
            starts=starts,
            hashes=hashes.view(np.int64),
        )


def _hash_windows(batch: pa.RecordBatch, window: int) -> tuple[np.ndarray, ...]:
    """Return the document key, start position, counting hash and routing hash of each window."""
    texts = arrays.to_text_buffer(batch["text"])
    words = arrays.find_words(texts)
    word_hashes = arrays.hash_words(texts, words)
    window_counts = np.maximum(np.diff(words.bounds) - window + 1, 0)
    window_starts = arrays.concat_ranges(words.bounds[:-1], window_counts)
    return (
        np.repeat(batch["key"].to_numpy(), window_counts),
        arrays.concat_ranges(0, window_counts).astype(np.int32),
        arrays.rolling_hashes(word_hashes, window_starts, window, _COUNTED_BASE),
        arrays.rolling_hashes(word_hashes, window_starts, window, _ROUTING_BASE),
    )


def _find_duplicate_windows(bucket: pa.Table, buckets: int) -> pa.Table:
    """Find the duplicate windows in a bucket and rebucket them by document key."""
    keys, starts, hashes = (
        arrays.flatten_lists(bucket[name]) for name in ("keys", "starts", "hashes")
    )
    sort_indices = np.argsort(hashes)
    counts = np.diff(arrays.run_length_encode(hashes[sort_indices])[1])
    is_duplicate = hashes == _KNOWN_DUPLICATE
    is_duplicate[sort_indices[np.repeat(counts > 1, counts)]] = True
    keys = keys[is_duplicate]
    starts = starts[is_duplicate]
    return pa.table(
        _pack_buckets(
            arrays.mix64(keys.view(np.uint64)), buckets, keys=keys, starts=starts
        )
    )


def _merge_intervals(bucket: pa.Table, window: int) -> pa.Table:
    """Merge each document's overlapping or adjacent windows into maximal intervals."""
    keys = arrays.flatten_lists(bucket["keys"])
    starts = arrays.flatten_lists(bucket["starts"])
    sort_indices = np.lexsort((starts, keys))
    keys = keys[sort_indices]
    starts = starts[sort_indices]
    is_boundary = (keys[1:] != keys[:-1]) | (np.diff(starts) > window)
    is_first = np.append(True, is_boundary)
    is_last = np.append(is_boundary, True)
    spans = pa.StructArray.from_arrays(
        [starts[is_first], starts[is_last] + window], ["start", "stop"]
    )
    unique_keys, offsets = arrays.run_length_encode(keys[is_first])
    return pa.table({"key": unique_keys, "spans": arrays.to_list_array(spans, offsets)})


def _pack_buckets(
    routing_hashes: np.ndarray, buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Bucket values by routing hash and return one row per non-empty bucket, with each column collected as a list."""
    routing_hashes = (routing_hashes % buckets).astype(np.min_scalar_type(buckets))
    sort_indices = np.argsort(routing_hashes, kind="stable")
    bucket, offsets = arrays.run_length_encode(routing_hashes[sort_indices])
    list_columns = {
        name: arrays.to_list_array(column[sort_indices], offsets)
        for name, column in columns.items()
    }
    return pa.record_batch({"bucket": bucket.astype(np.int32), **list_columns})


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches):
        texts = arrays.to_text_buffer(batch["text"])
        words = arrays.find_words(texts)
        n_words, n_removed = np.diff(words.bounds), np.zeros(len(batch), np.int64)
        spans = batch["spans"].fill_null([])
        keep_mask = np.ones(len(texts.data), bool)
        sizes = np.diff(texts.bounds)
        for row, span in zip(
            spans.value_parent_indices().to_pylist(), spans.flatten().to_pylist()
        ):
            start, stop = min(span["start"], n_words[row]), min(
                span["stop"], n_words[row]
            )
            start_byte, stop_byte = (
                (
                    words.starts[words.bounds[row] + word]
                    if word < n_words[row]
                    else texts.bounds[row + 1]
                )
                for word in (start, stop)
            )
            keep_mask[start_byte:stop_byte] = False
            sizes[row] -= stop_byte - start_byte
            n_removed[row] += stop - start
        text = arrays.to_binary(
            arrays.TextBuffer(texts.data[keep_mask], arrays.sizes_to_offsets(sizes))
        ).view(pa.string())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": n_words,
                "n_removed": n_removed,
                "spans": spans,
                "text": text,
            }
        )
