"""Byte-level BPE encoding and decoding, run as DuckDB queries inside each Spark task.

Each task pre-tokenizes its texts into words and encodes each distinct word once. A recursive CTE starts from one row
per byte, joins to the merge table, and merges each word's leftmost lowest-rank pair until no merge applies.
Decoding joins token positions to the vocabulary and concatenates them in order. Neither requires a shuffle.

Token ids match tiktoken's for the same ranks and pattern. Input text is never parsed as a special token.
"""

import base64
import functools
import heapq
import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wishlens.llm import arrays
from wishlens.llm.corpus import text_or_empty

RANK_FILE = "byte_bpe_50k.tiktoken"

# The published pre-tokenization regex for the ``RANK_FILE`` vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The recursive CTE scans a word's rows once per merge, which is quadratic in word length. Longer words, which do
# not occur in prose, fall back to an equivalent heap-based implementation.
MAX_SQL_WORD_LENGTH = 256

# Batch sizes: bytes of text encoded together, bytes of words per slice, and tokens per decode query.
_TEXT_BYTES = 16 * 2**20
_WORD_BYTES = 2**19
_TOKENS = 2**19

# Each row holds a token spanning bytes [start, stop) of a word, plus the next token. Merging a pair drops the left
# row, extends the right row over both, and updates the previous row's ``following``. A pair's rank is its merged id.
_ENCODE_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, following, settled) AS (
    SELECT word, start, start + 1, token, following, false FROM word_bytes
    UNION ALL (
        WITH best AS (
            SELECT word, min(rank) AS rank, arg_min(start, priority) AS first, arg_min(stop, priority) AS middle
            FROM (SELECT word, start, stop, rank, (rank::BIGINT << 32) + start AS priority
                  FROM tokens JOIN merges USING (token, following) WHERE NOT settled)
            GROUP BY word)
        SELECT word, if(start = middle, first, start), stop, if(start = middle, rank, token),
               if(stop = first, rank, following), rank IS NULL
        FROM tokens LEFT JOIN best USING (word)
        WHERE NOT settled AND start IS DISTINCT FROM first))
SELECT word, start, token FROM tokens WHERE settled
UNION ALL SELECT word, start, token FROM finished
ORDER BY word, start
"""

# A single token may not be valid UTF-8, so its bytes are stored as Latin-1 characters. Sorting once before the
# aggregation is several times faster than sorting per document; the query verifies that the order was preserved.
_DECODE_SQL = """
SELECT document, if(
    list(position::BIGINT) = range(min(position), max(position) + 1),
    string_agg(coalesce(spelling, error('Unknown token id ' || token)), ''),
    error('Tokens were aggregated out of order'))
FROM (SELECT document, position, token, spelling FROM positions LEFT JOIN vocabulary USING (token) ORDER BY position)
GROUP BY document
"""


class Vocabulary(NamedTuple):
    """Tokenizer data: (token, bytes, spelling) entries, (token, following, rank) merges and the split pattern."""

    entries: pa.Table
    merges: pa.Table
    pattern: str


def load_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a tiktoken rank file, by default ``RANK_FILE`` in ``$TOKENIZER_DIR``. Only the driver needs the file."""
    lines = (
        Path(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }
    return build_vocabulary(ranks, pattern)


def build_vocabulary(
    ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Build a vocabulary from token ranks, with a merge rule for every split of a token into two other tokens.

    Like the published patterns, ``pattern`` must have no capture groups, and no match may contain a visible
    character followed by a space.
    """
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary needs a token for every byte")
    merges = [
        {"token": ranks[token[:split]], "following": ranks[token[split:]], "rank": rank}
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    entries = {
        "token": pa.array(ranks.values(), pa.int32()),
        "bytes": list(ranks),
        "spelling": [token.decode("latin-1") for token in ranks],
    }
    merge_schema = pa.schema(dict.fromkeys(["token", "following", "rank"], pa.int32()))
    return Vocabulary(
        pa.table(entries), pa.Table.from_pylist(merges, merge_schema), pattern
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full text independently and return (doc_id, token_ids). Null or empty text has no tokens.

    Ties between pairs are broken leftmost first. Document ids are passed through, including nulls and duplicates.
    Other columns are ignored, and empty input produces empty output.
    """
    schema = "doc_id bigint, token_ids array<int>"
    return _select_texts(docs).mapInArrow(
        functools.partial(_encode_batches, vocabulary=vocabulary), schema
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode (doc_id, token_ids) rows to (doc_id, decoded) bytes. Null tokens are skipped; unknown ids raise."""
    ids = encoded.selectExpr(
        "bigint(doc_id) AS doc_id",
        "coalesce(array_compact(token_ids), array()) AS token_ids",
    )
    return ids.mapInArrow(
        functools.partial(_decode_batches, vocabulary=vocabulary),
        "doc_id bigint, decoded binary",
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass and return (doc_id, n_tokens, packed_ids, decoded).

    Token ids are packed as little-endian 32-bit integers, the format that training loops read.
    """
    schema = "doc_id bigint, n_tokens bigint, packed_ids binary, decoded binary"
    return _select_texts(docs).mapInArrow(
        functools.partial(_round_trip_batches, vocabulary=vocabulary), schema
    )


class Codec:
    """Per-task BPE encoder and decoder, backed by an in-process DuckDB database that holds the vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self._pattern = regex.compile(vocabulary.pattern)
        self._entries = vocabulary.entries
        self._byte_tokens = self._whole_tokens(
            pa.array([bytes([byte]) for byte in range(256)])
        )
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(vocabulary.entries).create("vocabulary")
        self._database.from_arrow(vocabulary.merges).create("merges")

    def encode(self, strings: pa.Array) -> pa.ListArray:
        """Return each text's token ids. Space-delimited segments and words are deduplicated and processed once."""
        data, offsets = arrays.to_text_buffer(strings)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1].view(np.int8) > 0x20)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = (
            arrays.to_binary(arrays.TextBuffer(data, boundaries))
            .view(pa.string())
            .dictionary_encode()
        )
        text_offsets = np.searchsorted(boundaries, offsets)
        del is_boundary, boundaries

        segment_words = _map_in_slices(self._split, segments.dictionary, pa.string())
        words = segment_words.values.dictionary_encode()
        word_tokens = _map_in_slices(
            self._encode_words, words.dictionary.cast(pa.binary()), pa.int32()
        )
        return _gather_and_concat(
            _gather_and_concat(word_tokens, words.indices, segment_words.offsets),
            segments.indices,
            text_offsets,
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        decoded = [b""] * len(token_ids)
        for rows in arrays.slice_by_size(token_ids.value_lengths().to_numpy(), _TOKENS):
            tokens = token_ids[rows].flatten()
            positions = {
                "document": token_ids[rows].value_parent_indices().cast(pa.int32()),
                "position": np.arange(len(tokens), dtype=np.int32),
                "token": tokens,
            }
            self._database.register("positions", pa.table(positions))
            for doc_index, latin1_text in self._database.execute(
                _DECODE_SQL
            ).fetchall():
                decoded[rows.start + doc_index] = latin1_text.encode("latin-1")
        return pa.array(decoded, pa.binary())

    def _split(self, segments: pa.Array) -> pa.ListArray:
        return pa.array(
            list(map(self._pattern.findall, segments.to_pylist())),
            pa.list_(pa.string()),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        vocab_ids = self._whole_tokens(words)
        in_vocab = np.flatnonzero(vocab_ids >= 0)
        finished = [
            _build_token_table(in_vocab, np.zeros_like(in_vocab), vocab_ids[in_vocab])
        ]
        is_long = _byte_lengths(words) > MAX_SQL_WORD_LENGTH
        for index in np.flatnonzero((vocab_ids < 0) & is_long):
            tokens = _merge_by_heap(words[index].as_py(), self._ranks)
            finished.append(
                _build_token_table(
                    np.full(len(tokens), index),
                    np.arange(len(tokens)),
                    np.array(tokens),
                )
            )

        pending = np.flatnonzero((vocab_ids < 0) & ~is_long)
        data, offsets = arrays.to_text_buffer(words.take(pending))
        tokens = self._byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        word_bytes = _build_token_table(
            pending[arrays.offsets_to_segment_ids(offsets)],
            arrays.concat_ranges(0, np.diff(offsets)),
            tokens,
        )
        self._database.register(
            "word_bytes", word_bytes.append_column("following", pa.array(next_tokens))
        )
        self._database.register("finished", pa.concat_tables(finished))
        result = self._database.execute(_ENCODE_SQL).fetchnumpy()
        return arrays.to_list_array(
            result["token"], np.searchsorted(result["word"], np.arange(len(words) + 1))
        )

    def _whole_tokens(self, words: pa.Array) -> np.ndarray:
        """Look up each whole word in the vocabulary and return its token id, or -1 if it is missing."""
        return (
            self._entries["token"]
            .take(pc.index_in(words, self._entries["bytes"]))
            .fill_null(-1)
            .to_numpy()
        )

    @functools.cached_property
    def _ranks(self) -> dict[bytes, int]:
        return dict(
            zip(self._entries["bytes"].to_pylist(), self._entries["token"].to_pylist())
        )


def _merge_by_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge the leftmost lowest-rank pair until no merge applies, in O(n log n)."""
    stops = {start: start + 1 for start in range(len(word))}
    starts = {stop: start for start, stop in stops.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(middle: int) -> None:
        if (
            middle in starts
            and middle in stops
            and (pair := word[starts[middle] : stops[middle]]) in ranks
        ):
            heapq.heappush(heap, (ranks[pair], starts[middle], middle, stops[middle]))

    for boundary in range(1, len(word)):
        push_candidate(boundary)
    while heap:
        _, start, middle, stop = heapq.heappop(heap)
        if stops.get(start) == middle and stops.get(middle) == stop:
            del starts[middle], stops[middle]
            stops[start], starts[stop] = stop, start
            push_candidate(start)
            push_candidate(stop)
    return [ranks[word[start:stop]] for start, stop in stops.items()]


def _map_in_slices(
    func: Callable[[pa.Array], pa.ListArray], strings: pa.Array, item_type: pa.DataType
) -> pa.ListArray:
    results = [
        func(strings[rows])
        for rows in arrays.slice_by_size(_byte_lengths(strings), _WORD_BYTES)
    ]
    return pa.chunked_array(results, pa.list_(item_type)).combine_chunks()


def _gather_and_concat(
    lists: pa.ListArray, indices: pa.Array, offsets: pa.Array | np.ndarray
) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate them within each group defined by ``offsets``."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(gathered.offsets.take(offsets), gathered.values)


def _build_token_table(
    words: np.ndarray, starts: np.ndarray, tokens: np.ndarray
) -> pa.Table:
    return pa.table(
        [column.astype(np.int32) for column in (words, starts, tokens)],
        ["word", "start", "token"],
    )


def _byte_lengths(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).to_numpy()


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty())


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    codec = Codec(vocabulary)
    for batch in arrays.split_text_batches(batches, _TEXT_BYTES):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "token_ids": codec.encode(batch["text"])}
        )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    codec = Codec(vocabulary)
    for batch in batches:
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "decoded": codec.decode(batch["token_ids"])}
        )


def _round_trip_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    codec = Codec(vocabulary)
    for batch in arrays.split_text_batches(batches, _TEXT_BYTES):
        encoded = codec.encode(batch["text"])
        sizes = encoded.value_lengths().to_numpy().astype(np.int64)
        for rows in arrays.slice_by_size(sizes, _TOKENS):
            packed = arrays.flatten_lists(encoded[rows]).astype("<u4").view(np.uint8)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "n_tokens": sizes[rows],
                    "packed_ids": arrays.to_binary(
                        arrays.TextBuffer(
                            packed, arrays.sizes_to_offsets(4 * sizes[rows])
                        )
                    ),
                    "decoded": codec.decode(encoded[rows]),
                }
            )
