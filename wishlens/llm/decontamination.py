"""Find benchmark passages in training documents by winnowing, with built-in functions only.

Both sides keep the least k-gram hash of every sliding window (Schleimer et al., "Winnowing: Local Algorithms for
Document Fingerprinting"), so any shared passage of the window's length leaves the same fingerprint at the same place
in both. Equal fingerprints are joined, and each hit is extended to the left and right on the words themselves, which
makes the result exact. The documents are read once, and only the few words around a likely hit are ever shuffled.

A word is a run of letters a-z, digits and non-ASCII characters, after lower-casing A-Z.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wishlens.llm.corpus import lower_ascii, text_or_empty
from wishlens.scaling.joins import join_dimension
from wishlens.scaling.scratch import materialize

# Java looks listed characters up in a table, which is much faster than testing ranges.
WORD = rf"[{string.ascii_lowercase}{string.digits}\x80-\x{{10FFFF}}]+"
WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

# A gram has 8 words: its hash is built from the words' by pairing hashes at these distances.
GRAM_DOUBLINGS = (1, 2, 4)

# Rows of 64 bits in the bitmap of benchmark fingerprints. This bounds its broadcast for any benchmark.
PREFILTER_SIZE = 2**20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """(doc_id, n_words, n_hit, spans, item_ids, contaminated) for every row, against (item_id, text) items.

    A word is hit if it lies in an occurrence of ``window`` consecutive words of an item, or of a whole shorter
    item. ``spans`` are the maximal runs of hit words, as (start, stop) from 0 with the stop excluded. A document
    is contaminated if it has hits and they are at least ``percent`` of its words.

    Null and empty texts have no words, on either side. Every document row is judged alone, whether its id is null
    or repeated. A repeated item counts once, and an item without an id hits words but is not listed. Texts of any
    length are searched whole, and other columns are ignored. No items give no hits, and no documents no rows.
    """
    items = materialize(_fingerprint_benchmark(benchmark, window))
    guarantees = sorted(
        row.guarantee for row in items.select("guarantee").distinct().collect()
    ) or [window]
    seeds = materialize(_find_document_seeds(docs, items, guarantees, window))
    hits = _merge_hit_spans(
        _extend_seed_matches(seeds.filter("fingerprint IS NOT NULL"), items)
    )
    return (
        seeds.filter("opens_row")
        .join(hits, "row", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(zeroifnull(n_hit)) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
        )
        .withColumn(
            "contaminated", F.expr(f"n_hit > 0 AND 100 * n_hit >= {percent} * n_words")
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """The whole rows of the documents that are not contaminated. Rows that share an id, or lack one, go together."""
    found = materialize(
        find_contamination(docs, benchmark, window, percent)
        .filter("contaminated")
        .select("doc_id")
    )
    return docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]), "left_anti")


def winnow(texts: DataFrame) -> DataFrame:
    """Repeat rows of (words, guarantee) for each fingerprint, adding (start, position, fingerprint).

    Every ``guarantee`` consecutive words select their least gram hash, the rightmost on ties. A selection is
    reported once, by the first window that makes it. Texts too short for a window give one row of nulls.
    """
    hashed = texts.withColumn(
        "grams", F.expr("transform(words, word -> xxhash64(word))")
    )
    for distance in GRAM_DOUBLINGS:
        doubled = f"zip_with(grams, slice(grams, {distance + 1}, size(grams)), (gram, next) -> xxhash64(gram, next))"
        hashed = hashed.withColumn(
            "grams", F.expr(f"IF(guarantee >= {2 * distance}, {doubled}, grams)")
        )
    gram_words = F.least(
        _floor_power_of_two("guarantee"), F.lit(2 * GRAM_DOUBLINGS[-1])
    )
    starts = F.expr(
        "IF(size(words) < guarantee, NULL, sequence(0, size(words) - guarantee))"
    )
    return (
        hashed.withColumn("width", F.col("guarantee") - gram_words + 1)
        .withColumn("start", F.explode_outer(starts))
        .withColumn("in_window", F.expr("slice(grams, start + 1, width)"))
        .withColumn("fingerprint", F.array_min("in_window"))
        .filter(
            "zeroifnull(start) = 0 OR fingerprint = grams[start + width - 1] OR fingerprint > grams[start - 1]"
        )
        .withColumn(
            "position",
            F.expr(
                "int(start + width - array_position(reverse(in_window), fingerprint))"
            ),
        )
        .drop("hashes", "grams", "width", "in_window")
    )


def _fingerprint_benchmark(benchmark: DataFrame, window: int) -> DataFrame:
    """The items' fingerprints with their surroundings, and the number of words that a hit ``needs``.

    Short items need a finer winnowing. Their lengths are rounded down to a power of two, to keep the variants few.
    """
    items = (
        benchmark.select("item_id", _tokenize_text())
        .filter("size(words) > 0")
        .withColumn("needs", F.least(F.size("words"), F.lit(window)))
        .withColumn(
            "guarantee",
            F.when(F.col("needs") < window, _floor_power_of_two("needs")).otherwise(
                window
            ),
        )
    )
    return (
        winnow(items)
        .select("item_id", "needs", "guarantee", "fingerprint", *_context_words(window))
        .distinct()
    )


def _find_document_seeds(
    docs: DataFrame, items: DataFrame, guarantees: Sequence[int], window: int
) -> DataFrame:
    """The fingerprints that the benchmark may have, and in any case one row per document with ``opens_row``.

    Selection, screen and surroundings are one generated loop, in which a document's words are never copied.
    """
    cell = F.expr(f"pmod(fingerprint >> 6, {PREFILTER_SIZE})")
    bit = F.expr("shiftleft(1L, int(fingerprint & 63))")
    screen = items.groupBy(cell.alias("cell")).agg(F.bit_or(bit).alias("bits"))
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", _tokenize_text()
    )
    return (
        winnow(texts.withColumn("guarantee", F.explode(F.lit(list(guarantees)))))
        .join(F.broadcast(screen), cell == F.col("cell"), "left")
        .withColumn("likely", F.col("bits").bitwiseAND(bit) != 0)
        .withColumn(
            "opens_row",
            F.expr(f"zeroifnull(start) = 0 AND guarantee = {guarantees[0]}"),
        )
        .filter("likely OR opens_row")
        .withColumns(
            {
                name: F.when(F.col("likely"), F.col(name))
                for name in ("fingerprint", "position")
            }
        )
        .withColumn("n_words", F.size("words").cast("bigint"))
        .select(
            "row",
            "opens_row",
            "doc_id",
            "n_words",
            "guarantee",
            "fingerprint",
            "position",
            *_context_words(window),
        )
    )


def _extend_seed_matches(seeds: DataFrame, items: DataFrame) -> DataFrame:
    """(row, item_id, start, stop) for every hit that grows to a whole window.

    The items are broadcast if they pass the size check, and salted if not, as one passage may be in most documents.
    """
    in_items = items.withColumnsRenamed(
        {name: f"item_{name}" for name in ("guarantee", "behind", "ahead")}
    )
    return (
        join_dimension(seeds, in_items, "fingerprint")
        .filter("guarantee = item_guarantee")
        .withColumn(
            "start", F.col("position") - _common_prefix_length("behind", "item_behind")
        )
        .withColumn(
            "stop", F.col("position") + _common_prefix_length("ahead", "item_ahead")
        )
        .filter("stop - start >= needs")
        .select("row", "item_id", "start", "stop")
    )


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    """(row, item_ids, n_hit, spans). What is gathered is bounded by the document's length and the items in it."""
    return (
        hits.groupBy("row")
        .agg(
            F.expr("collect_set(struct(start, stop)) AS runs"),
            F.expr("sort_array(collect_set(item_id)) AS item_ids"),
        )
        .withColumn(
            "hit",
            F.expr(
                "flatten(transform(runs, run -> sequence(run.start, run.stop - 1)))"
            ),
        )
        .withColumn("hit", F.expr("sort_array(array_distinct(hit))"))
        .withColumn(
            "start",
            F.expr("filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1)"),
        )
        .withColumn(
            "last", F.expr("filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1)")
        )
        .withColumn("stop", F.expr("transform(last, word -> word + 1)"))
        .selectExpr(
            "row", "item_ids", "size(hit) AS n_hit", "arrays_zip(start, stop) AS spans"
        )
    )


def _tokenize_text() -> Column:
    return F.regexp_extract_all(lower_ascii(text_or_empty()), F.lit(WORD), 0).alias(
        "words"
    )


def _floor_power_of_two(count: str) -> Column:
    return F.expr(f"shiftleft(1, length(bin({count})) - 1)")


def _context_words(window: int) -> list[Column]:
    """The words that can share a window with the one at ``position``, nearest first."""
    reach = f"least(position, {window - 1})"
    return [
        F.expr(f"reverse(slice(words, position - {reach} + 1, {reach})) AS behind"),
        F.expr(f"slice(words, position + 1, {window}) AS ahead"),
    ]


def _common_prefix_length(words: str, others: str) -> Column:
    agree = f"zip_with({words}, {others}, (word, other) -> word <=> other)"
    return F.expr(f"int(array_position(array_append({agree}, false), false)) - 1")
