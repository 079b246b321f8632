"""Extract the main text of web pages using site style trees.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining". A host's pages are merged into
one tree. A node's importance is the entropy-based measure of how much its presentation (the sequence of its children)
or content varies across pages. Repeated template content has low importance and is removed from each page, as are side
branches, such as rotating ad slots, that hold only a small share of their parent's information.

Trees are stored as table rows and merged by grouping on node path, so no task has to hold all of a host's pages.
Entropy cannot distinguish reader comments from an article and gives no signal for single-page hosts, so importance is
also weighted by markup hints. Content marked as boilerplate is always removed. Article markup is only a prior: a node
on n pages uses its n-th root, so the prior decides for a single page and entropy dominates as pages are added.
"""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wishlens.llm import arrays
from wishlens.llm.html_outline import outline
from wishlens.scaling.joins import join_dimension
from wishlens.scaling.ranking import first_per_group
from wishlens.scaling.scratch import materialize, release

MIN_IMPORTANCE = 0.3

# A child is the main branch, and its siblings are side branches, if it holds more than MAIN_SHARE of its parent's
# information and appears on at least LEAST_PAGES pages.
MAIN_SHARE, LEAST_PAGES = 0.75, 3

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"

_BRANCH_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "parent": pa.int64(),
        "label": pa.string(),
        "style": pa.string(),
    }
)
_BLOCK_TYPE = pa.struct(
    {
        "branch": pa.int32(),
        "weight": pa.float64(),
        "prior": pa.float64(),
        "is_label": pa.bool_(),
        "text": pa.string(),
    }
)
_OUTLINE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "host": pa.string(),
        "branches": pa.list_(_BRANCH_TYPE),
        "blocks": pa.list_(_BLOCK_TYPE),
    }
)


def extract_main_text(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Remove boilerplate and return (page_id, url, text, n_chars) for each (page_id, url, html) row.

    The text contains the blocks of important branches in page order, one per line, with character references decoded
    and whitespace collapsed. ``min_importance`` is inclusive. Paragraphs repeated across a host are removed even from
    important branches; headings and other labels are exempt.

    Null or empty HTML produces empty text. A page whose URL has no host is treated as a separate site. Duplicate rows
    are all returned, but duplicate pages count once in the tree. IDs are passed through. Pages are never truncated,
    extra columns are ignored, and empty input produces empty output.
    """
    outlines = _parse_outlines(pages)
    fingerprints = materialize(_fingerprint_pages(outlines))
    trees = materialize(_build_style_trees(fingerprints))
    importances = materialize(
        _aggregate_by_layout(
            fingerprints, trees, _find_repeated_texts(fingerprints, min_importance)
        )
    )
    release(fingerprints, trees)

    def is_important(block: Column) -> Column:
        prior = block.prior ** (1 / F.get("pages", block.branch))

        def is_boilerplate_match(repeated_text: Column) -> Column:
            matches_block = (repeated_text.branch == block.branch) & (
                repeated_text.feature == F.xxhash64(block.text)
            )
            return matches_block & (prior * repeated_text.importance < min_importance)

        in_important_branch = (
            block.weight * prior * F.get("importances", block.branch) >= min_importance
        )
        return in_important_branch & (
            block.is_label | ~F.exists("repeats", is_boilerplate_match)
        )

    important_blocks = F.filter("blocks", is_important)
    return (
        join_dimension(
            outlines.select("page_id", "url", "layout", "blocks"),
            importances,
            "layout",
            "left",
        )
        .select(
            "page_id",
            "url",
            F.array_join(important_blocks.getField("text"), "\n").alias("text"),
        )
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def build_site_style_trees(pages: DataFrame) -> DataFrame:
    """Return one row per (host, node) with its parent, label, page count and scores.

    ``titled`` is true if the node has a title on any page. ``importance`` combines the ``presentation`` and
    ``content`` scores, each in [0, 1]. ``information`` is the node's characters of text per page, weighted by how
    much that text varies.
    """
    return _build_style_trees(materialize(_fingerprint_pages(_parse_outlines(pages))))


def _parse_outlines(pages: DataFrame) -> DataFrame:
    """Parse pages into outlines. Pages with the same node sequence share a ``layout`` hash."""
    markup = F.coalesce("html", F.lit(""))
    host = F.coalesce(
        F.nullif(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit("")),
        F.md5(markup),
    )
    pages_with_host = pages.select(
        F.col("page_id").cast("bigint"), "url", host.alias("host"), markup.alias("text")
    )
    return pages_with_host.mapInArrow(
        _parse_html_batches, from_arrow_schema(_OUTLINE_SCHEMA)
    ).withColumn("layout", F.xxhash64("branches.node"))


def _fingerprint_pages(outlines: DataFrame) -> DataFrame:
    """Replace texts with hashes and deduplicate pages by layout and declared article content."""
    branch_fields = "b.node, b.parent, b.label, xxhash64(b.style) AS style, b.style RLIKE '(^| )h1' AS titled"
    block_fields = "branches[b.branch].node AS node, xxhash64(b.text) AS feature, length(b.text) AS chars, b.weight"
    hashed = outlines.selectExpr(
        "host",
        "layout",
        "xxhash64(filter(blocks, block -> block.weight > 0 AND block.prior >= 1)) AS digest",
        f"transform(branches, b -> struct({branch_fields})) AS branches",
        f"transform(blocks, b -> struct({block_fields})) AS blocks",
    )
    return first_per_group(
        hashed, ["layout", "digest"], [F.xxhash64("branches", "blocks")]
    )


def _build_style_trees(fingerprints: DataFrame) -> DataFrame:
    """Build a style tree for each host.

    Entropies are normalized by ln(host page count + 1) to discount the weak evidence from hosts with few pages.
    """
    node_cols = ["host", "node", "parent", "label"]
    style_stats = (
        fingerprints.select("host", F.inline("branches"))
        .groupBy(*node_cols, "style", "titled")
        .count()
        .groupBy(*node_cols)
        .agg(
            F.sum("count").alias("pages"),
            F.max("titled").alias("titled"),
            F.expr(
                "greatest(ln(sum(count)) - sum(count * ln(count)) / sum(count), 0) AS variety"
            ),
        )
    )
    # A text that appears on n pages has entropy ln(n). Texts are weighted by length.
    distinct_blocks_expr = (
        "filter(blocks, (block, i) -> NOT block <=> get(blocks, i - 1))"
    )
    text_stats = (
        fingerprints.select(F.sort_array("blocks").alias("blocks"))
        .select(F.inline(F.expr(distinct_blocks_expr)))
        .groupBy("node", "feature", "chars")
        .agg(F.count("*").alias("count"), F.expr("sum(chars * weight) AS volume"))
        .groupBy("node")
        .agg(
            F.expr("sum(chars * count * ln(count)) / sum(chars * count) AS spread"),
            F.sum("volume").alias("volume"),
        )
    )
    host_scales = materialize(
        fingerprints.groupBy("host").agg(F.expr("ln(count(*) + 1) AS scale"))
    )
    return (
        join_dimension(
            style_stats.join(text_stats, "node", "left"), host_scales, "host"
        )
        .withColumns(
            {
                "presentation": F.expr("variety / scale"),
                "content": F.expr("zeroifnull(1 - spread / scale)"),
            }
        )
        .withColumn("importance", F.expr("1 - (1 - presentation) * (1 - content)"))
        .withColumn("information", F.expr("zeroifnull(volume) * content / pages"))
        .select(
            *node_cols,
            "pages",
            "titled",
            "presentation",
            "content",
            "importance",
            "information",
        )
    )


def _find_repeated_texts(fingerprints: DataFrame, min_importance: float) -> DataFrame:
    """Return (node, repeats) for texts repeated on enough of a host's pages to fall below ``min_importance``."""
    host_scales = fingerprints.groupBy("host").agg(F.expr("ln(count(*) + 1) AS scale"))
    text_counts = (
        fingerprints.selectExpr(
            "host",
            "inline(array_distinct(transform(blocks, b -> struct(b.node, b.feature))))",
        )
        .groupBy("host", "node", "feature")
        .count()
        .where(F.col("count") >= LEAST_PAGES)
    )
    return (
        join_dimension(text_counts, host_scales, "host")
        .withColumn("importance", F.expr("1 - ln(count) / scale"))
        .where(F.col("importance") < min_importance)
        .groupBy("node")
        .agg(F.collect_list(F.struct("feature", "importance")).alias("repeats"))
    )


def _aggregate_by_layout(
    fingerprints: DataFrame, trees: DataFrame, repeated_texts: DataFrame
) -> DataFrame:
    """Collect each layout's per-branch statistics and repeated texts as (layout, importances, pages, repeats)."""

    @F.arrow_udf("array<double>")
    def compute_importances(layouts: pa.Array) -> pa.Array:
        return pa.array(
            (_composite_importances(nodes.as_py()) for nodes in layouts),
            pa.list_(pa.float64()),
        )

    node_struct = F.struct(
        "branch",
        "node",
        "parent",
        "label",
        "pages",
        "titled",
        "importance",
        "information",
    )
    repeats = F.expr(
        "transform(repeats, text -> struct(branch, text.feature, text.importance))"
    )
    return (
        fingerprints.select(
            "layout", F.posexplode("branches.node").alias("branch", "node")
        )
        .distinct()
        .join(trees.join(repeated_texts, "node", "left"), "node")
        .groupBy("layout")
        .agg(
            F.sort_array(F.collect_list(node_struct)).alias("nodes"),
            F.flatten(F.collect_list(repeats)).alias("repeats"),
        )
        .select(
            "layout",
            compute_importances("nodes").alias("importances"),
            "nodes.pages",
            "repeats",
        )
    )


def _composite_importances(nodes: list[dict]) -> list[float]:
    """Scale the importance of each side branch and its descendants by its share of the parent's information.

    Traversal follows the main branch from the root and stops at an article, or where descending would exclude a
    page title.
    """
    information = {node["node"]: node["information"] for node in nodes}
    title_counts = {
        node["node"]: int(node["titled"] and node["importance"] >= MIN_IMPORTANCE)
        for node in nodes
    }
    children = defaultdict(list)
    for node in reversed(nodes[1:]):
        information[node["parent"]] += information[node["node"]]
        title_counts[node["parent"]] += title_counts[node["node"]]
        children[node["parent"]].append(node)

    main, shares = nodes[0], {None: 1.0}
    while children[main["node"]] and not main["label"].startswith("article"):
        parent = main["node"]
        main = max(children[parent], key=lambda child: information[child["node"]])
        is_dominant = (
            information[main["node"]] > MAIN_SHARE * information[parent]
            and main["pages"] >= LEAST_PAGES
        )
        if not is_dominant or title_counts[main["node"]] < title_counts[parent]:
            break
        siblings = (child["node"] for child in children[parent] if child is not main)
        shares |= {
            sibling: information[sibling] / information[parent] for sibling in siblings
        }
    return [
        node["importance"] * shares.setdefault(node["node"], shares[node["parent"]])
        for node in nodes
    ]


def _parse_html_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches):
        branches, blocks = [], []
        for page in map(outline, batch["text"].to_pylist(), batch["host"].to_pylist()):
            branches.append(
                [
                    (b.node, b.parent and b.parent.node, b.label, " ".join(b.style))
                    for b in page.branches
                ]
            )
            indexed_blocks = enumerate(page.blocks)
            blocks.append(
                [
                    (b, page.prose[b], page.priors[b], i in page.labels, text)
                    for i, (b, text) in indexed_blocks
                ]
            )
        yield pa.record_batch(
            [batch["page_id"], batch["url"], batch["host"], branches, blocks],
            schema=_OUTLINE_SCHEMA,
        )
