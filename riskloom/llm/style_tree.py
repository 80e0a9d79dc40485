"""Main-text extraction with a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree. Template nodes have the same children and text across pages, so their
entropy is low. The tree is a table with one row per node, built by two aggregations. This handles skew: even a host
with a third of all pages is merged across tasks and is never loaded into a single one.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    inline,
    least,
    lit,
    log,
    log1p,
    lower,
    md5,
    nullif,
    regexp_extract,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.batches import prepare_workers
from riskloom.llm.expressions import text_or_empty
from riskloom.llm.page_outline import TextBlock, Branch, outline_page
from riskloom.llm.page_pruning import NodeImportance, extract_article_text
from riskloom.llm.tables import stored

NOISE_RATIO = 0.5

_PAGES_PER_SLICE = 128
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
_BRANCH_FIELDS = {
    "parent": pa.int32(),
    "tag": pa.string(),
    "name": pa.string(),
    "furniture": pa.bool_(),
    "node": pa.int64(),
    "style": pa.int64(),
}
_BLOCK_FIELDS = {
    "branch": pa.int32(),
    "tag": pa.string(),
    "text": pa.string(),
    "link_chars": pa.int32(),
}
_OUTLINE_SCHEMA = pa.schema(
    {
        "branches": pa.list_(pa.struct(_BRANCH_FIELDS)),
        "blocks": pa.list_(pa.struct(_BLOCK_FIELDS)),
    }
)


def extract_main_text(pages: DataFrame, noise_ratio: float = NOISE_RATIO) -> DataFrame:
    """Extract the article from each page's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace inside a block is collapsed, and blocks are joined by one space.
    Null or empty html, or a page without an article, gives an empty string. There is no limit on page length or depth.
    A page without a host is treated as its own site. Entropy is uninformative for sites with a single page or only
    exact duplicates, so extraction relies on markup and links there. Duplicate rows are preserved, other columns are
    ignored, and empty input gives empty output.
    """
    outlines = stored(outline_pages(pages), "outlines")
    tree = stored(build_style_tree(outlines), "style-tree")
    # Pages with the same nodes share one lookup. Both join inputs are materialized so that AQE can split skewed keys.
    nodes = array_sort(array_distinct("branches.node"))
    layouts = outlines.select(nodes.alias("nodes")).distinct()
    layout_nodes = layouts.select(
        xxhash64("nodes").alias("layout"), explode("nodes").alias("node")
    ).join(tree, "node")
    subtrees = layout_nodes.groupBy("layout").agg(
        collect_list(struct(*tree.columns)).alias("tree")
    )
    outlines_with_tree = outlines.withColumn("layout", xxhash64(nodes)).join(
        stored(subtrees, "layouts"), "layout"
    )
    schema = outlines.select("page_id", "url").schema.add("text", "string")
    texts = outlines_with_tree.mapInArrow(
        functools.partial(_prune_batches, noise_ratio), schema
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def outline_pages(pages: DataFrame) -> DataFrame:
    """Parse every page into ``branches`` and ``blocks``, as described in ``page_outline``."""
    prepare_workers(pages.sparkSession)
    html = text_or_empty("html")
    site = coalesce(
        nullif(lower(regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1)), lit("")),
        md5(html),
    )
    schema = pages.select("page_id", "url").schema
    for field in from_arrow_schema(_OUTLINE_SCHEMA):
        schema = schema.add(field)
    return pages.select(
        "page_id", "url", site.alias("site"), html.alias("html")
    ).mapInArrow(_outline_batches, schema)


def build_style_tree(outlines: DataFrame) -> DataFrame:
    """Aggregate outlines into one row per ``node``: ``styles``, ``usual_chars`` and two importance scores in [0, 1].

    ``presentation`` is the entropy of the node's styles. ``content`` is the length-weighted entropy of its text
    blocks. Both use log base m + 1 for a node that occurs m times, which avoids overconfidence on small samples.
    """

    def make_observation(node: Column, feature: Column, chars: Column) -> Column:
        return struct(
            node.alias("node"), feature.alias("feature"), chars.alias("chars")
        )

    def make_text_observation(block: Column) -> Column:
        node = col("branches")[block["branch"]]["node"]
        return make_observation(node, xxhash64(block["text"]), F.length(block["text"]))

    styles = transform(
        "branches",
        lambda branch: make_observation(branch["node"], branch["style"], lit(0)),
    )
    observations = outlines.select(
        inline(concat(styles, transform("blocks", make_text_observation)))
    )
    count = col("count")
    is_style = col("chars") == 0
    occurrences = F.sum(when(is_style, count))
    total_chars = count * col("chars")
    style_repetition = F.sum(when(is_style, count * log(count))) / occurrences
    text_repetition = try_divide(F.sum(total_chars * log(count)), F.sum(total_chars))
    # A block repeated within one page can be counted more often than its node, and a node may have no text at all.
    text_repetition = least(text_repetition, log(occurrences))
    return (
        observations.groupBy("node", "feature", "chars")
        .count()
        .groupBy("node")
        .agg(
            count_if(is_style).alias("styles"),
            ((log(occurrences) - style_repetition) / log1p(occurrences)).alias(
                "presentation"
            ),
            (1 - text_repetition / log1p(occurrences)).alias("content"),
            (F.sum(total_chars) / occurrences).alias("usual_chars"),
        )
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _PAGES_PER_SLICE)
            for start in range(0, batch.num_rows, _PAGES_PER_SLICE)
        )


def _outline_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pages in _slice_batches(batches):
        result = pages.select(["page_id", "url"])
        outlines = map(
            outline_page, pages["site"].to_pylist(), pages["html"].to_pylist()
        )
        for field, column in zip(_OUTLINE_SCHEMA, zip(*outlines)):
            result = result.append_column(
                field,
                pa.array([list(map(vars, records)) for records in column], field.type),
            )
        yield result


def _prune_batches(
    noise_ratio: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pages in _slice_batches(batches):
        texts = []
        for branches, blocks, nodes in zip(
            *(
                _structs_to_tuples(pages[name])
                for name in ("branches", "blocks", "tree")
            )
        ):
            tree = {node: NodeImportance(*importance) for node, *importance in nodes}
            texts.append(
                extract_article_text(
                    [Branch(*b) for b in branches],
                    [TextBlock(*b) for b in blocks],
                    tree,
                    noise_ratio,
                )
            )
        yield pages.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _structs_to_tuples(lists: pa.ListArray) -> Iterator[list[tuple]]:
    """Convert lists of structs to lists of tuples. Converting by field is several times faster than by row."""
    records = zip(
        *(
            field.to_numpy(zero_copy_only=False).tolist()
            for field in lists.flatten().flatten()
        )
    )
    return (
        list(islice(records, length)) for length in lists.value_lengths().to_pylist()
    )
