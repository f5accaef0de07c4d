"""Main-text extraction with a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, where each node represents all containers at the same
path. Template output has the same layout and text on every page, while authored content differs.
A subtree's importance therefore measures how much it varies between pages:

- in presentation, as the entropy of its child layouts, and
- in content, as one minus the entropy of its text blocks' distribution across pages.

The merge is an aggregation by node, so even a heavily skewed host, such as one with a third of all
pages, is never collected into a single task.

Entropy is uninformative for a single-page host, and ads and comments vary as much as articles do.
A subtree whose markup identifies it as boilerplate thus gets zero importance, however it varies.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from friperie.llm.batches import Columns, map_batches, with_text_columns
from friperie.llm.page_tree import TREE_SCHEMA, PageTree
from friperie.llm.pruning import select_main_blocks
from friperie.sources.scratch import create_scratch_folder, materialize

# Weight of content in the importance of a subtree with one style; it decays with each extra style.
ATTENUATION = 0.9
# Layout importance scores are broadcast up to this many values in total, and shuffled above that.
MAX_BROADCAST_NODES = 2_000_000

_HOST = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"


def parse_pages(
    pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Parse each page once into a staging table of its `key`, `url`, `layout` and tree columns."""

    def parse_batch(texts: pa.Array) -> Columns:
        trees = [PageTree(*text.split(" ", 1)).columns() for text in texts.to_pylist()]
        return {name: [tree[name] for tree in trees] for name in trees[0]}

    host = regexp_extract(lower(trim(url)), _HOST, 1)
    site_id = when(host != "", xxhash64(host)).otherwise(xxhash64(html))
    page = concat(site_id, lit(" "), coalesce(html, lit("")))
    input_df = pages.select(
        col(key).alias("key"), col(url).alias("url"), page.alias("page")
    )
    trees = with_text_columns(input_df, "page", TREE_SCHEMA, parse_batch).drop("page")
    trees = trees.withColumn("layout", xxhash64("nodes"))
    path = f"{create_scratch_folder(pages.sparkSession, 'trees')}/rows"
    trees.write.parquet(path, compression="zstd")
    return pages.sparkSession.read.schema(trees.schema).parquet(path)


def site_style_tree(trees: DataFrame) -> DataFrame:
    """Compute `pages` and `styles` counts and three scores in [0, 1] for each host's nodes.

    `importance` is a weighted average of `presentation` and `content`, floored at `content`.
    """
    nodes = trees.select(inline(arrays_zip("nodes", "styles")).alias("node", "style"))
    count = col("count")
    nodes = nodes.groupBy("node", "style").count().groupBy("node")
    nodes = nodes.agg(
        F.sum(count).alias("pages"),
        F.count("*").alias("styles"),
        (log(F.sum(count)) - F.sum(count * log(count)) / F.sum(count)).alias(
            "style_entropy"
        ),
    )

    # A block on k pages has entropy log k. Each subtree takes its blocks' length-weighted mean.
    containers = transform("holders", lambda node_index: col("nodes")[node_index])
    blocks = array_distinct(arrays_zip(containers, "wordings", "lengths"))
    blocks = trees.select(inline(blocks).alias("node", "wording", "length"))
    blocks = blocks.groupBy("node", "wording").agg(
        F.sum("length").alias("chars"), log(F.count("*")).alias("entropy")
    )
    node_totals = blocks.groupBy("node").agg(
        F.sum("chars").alias("chars"),
        F.sum(col("chars") * col("entropy")).alias("spread"),
    )
    paths = trees.select(
        inline(arrays_zip("nodes", "paths")).alias("node", "path")
    ).distinct()
    subtrees = (
        node_totals.join(paths, "node")
        .withColumn("node", explode("path"))
        .groupBy("node")
    )
    subtrees = subtrees.agg((F.sum("spread") / F.sum("chars")).alias("block_entropy"))

    # Smooth the page count by one, so that two matching pages are not taken as proof of a template.
    max_entropy = log(col("pages") + 1)
    presentation = greatest(col("style_entropy") / max_entropy, lit(0.0))
    content = coalesce(1 - col("block_entropy") / max_entropy, lit(0.0))
    content_weight = F.pow(lit(ATTENUATION), "styles")
    importance = greatest(
        (1 - content_weight) * presentation + content_weight * content, content
    )
    return nodes.join(subtrees, "node", "left").select(
        "node",
        "pages",
        "styles",
        presentation.alias("presentation"),
        content.alias("content"),
        F.round(importance, 6).alias("importance"),
    )


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.5,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return each page's key, URL, main `text`, `n_chars` and `n_removed_blocks`.

    Subtrees with less than `threshold` times the importance of the page's main container are
    removed. Character references are decoded, whitespace within a block is collapsed to one space,
    and blocks are separated by a blank line. Pages are parsed in full, at any length or depth.

    Null or empty HTML and boilerplate-only pages produce empty text. A page without a host is
    treated as its own site. Duplicate rows each keep their article. Only the specified columns are
    read, and empty input returns an empty result.
    """
    trees = parse_pages(pages, key, url, html)
    layouts = trees.select("layout", "nodes").distinct()
    layouts = layouts.select("layout", posexplode("nodes").alias("at", "node"))
    ordered_importance = sort_array(collect_list(struct("at", "importance")))[
        "importance"
    ]
    layouts = layouts.join(site_style_tree(trees), "node").groupBy("layout")
    layouts = materialize(
        layouts.agg(ordered_importance.alias("importance")), "layouts"
    )
    if (
        layouts.agg(F.sum(size("importance") + 4)).first()[0] or 0
    ) <= MAX_BROADCAST_NODES:
        layouts = broadcast(layouts)

    tree_cols = [
        "parents",
        "roles",
        "importance",
        "holders",
        "texts",
        "link_chars",
        "headlines",
    ]

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (
            batch[i : i + 256] for batch in batches for i in range(0, len(batch), 256)
        ):
            rows = chunk.select(tree_cols).to_pylist()
            selected = [select_main_blocks(**row, threshold=threshold) for row in rows]
            yield {
                "key": chunk["key"],
                "url": chunk["url"],
                "text": ["\n\n".join(blocks) for blocks in selected],
                "removed": [
                    len(row["texts"]) - len(blocks)
                    for row, blocks in zip(rows, selected)
                ],
            }

    key_type = dict(trees.dtypes)["key"]
    schema = f"key {key_type}, url string, text string, removed bigint"
    pruned = map_batches(
        trees.join(layouts, "layout").select("key", "url", *tree_cols), schema, prune
    )
    return pruned.select(
        col("key").alias(key),
        col("url").alias(url),
        "text",
        length("text").cast("bigint").alias("n_chars"),
        col("removed").alias("n_removed_blocks"),
    )
