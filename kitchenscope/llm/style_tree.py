"""Main text extraction from web pages using a site style tree.

The layout trees of a host's pages are merged (Yi, Liu and Li, "Eliminating Noisy Information in Web
Pages for Data Mining", 2003). A node's importance is the entropy of its presentation and content
across pages, and low-importance branches are pruned from each page.

The merged tree is a DataFrame with one row per node, built with partial aggregation. No task has to
hold all pages of a host, so the job tolerates arbitrary skew across hosts.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenscope.functions.columns import named
from kitchenscope.llm.batches import make_batched_udf, to_valid_utf8
from kitchenscope.llm.html_layout import (
    Container,
    hash_block,
    parse_layout,
    signed_hash,
)
from kitchenscope.llm.tables import write_checkpoint

MIN_IMPORTANCE = 0.4

# Each additional style scales the weight of a node's children by this factor. The remaining weight
# goes to the node's own presentation.
_ATTENUATION = 0.9
# Weight of text outside the main content, on pages whose markup identifies it.
_OUTSIDE_MAIN_WEIGHT = 0.1

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
_NODES_SCHEMA = "array<struct<node: long, style: long, blocks: array<struct<feature: long, chars: long>>>>"


def extract_main_text(
    pages: DataFrame,
    min_importance: float = MIN_IMPORTANCE,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each row's id, URL, main `text` (one block per line) and `n_chars`.

    A branch is pruned if its importance is below `min_importance` times that of the main content,
    which is always kept. Ads and comments vary as much as articles do, so entropy is weighted by
    markup: links, menus, sidebars and similar boilerplate get zero weight. Pages with no host, or
    with no other page from the same host, are pruned by markup alone.

    Null or empty HTML yields empty text. Duplicate pages count once in the tree but are all
    returned, as are rows with null ids or URLs. Other columns are ignored, and empty input returns
    no rows.
    """
    site_pages = _with_site(
        pages, url_column, html_column, named(id_column).alias("id")
    )
    nodes = _extract_page_nodes(site_pages)
    tree = write_checkpoint(_aggregate_nodes(nodes))
    node_struct = F.struct("node", "styles", "presentation", "content")
    subtrees = nodes.join(tree.lookup, "node").groupBy("page")
    subtrees = subtrees.agg(F.collect_list(node_struct).alias("tree"))
    # Force a sort-merge join: the subtrees compress so well that Spark would try to broadcast them.
    joined = site_pages.join(
        write_checkpoint(subtrees).rows.hint("merge"), "page", "left"
    )

    def prune_page(site: str, html: str, subtree: list[dict] | None) -> str:
        stats_by_node = {row["node"]: row for row in subtree or []}
        return _select_main_text(
            parse_layout(site, html), stats_by_node, min_importance
        )

    text = make_batched_udf(lambda: prune_page, "string")(
        F.col("site"), F.col("html"), F.col("tree")
    )
    extracted = joined.select("id", "url", text).toDF(id_column, url_column, "text")
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def build_site_style_tree(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return `node`, `pages`, `styles`, `presentation` and `content` for nodes on multiple pages.

    With m pages, `presentation` is the base-m entropy of the node's styles, where a style is the
    sequence of its children. `content` is one minus the length-weighted mean entropy of its blocks
    across pages. That entropy uses base m + 1 to discount small samples.
    """
    return _aggregate_nodes(
        _extract_page_nodes(_with_site(pages, url_column, html_column))
    )


def _with_site(
    pages: DataFrame, url_column: str, html_column: str, *extra_cols: Column
) -> DataFrame:
    html = to_valid_utf8(html_column)
    host = F.lower(F.regexp_extract(to_valid_utf8(url_column), _HOST, 1))
    site = F.when(host != "", host).otherwise(F.xxhash64(html).cast("string"))
    url = named(url_column).alias("url")
    site_pages = pages.select(*extra_cols, url, site.alias("site"), html.alias("html"))
    return site_pages.withColumn("page", F.xxhash64("site", "html"))


def _extract_page_nodes(site_pages: DataFrame) -> DataFrame:
    """Return one row per distinct page and node, with its `style` and text `blocks`."""
    parsed_nodes = make_batched_udf(lambda: _parse_nodes, _NODES_SCHEMA)(
        F.col("site"), F.col("html")
    )
    pages = site_pages.select("page", parsed_nodes.alias("nodes")).dropDuplicates(
        ["page"]
    )
    return write_checkpoint(pages.select("page", F.inline("nodes"))).rows


def _parse_nodes(site: str, html: str) -> list[tuple]:
    nodes = []
    for container in parse_layout(site, html):
        block_chars: Counter[int] = Counter()
        for _, text in container.blocks:
            block_chars[hash_block(text)] += len(text)
        style = signed_hash("/".join(container.children))
        nodes.append((container.key, style, list(block_chars.items())))
    return nodes


def _aggregate_nodes(nodes: DataFrame) -> DataFrame:
    count, pages = F.col("count"), F.col("pages")
    styles = nodes.groupBy("node", "style").count().select("node", "count")
    blocks = nodes.select("node", F.inline("blocks")).groupBy("node", "feature")
    blocks = blocks.agg(
        F.log(F.count("*")).alias("spread"), F.sum("chars").alias("chars")
    )
    stats = styles.unionByName(
        blocks.drop("feature"), allowMissingColumns=True
    ).groupBy("node")
    stats = stats.agg(
        F.sum(count).alias("pages"),
        F.count(count).alias("styles"),
        F.sum(count * F.log(count)).alias("sameness"),
        (F.sum(F.col("chars") * F.col("spread")) / F.sum("chars")).alias("spread"),
    )
    # Round so that floating-point summation order cannot change a later comparison.
    return stats.filter(pages > 1).select(
        "node",
        "pages",
        "styles",
        F.round(1 - F.col("sameness") / (pages * F.log(pages)), 9).alias(
            "presentation"
        ),
        F.round(1 - F.coalesce("spread", F.lit(0.0)) / F.log(pages + 1), 9).alias(
            "content"
        ),
    )


def _select_main_text(
    page: list[Container], stats_by_node: dict[int, dict], min_importance: float
) -> str:
    """Compute importance bottom-up and return the text of branches that meet the threshold."""
    default_stats = {"styles": 1, "presentation": 1.0, "content": 1.0}
    stats = [stats_by_node.get(container.key, default_stats) for container in page]
    chars = [container.chars for container in page]
    non_link_chars = [
        max(size - container.link_chars, 0) for size, container in zip(chars, page)
    ]
    markup_weights = _compute_markup_weights(page, non_link_chars)
    content_scores = [
        weight * node["content"] * non_link_size / (size or 1)
        for weight, node, non_link_size, size in zip(
            markup_weights, stats, non_link_chars, chars
        )
    ]
    main_idx = max(range(len(page)), key=lambda i: content_scores[i] * chars[i])
    if not content_scores[main_idx]:
        return ""

    sizes = list(chars)
    weighted_sums = [score * size for score, size in zip(content_scores, chars)]
    importance = [0.0] * len(page)
    for i in range(len(page) - 1, 0, -1):
        child_weight = _ATTENUATION ** (stats[i]["styles"] - 1)
        importance[i] = (
            (1 - child_weight) * markup_weights[i] * stats[i]["presentation"]
        )
        importance[i] += child_weight * weighted_sums[i] / (sizes[i] or 1)
        importance[i] = max(
            importance[i], content_scores[i] * chars[i] / (sizes[i] or 1)
        )
        sizes[page[i].parent] += sizes[i]
        weighted_sums[page[i].parent] += importance[i] * sizes[i]

    threshold, keep_mask, i = (
        min_importance * content_scores[main_idx],
        [False] * len(page),
        main_idx,
    )
    while i >= 0:
        keep_mask[i], i = True, page[i].parent
    blocks = []
    for i, container in enumerate(page):
        keep_mask[i] = (
            keep_mask[i] or keep_mask[container.parent] and importance[i] >= threshold
        )
        if keep_mask[i] and (content_scores[i] >= threshold or i == main_idx):
            blocks += container.blocks
    return "\n".join(text for _, text in sorted(blocks))


def _compute_markup_weights(
    page: list[Container], non_link_chars: list[int]
) -> list[float]:
    """Return a weight for each container based on its own markup and that of its ancestors."""
    subtree_chars = list(non_link_chars)
    has_article = [c.has_title or c.tag == "main" for c in page]
    for i in range(len(page) - 1, 0, -1):
        subtree_chars[page[i].parent] += subtree_chars[i]
        has_article[page[i].parent] |= has_article[i]
    weights = [1.0] * len(page)
    for i, container in enumerate(page[1:], 1):
        # Some sites wrap the whole page in a form, or name the wrapper after its sidebar.
        is_header = "header" in container.label.split()
        is_wrapper = (
            has_article[i] and 2 * subtree_chars[i] > subtree_chars[0] and not is_header
        )
        is_candidate = is_wrapper or not container.is_furniture
        weights[i] = weights[container.parent] if is_candidate else 0.0
    if any(
        weight and size and c.in_main
        for weight, size, c in zip(weights, non_link_chars, page)
    ):
        return [
            weight * (1 if c.in_main else _OUTSIDE_MAIN_WEIGHT)
            for weight, c in zip(weights, page)
        ]
    return weights
