"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, where elements with the same path of tags and classes map to
the same node. Content varies from page to page, while the template repeats:

- A text node's importance is 1 minus the mean entropy of its blocks' distribution across pages, weighted
  by the fraction of its text outside links.
- An element's own importance is the entropy of its layouts. Its composite importance is a weighted average
  of that and its children's importance. The more layouts it has, the lower the children's weight.

Branches with low importance throughout are removed from every page. A template can't be measured for hosts
with only one or two pages, or for reader comments, so boilerplate identified by markup is removed as well.

The merge uses two aggregations with partial sums, so a host's pages are never collected into one task.
Every node found on at least ``MIN_RECURRING_PAGES`` pages is scored, regardless of host size. Large trees
are scored bottom-up in steps, with wide levels partitioned across tasks, and their noisy nodes are joined
to the pages by node.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.columns import text_column
from daybook.llm.page_tree import ROOT, TextBlock, node_id, parse_page
from daybook.llm.words import rebatch_by_text_size
from daybook.operators.partitioning import skew_join
from daybook.sources.scratch import materialize

MIN_RECURRING_PAGES = 3
ATTENUATION = 0.9
NOISE_THRESHOLD = 0.75

# An element is never noise if more than this fraction of its text is in branches too rare to score.
UNSCORED_FRACTION = 0.05

# Approximate number of nodes scored per task, and maximum number of noisy nodes joined to all pages of a
# host as a single array. These only control how work is distributed and do not affect results.
TASK_NODES = 50_000
LISTED_NODES = 256

_SCORED_NODES_SCHEMA = "host string, node long, parent long, characters long, importance double, noisy boolean"
_OBSERVATIONS_SCHEMA = (
    "host string, node long, parent long, depth long, is_text boolean, feature long, "
    "pages long, characters long, link_characters long"
)


def extract_main_text(
    pages_df: DataFrame, threshold: float = NOISE_THRESHOLD
) -> DataFrame:
    """Return ``page_id``, ``url`` and the extracted ``text`` for each input row.

    The text holds the main content blocks in page order, one per line. A branch is noise if it scores below
    ``threshold`` times the importance of its site's main text. Null or empty HTML produces an empty string.
    Pages whose URL is null or has no host belong to no site and are filtered by markup only. IDs may be null
    or duplicated, and duplicate pages don't cause their article to be removed as template. Other columns
    are ignored.
    """
    with_host_df = pages_df.select(
        "page_id",
        "url",
        _extract_host(text_column("url")).alias("host"),
        text_column("html").alias("text"),
    )
    noise_df = _find_noisy_branches(
        build_site_style_trees(with_host_df.dropna(subset="host")), threshold
    )

    @F.arrow_udf("string")
    def extract_text(htmls: pa.Array, noise_lists: pa.Array) -> pa.Array:
        return pa.array(
            (
                _extract_page_text(html.as_py(), set(noise.as_py() or ()))
                for html, noise in zip(htmls, noise_lists)
            ),
            pa.string(),
        )

    return _with_noisy_nodes(with_host_df, noise_df).select(
        "page_id", "url", extract_text("text", "noise").alias("text")
    )


def build_site_style_trees(pages_df: DataFrame) -> DataFrame:
    """Parse the HTML in ``text`` and return the recurring nodes per ``host`` with their own ``importance``."""
    node_keys = ["host", "node", "parent", "depth", "is_text"]
    sum_exprs = [
        F.sum(name).alias(name) for name in ("pages", "characters", "link_characters")
    ]
    observations_df = pages_df.select("host", "text").mapInArrow(
        _extract_observations, _OBSERVATIONS_SCHEMA
    )
    features_df = observations_df.groupBy(*node_keys, "feature").agg(
        F.count("*").alias("uses"), *sum_exprs
    )
    nodes_df = materialize(
        features_df.groupBy(node_keys)
        .agg(
            *sum_exprs,
            F.count("*").alias("features"),
            F.expr("avg(ln(uses)) AS spread"),
            F.expr("sum(uses * ln(uses)) AS sameness"),
        )
        .filter(F.col("pages") >= MIN_RECURRING_PAGES)
    )
    content_expr = "(1 - spread / ln(pages)) * (1 - link_characters / characters)"
    presentation_expr = "1 - sameness / (pages * ln(pages))"
    importance_expr = (
        f"round(IF(is_text, {content_expr}, {presentation_expr}), 9) AS importance"
    )
    return nodes_df.selectExpr(
        *node_keys, "pages", "features", "characters", importance_expr
    )


def _extract_host(url: Column) -> Column:
    host = F.regexp_extract(
        F.lower(url),
        r"^\s*+(?:[a-z][a-z0-9+.-]*+:)?//(?:[^/?#@]*+@)?(?:www\.)?([^/?#:\s]++)",
        1,
    )
    return F.nullif(host, F.lit(""))


def _extract_observations(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    column_names = [column.split()[0] for column in _OBSERVATIONS_SCHEMA.split(",")]
    for batch in rebatch_by_text_size(batches):
        pages = zip(batch["host"].to_pylist(), batch["text"].to_pylist())
        observations = [
            (host, *row)
            for host, html in pages
            for row in _iter_page_observations(html)
        ]
        yield pa.record_batch(list(zip(*observations)), column_names)


def _iter_page_observations(html: str) -> Iterator[tuple]:
    """Yield a page's features: the layout of each element node and the distinct blocks of each text node."""
    elements, blocks = parse_page(html)
    positions = {ROOT: (ROOT, 0)}
    layouts = defaultdict(list)
    char_counts = Counter()
    for element in elements:
        layouts[element.node] += element.children
        if element.parent:
            positions[element.node] = (
                element.parent.node,
                positions[element.parent.node][1] + 1,
            )

    for (node, text), block in {
        (block.element.node, block.text): block for block in blocks
    }.items():
        leaf = node_id(node, "#text"), node, positions[node][1] + 1, True
        yield *leaf, node_id(ROOT, text), int(node not in char_counts), len(
            text
        ), block.link_characters
        char_counts[node] += len(text)
    for node, (parent, depth) in reversed(positions.items()):
        yield node, parent, depth, False, hash(tuple(layouts[node])), 1, char_counts[
            node
        ], 0
        char_counts[parent] += char_counts[node]


def _find_noisy_branches(nodes_df: DataFrame, threshold: float) -> DataFrame:
    """Return ``host`` and ``node`` for the topmost nodes whose entire branch scores below the threshold."""
    levels_df = materialize(_plan_levels(nodes_df, threshold))
    scored_dfs = []
    for step in range(1, (levels_df.agg(F.max("step")).first()[0] or 1) + 1):
        step_df = skew_join(
            nodes_df,
            levels_df.filter(F.col("step") == step),
            ["host", "depth"],
            "inner",
        )
        if scored_dfs:
            step_df = skew_join(
                step_df, _aggregate_by_parent(scored_dfs[-1]), ["host", "node"], "left"
            )
        grouped = step_df.withColumn("share", F.pmod("node", "shares")).groupBy(
            "host", "share"
        )
        scored_dfs.append(
            materialize(grouped.applyInArrow(_score_nodes, _SCORED_NODES_SCHEMA))
        )
    noise_df = reduce(DataFrame.union, scored_dfs).filter("noisy")
    parents_df = noise_df.selectExpr("host", "node AS parent")
    return materialize(
        skew_join(noise_df, parents_df, ["host", "parent"], "left_anti").select(
            "host", "node"
        )
    )


def _plan_levels(nodes_df: DataFrame, threshold: float) -> DataFrame:
    """Assign a scoring ``step``, bucket count (``shares``) and noise cutoff (``limit``) per host and depth.

    Nodes are counted cumulatively from the leaves. Levels that fit within the same range of ``TASK_NODES``
    nodes share a step, and every other level gets its own. A deep, narrow tree therefore takes few steps,
    and a wide level can be partitioned arbitrarily.
    """
    levels_df = nodes_df.groupBy("host", "depth").agg(
        F.count("*").alias("width"),
        F.expr(
            "max(struct(characters * importance, importance)) FILTER (WHERE is_text) AS main"
        ),
    )
    host_window = Window.partitionBy("host")
    width = F.col("width")
    end_offset = F.sum(width).over(host_window.orderBy(F.desc("depth")))
    ranges_df = levels_df.withColumn(
        "runs",
        F.floor((end_offset - width) / TASK_NODES) + F.floor(end_offset / TASK_NODES),
    )
    return ranges_df.select(
        "host",
        "depth",
        F.dense_rank().over(host_window.orderBy("runs")).alias("step"),
        F.ceil(width / TASK_NODES).alias("shares"),
        F.coalesce(
            F.max("main").over(host_window)["importance"] * threshold, F.lit(0.0)
        ).alias("limit"),
    )


def _aggregate_by_parent(scored_df: DataFrame) -> DataFrame:
    """Aggregate the statistics of scored children into a ``below`` struct for each parent ``node``."""
    sum_exprs = [F.sum(name).alias(name) for name in ("characters", "importance")]
    child_stats = F.struct(
        F.count("*").alias("children"), F.count_if("noisy").alias("noisy"), *sum_exprs
    )
    return scored_df.groupBy("host", F.col("parent").alias("node")).agg(
        child_stats.alias("below")
    )


def _score_nodes(levels: pa.Table) -> pa.Table:
    """Compute composite importance for nodes in adjacent levels of one site and flag all-noise branches."""
    levels = levels.sort_by([("depth", "descending"), ("node", "ascending")])
    stats_by_parent = defaultdict(Counter)
    importances = []
    noisy_flags = []
    for node in levels.to_pylist():
        child_stats = node.get("below") or stats_by_parent.pop(node["node"], Counter())
        importance = node["importance"]
        char_count = node["characters"]
        if child_stats["children"]:
            child_weight = ATTENUATION ** node["features"]
            importance += child_weight * (
                child_stats["importance"] / child_stats["children"] - importance
            )
        has_coverage = (
            node["is_text"]
            or char_count - child_stats["characters"] <= UNSCORED_FRACTION * char_count
        )
        is_noisy = (
            importance < node["limit"]
            and has_coverage
            and child_stats["noisy"] == child_stats["children"]
        )
        stats_by_parent[node["parent"]].update(
            children=1, noisy=is_noisy, characters=char_count, importance=importance
        )
        importances.append(importance)
        noisy_flags.append(is_noisy)
    passthrough_columns = {
        name: levels[name] for name in ("host", "node", "parent", "characters")
    }
    return pa.table(
        passthrough_columns | {"importance": importances, "noisy": noisy_flags}
    )


def _with_noisy_nodes(pages_df: DataFrame, noise_df: DataFrame) -> DataFrame:
    """Add a ``noise`` array of noisy node IDs to each page.

    The array holds all of the host's noisy nodes if there are at most ``LISTED_NODES``, and otherwise only
    those present on the page.
    """
    large_hosts_df = materialize(
        noise_df.groupBy("host")
        .count()
        .filter(F.col("count") > LISTED_NODES)
        .select("host")
    )
    noise_agg = F.collect_set("node").alias("noise")
    host_noise_df = materialize(
        skew_join(noise_df, large_hosts_df, ["host"], "left_anti")
        .groupBy("host")
        .agg(noise_agg)
    )
    if large_hosts_df.isEmpty():
        return skew_join(pages_df, host_noise_df, ["host"], "left")

    @F.arrow_udf("array<long>")
    def extract_node_ids(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (_page_nodes(html.as_py()) for html in htmls), pa.list_(pa.int64())
        )

    small_host_pages_df = skew_join(
        skew_join(pages_df, large_hosts_df, ["host"], "left_anti"),
        host_noise_df,
        ["host"],
        "left",
    )
    large_host_pages_df = skew_join(
        pages_df, large_hosts_df, ["host"], "left_semi"
    ).withColumn("digest", F.sha2("text", 256))
    page_keys = ["host", "digest"]
    nodes_df = large_host_pages_df.select(
        *page_keys, F.explode_outer(extract_node_ids("text")).alias("node")
    )
    page_noise_df = materialize(
        skew_join(nodes_df, noise_df, ["host", "node"], "left_semi")
        .groupBy(page_keys)
        .agg(noise_agg)
    )
    return small_host_pages_df.unionByName(
        skew_join(large_host_pages_df, page_noise_df, page_keys, "left").drop("digest")
    )


def _page_nodes(html: str) -> list[int]:
    elements, blocks = parse_page(html)
    text_nodes = {node_id(block.element.node, "#text") for block in blocks}
    return list(text_nodes.union(element.node for element in elements))


def _extract_page_text(html: str, noisy_nodes: set[int]) -> str:
    """Return a page's text with noisy branches and boilerplate removed.

    Falls back to markup-only filtering if nothing would remain, e.g. when all of a site's pages are duplicates.
    """
    elements, blocks = parse_page(html)
    for element in elements[1:]:
        if element.parent.node in noisy_nodes:
            noisy_nodes.add(element.node)

    def is_important(block: TextBlock) -> bool:
        node = block.element.node
        return block.element.is_prose or noisy_nodes.isdisjoint(
            (node, node_id(node, "#text"))
        )

    important_blocks = [block for block in blocks if is_important(block)]
    return "\n".join(
        block.text
        for block in _filter_by_markup(important_blocks) or _filter_by_markup(blocks)
    )


def _filter_by_markup(blocks: list[TextBlock]) -> list[TextBlock]:
    """Drop blocks marked as boilerplate, keeping only the main article if the markup identifies one.

    A marked article is the main article if it contains the title, or if it contains most of the text and
    is not inside a suspected boilerplate element. Otherwise it is treated as a teaser or a comment.
    """
    candidate_blocks = [block for block in blocks if not block.element.furniture]
    non_suspect_blocks = [
        block for block in candidate_blocks if not block.element.suspect
    ]
    article_blocks = [block for block in candidate_blocks if block.element.in_article]
    min_suspect_depth = min(
        (block.element.suspect for block in article_blocks), default=0
    )
    main_blocks = [
        block for block in article_blocks if block.element.suspect == min_suspect_depth
    ]
    has_title = any(block.element.tag == "h1" for block in main_blocks)
    has_most_text = not min_suspect_depth and 2 * _total_text_length(
        main_blocks
    ) > _total_text_length(non_suspect_blocks)
    return (
        main_blocks
        if has_title or has_most_text or not non_suspect_blocks
        else non_suspect_blocks
    )


def _total_text_length(blocks: list[TextBlock]) -> int:
    return sum(len(block.text) for block in blocks)
