"""Main-text extraction from web pages using site style trees (Yi, Liu and Li 2003).

The DOMs of a host's pages are merged by path. Anything identical on every page is boilerplate:
elements are scored by how much their layout varies, and text by how much it differs across pages.
Both scores are entropy-based and are combined bottom-up, then low-importance branches are pruned.
The tree also locates most of a site's important text, which identifies each page's main branch.

Entropy cannot distinguish rotating ads or reader comments from articles, and gives no signal for
single-page sites. Branches marked up as boilerplate therefore always have zero importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    ln,
    lower,
    regexp_extract,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillbook.llm.joins import skew_aware_join, broadcast_if_small
from tillbook.llm.page_branches import StyleTreePage
from tillbook.llm.tasks import map_texts, sanitize_text, iter_slices
from tillbook.sources.scratch import materialize, materialize_result

MIN_IMPORTANCE = 0.25
# Text on at least this fraction of a node's pages is boilerplate, even if its other texts vary.
FIXED_TEXT_SUPPORT = 0.9
# Minimum number of pages needed to locate a site's main content.
MIN_MAIN_CONTENT_PAGES = 3
# The children's contribution to an element's importance decays by this factor per distinct style.
ATTENUATION = 0.9
# Hosts with at most this many noise ids attach the full list to each page to avoid shuffling HTML.
# Pages of larger hosts are joined to their own ids instead. The extracted text is the same.
SHARED_NOISE_IDS = 1000

_PARSED_PAGE_SCHEMA = (
    "fingerprint long, nodes array<struct<"
    "node: long, parent: long, is_content: boolean, variant: long, chars: long, first: boolean>>"
)


def extract_main_text(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` for each (`page_id`, `url`, `html`) row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Pages are parsed in full, however long or malformed.

    Null or boilerplate-only `html` produces empty text. If `url` is null or has no host, only the
    page's own markup is used. Duplicate rows each produce a result but do not count as evidence
    of boilerplate. Empty input returns no rows.
    """
    summaries = materialize_result(
        lambda: _build_site_summaries(_parse_pages(pages), min_importance)
    )
    joined = _join_site_summaries(_with_hosts(pages), summaries)

    def remove_boilerplate(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for html_batch, site_batch in batches:
            sites = (
                site.as_py() or {"noise": [], "richest_node": None}
                for site in site_batch
            )
            for html_slice in iter_slices(html_batch):
                texts = [
                    StyleTreePage(html).main_text(
                        set(site["noise"]), site["richest_node"]
                    )
                    for html, site in zip(html_slice.to_pylist(), sites)
                ]
                yield pa.array(texts, pa.string())

    text = arrow_udf(remove_boilerplate, "string")(sanitize_text(col("html")), "site")
    return joined.select("page_id", "url", text.alias("text"))


def build_style_trees(pages: DataFrame) -> DataFrame:
    """Return each node found on two or more pages of a `host`, with its `importance` in [0, 1].

    Both the counts and the propagation of `own_importance` into `importance` use ordinary
    aggregations, so a large site is distributed across tasks and no task holds its whole tree.
    """
    return _aggregate_style_trees(_parse_pages(pages))


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page that has a `host` into its `html_hash`, `fingerprint` and `nodes`."""
    arrow_type = to_arrow_type(StructType.fromDDL(_PARSED_PAGE_SCHEMA))

    def parse_batch(html_batch: pa.Array) -> pa.Array:
        parsed = map(StyleTreePage, html_batch.to_pylist())
        return pa.array(
            [(p.fingerprint(), p.observations()) for p in parsed], arrow_type
        )

    parsed_page = map_texts(col("html"), lambda: parse_batch, _PARSED_PAGE_SCHEMA)
    return materialize(
        _with_hosts(pages)
        .where("host != ''")
        .select("host", xxhash64("html").alias("html_hash"), parsed_page.alias("page"))
        .select("host", "html_hash", "page.*")
    )


def _aggregate_style_trees(parsed_pages: DataFrame) -> DataFrame:
    distinct_pages = parsed_pages.groupBy("host", "fingerprint").agg(
        F.min("nodes").alias("nodes")
    )
    node_cols = ["host", "node", "parent", "is_content"]
    uses, variants = col("uses"), col("variants")
    totals = [F.sum(name).alias(name) for name in ("pages", "chars")]

    def mean_log_uses(weight: Column) -> Column:
        return F.sum(weight * ln(uses)) / F.sum(weight)

    # Only repeated text can be fixed text. Other variants are just counted, grouped by `uses`.
    repeated_text = when(col("is_content") & (uses > 1), col("variant"))
    variant_counts = materialize(
        distinct_pages.select("host", inline("nodes"))
        .groupBy(*node_cols, "variant")
        .agg(
            count("*").alias("uses"),
            count_if("first").alias("pages"),
            F.sum("chars").alias("chars"),
        )
        .groupBy(*node_cols, "uses", repeated_text.alias("variant"))
        .agg(*totals, count("*").alias("variants"))
    )
    nodes = materialize(
        variant_counts.groupBy(*node_cols)
        .agg(
            *totals,
            F.sum(variants).alias("variants"),
            (ln(F.sum(uses * variants)) - mean_log_uses(uses * variants)).alias(
                "style_entropy"
            ),
            mean_log_uses(variants).alias("text_entropy"),
        )
        .where("pages > 1")
    )
    key = _host_scoped_key(col("node")).alias("key")
    repeated_variants = variant_counts.where("variant IS NOT NULL").select(
        key, "variant", "uses"
    )
    fixed_texts = (
        skew_aware_join(
            repeated_variants,
            nodes.select(key, "host", "node", "pages"),
            "key",
            "variant",
        )
        .where(uses >= FIXED_TEXT_SUPPORT * col("pages"))
        .groupBy("host", "node")
        .agg(collect_list(struct("variant", "uses")).alias("fixed_texts"))
    )
    nodes = nodes.join(fixed_texts, ["host", "node"], "left")
    nodes = nodes.withColumn("fixed_texts", coalesce("fixed_texts", array()))
    own_importance = when(
        col("is_content"), _text_importance(col("text_entropy"))
    ).otherwise(least(try_divide("style_entropy", ln("pages")), lit(1.0)))
    nodes = nodes.withColumn("own_importance", own_importance).drop(
        "style_entropy", "text_entropy"
    )
    return _compose_importance(materialize(nodes))


def _with_hosts(pages: DataFrame) -> DataFrame:
    """Select `page_id`, `url`, `html` and the URL's lowercase `host` (empty if missing)."""
    host = regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return pages.select("page_id", "url", "html", lower(host).alias("host")).fillna(
        {"host": ""}
    )


def _host_scoped_key(local_id: Column) -> Column:
    """Build a composite join key for an id that is only unique within its host."""
    return struct("host", local_id.alias("id"))


def _text_importance(entropy: Column) -> Column:
    """Score text by entropy, with add-one smoothing so two pages alone don't imply boilerplate."""
    return 1 - entropy / ln(col("pages") + 1)


def _compose_importance(nodes: DataFrame) -> DataFrame:
    """Combine each element's own importance with its children's, weighted by text length.

    `below` accumulates the descendants' boilerplate characters. In each iteration, every node adds
    its count to its `ancestor`, scaled by `factor` (the product of the weights between them), then
    points twice as far up. This pointer jumping takes O(log depth) iterations.
    """
    weight, factor, below, own_importance = map(
        col, ("weight", "factor", "below", "own_importance")
    )
    boilerplate_chars = (1 - weight) * (1 - own_importance) * col(
        "chars"
    ) + weight * below
    tree = nodes.select(
        "*",
        _host_scoped_key(col("node")).alias("key"),
        when(col("is_content"), 0.0)
        .otherwise(F.pow(ATTENUATION, "variants"))
        .alias("weight"),
        lit(0.0).alias("below"),
        when(isnotnull("parent"), _host_scoped_key(col("parent"))).alias("ancestor"),
        lit(1.0).alias("factor"),
    )
    while not (active := tree.where("ancestor IS NOT NULL")).isEmpty():
        gain = F.sum(factor * boilerplate_chars).alias("gain")
        gains = active.groupBy(col("ancestor").alias("key")).agg(gain)
        next_hops = active.selectExpr(
            "key AS ancestor", "ancestor AS next", "weight * factor AS step"
        )
        links = skew_aware_join(
            active.select("key", "ancestor", "factor"), next_hops, "ancestor", "key"
        )
        next_pointers = links.selectExpr(
            "key", "next AS ancestor", "factor * step AS factor"
        )
        tree = materialize(
            tree.drop("ancestor", "factor")
            .join(gains, "key", "left")
            .join(next_pointers, "key", "left")
            .withColumn("below", below + coalesce("gain", lit(0.0)))
            .drop("gain")
        )
    child_importance = 1 - below / greatest("chars", lit(1))
    importance = weight * child_importance + (1 - weight) * own_importance
    return tree.select(*nodes.columns, importance.alias("importance"))


def _build_site_summaries(parsed_pages: DataFrame, min_importance: float) -> DataFrame:
    """Return each host's noise ids (low-importance nodes and texts) and main-content element id.

    Hosts with many noise ids get one row per `html_hash` instead, so row size does not grow with
    the number of layouts.
    """
    trees = _aggregate_style_trees(parsed_pages)
    key = _host_scoped_key(col("node")).alias("key")
    texts = F.filter(
        "fixed_texts", lambda text: _text_importance(ln(text.uses)) < min_importance
    )
    ids = when(col("importance") < min_importance, array("node")).otherwise(
        texts["variant"]
    )
    noise_nodes = trees.select(key, ids.alias("ids")).where(size("ids") > 0)

    is_candidate = col("is_content") & (col("pages") >= MIN_MAIN_CONTENT_PAGES)
    content_score = struct(F.round(col("importance") * col("chars")), "parent")
    # Attach site-level values to the root node, since every page contains it.
    roots = trees.groupBy("host").agg(
        F.max(when(isnull("parent"), col("node"))).alias("node"),
        F.max(when(is_candidate, content_score))["parent"].alias("richest_node"),
    )
    node_labels = materialize(
        noise_nodes.unionByName(
            roots.select(key, "richest_node"), allowMissingColumns=True
        )
    ).withColumn("host", col("key.host"))
    noise_counts = node_labels.groupBy("host").agg(
        F.sum(array_size("ids")).alias("size")
    )
    large_hosts = materialize(
        noise_counts.where(col("size") > SHARED_NOISE_IDS).select("host")
    )
    large_hosts = broadcast_if_small(large_hosts)

    noise = flatten(collect_set("ids")).alias("noise")
    site = struct(noise, F.max("richest_node").alias("richest_node")).alias("site")
    by_host = (
        node_labels.join(large_hosts, "host", "left_anti").groupBy("host").agg(site)
    )
    page_nodes = parsed_pages.join(large_hosts, "host").select(
        "host", "html_hash", inline("nodes")
    )
    matched = skew_aware_join(
        page_nodes.where("first").select(key, "html_hash"),
        node_labels,
        "key",
        "html_hash",
    )
    by_page = matched.groupBy("host", "html_hash").agg(site)
    return by_page.unionByName(by_host, allowMissingColumns=True)


def _join_site_summaries(pages: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add a `site` column: the page-level summary for large hosts, otherwise the host-level one."""
    by_host = summaries.where("html_hash IS NULL").select("host", "site")
    by_page = summaries.where("html_hash IS NOT NULL")
    if by_page.isEmpty():
        return skew_aware_join(pages, by_host, "host", "page_id", "left")

    large_hosts = broadcast_if_small(materialize(by_page.select("host").distinct()))
    keyed_pages = pages.join(large_hosts, "host").withColumn(
        "key", _host_scoped_key(xxhash64("html"))
    )
    keyed_summaries = by_page.select(
        _host_scoped_key(col("html_hash")).alias("key"), "site"
    )
    other_pages = pages.join(large_hosts, "host", "left_anti")
    return skew_aware_join(
        other_pages, materialize(by_host), "host", "page_id", "left"
    ).unionByName(
        skew_aware_join(keyed_pages, keyed_summaries, "key", "page_id", "left").drop(
            "key"
        )
    )
