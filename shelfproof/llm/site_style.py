"""Extract the main text of web pages with a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, element by element. Each node gets two entropy-based
importance scores: content is high when each of its words appears on few of its pages, and
presentation is high when the layout of its children varies. For each page, the most informative
branch according to the site's tree is kept, and side branches of low importance are pruned.

Hosts with few pages give unreliable estimates, so pages with the same top-level layout are also
pooled across hosts. The fewer pages a node has on its own host, the more its scores are smoothed
towards the pooled tree.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfproof.llm.batches import Batches, hash_strings, split_words, to_lists
from shelfproof.llm.corpus import configure_session
from shelfproof.llm.main_branch import MainBranch, NodeScores
from shelfproof.llm.page_tree import PARAGRAPH_TAGS, PageTree
from shelfproof.operators.joins import lookup
from shelfproof.operators.lineage import checkpoint_to_parquet
from shelfproof.session import get_shuffle_partitions

# Maximum weight of the pooled tree in a node's scores, as a number of extra pages from its host.
POOL_PAGES = 5
# A node below this page count, or this share of its tree's pages, may be part of a republished
# article. It is scored only if it appears on at least half of the tree's pages.
FEW_PAGES, SMALL_SHARE = 5, 0.05

_SITE_SQL = (
    r"lower(regexp_extract(nvl(url, ''), r'^(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)'))"
)
# Positive features are words, negative odd ones are styles, and negative even ones are full page
# texts. For these, ``n`` counts pages. For feature 0, ``n`` counts characters.
_FEATURES_SCHEMA = "shard INT, node ARRAY<BIGINT>, feature ARRAY<INT>, n ARRAY<BIGINT>"
_DEFAULT_RATES = (1, 0, 0, 0)
_MERGE_BATCH_SIZE = 1_500_000
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def build_style_tree(pages: DataFrame) -> DataFrame:
    """Compute ``pages``, ``content``, ``presentation`` and ``size`` for each ``node``.

    Nodes whose pages all have the same text are dropped. ``content`` is one minus the mean entropy
    of the node's distinct words over its pages, and ``presentation`` is the entropy of its styles;
    both range from 0 (identical on all pages) to 1. ``size`` is its mean number of non-link
    characters. Counts are aggregated map-side and shuffled as arrays sharded by node and word, so
    neither a large site nor a common word becomes a hot key.
    """
    configure_session(pages.sparkSession)
    n_shards = get_shuffle_partitions(pages.sparkSession)
    merge = partial(_merge_features, n_shards=n_shards)
    sharded = (
        _with_site(pages).select("site", "html").mapInArrow(merge, _FEATURES_SCHEMA)
    )
    sharded = sharded.repartitionById(n_shards, "shard")
    partial_counts = sharded.selectExpr("shard", "inline(arrays_zip(node, feature, n))")
    feature_counts = partial_counts.groupBy("shard", "node", "feature").agg(
        F.sum("n").alias("n")
    )
    node_stats = feature_counts.groupBy("node").agg(
        F.expr("sum(n) FILTER (WHERE feature % 2 = -1) AS pages"),
        F.expr("count_if(feature < 0 AND feature % 2 = 0) AS texts"),
        F.expr("sum(n * ln(n)) FILTER (WHERE feature % 2 = -1) AS style_spread"),
        F.expr("avg(ln(n)) FILTER (WHERE feature > 0) AS word_entropy"),
        F.expr("sum(n) FILTER (WHERE feature = 0) AS chars"),
    )
    return node_stats.filter("texts > 1").selectExpr(
        "node",
        "pages",
        "round(nvl(1 - word_entropy / ln(pages), 0), 9) AS content",
        "round(1 - style_spread / pages / ln(pages), 9) AS presentation",
        "chars / pages AS size",
    )


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.5,
    trust_markup: bool = True,
    broadcast_nodes: int = 300_000,
) -> DataFrame:
    """Extract each page's main branch, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    A side branch is pruned if its importance is below ``threshold`` times that of the page's most
    informative node (the first one on ties). Branches that tie for the article are all kept. With
    ``trust_markup``, tags and names such as ``nav``, ``class="ad"`` and ``article`` lower or raise
    a branch's weight, but never remove the article body.

    Blocks are decoded, trimmed, whitespace-normalized and joined with line feeds. Null or empty
    HTML yields empty text. Pages without a URL are treated as one site. Content shared only by
    duplicates of a page is not treated as boilerplate. Time and memory are linear in page length
    and depth. The tree is broadcast if it has at most ``broadcast_nodes`` nodes; otherwise each
    page is joined with its own nodes.
    """
    rates_sql = "array(pages, content, presentation, size) AS rates"
    node_rates = checkpoint_to_parquet(
        build_style_tree(pages).selectExpr("node", rates_sql)
    )
    if node_rates.count() <= broadcast_nodes:
        full_tree = dict(node_rates.collect())
        site_pages = _with_site(pages).selectExpr("*", "BIGINT(NULL) AS own")
    else:
        full_tree = {}
        site_pages = _join_page_nodes(_with_site(pages), node_rates)
    tree_broadcast = pages.sparkSession.sparkContext.broadcast(full_tree)

    @F.arrow_udf("string")
    def extract(sites: pa.Array, html_docs: pa.Array, page_rates: pa.Array) -> pa.Array:
        def iter_texts() -> Iterator[str]:
            for (page, roots), entries in zip(
                _parse_pages(sites, html_docs), page_rates
            ):
                tree = (
                    dict(entries.as_py()) if entries.is_valid else tree_broadcast.value
                )
                scores = [_blend_rates(tree, roots, node.path) for node in page.nodes]
                yield MainBranch(page, scores, threshold, trust_markup).text()

        return pa.array(iter_texts(), pa.string(), size=len(sites))

    extracted = site_pages.select(
        "page_id", "url", extract("site", "html", "own").alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def compute_tree_roots(page: PageTree, site: str) -> tuple[int, int]:
    """Return the root hashes of a page's site and pooled trees; a node's id is ``root ^ path``."""
    layout = "".join(
        f" {node.path}"
        for node, parent in ((node, page.nodes[node.parent]) for node in page.nodes)
        if not parent.parent and parent.tag not in ("article", "main")
        if node.tag != "section" and node.tag not in PARAGRAPH_TAGS
    )
    return xxh64_intdigest(site.encode()) >> 1, xxh64_intdigest(layout.encode()) >> 1


def _with_site(pages: DataFrame) -> DataFrame:
    return pages.selectExpr(
        "page_id", "url", f"{_SITE_SQL} AS site", "nvl(html, '') AS html"
    )


def _parse_pages(
    sites: pa.Array, html_docs: pa.Array
) -> Iterator[tuple[PageTree, tuple[int, int]]]:
    for site, html in zip(sites, html_docs):
        page = PageTree(html.as_py())
        yield page, compute_tree_roots(page, site.as_py())


def _blend_rates(
    tree: Mapping[int, Sequence[float]], roots: tuple, path: int
) -> NodeScores | None:
    """Average a node's site and pooled rates, weighted by the number of other pages in each."""

    def lookup_rates(root: int) -> Sequence[float]:
        rates, (total_pages, *_) = (
            tree.get(node, _DEFAULT_RATES) for node in (root ^ path, root)
        )
        min_pages = min(max(FEW_PAGES, SMALL_SHARE * total_pages), total_pages / 2)
        return rates if rates[0] >= min_pages else _DEFAULT_RATES

    (n_site_pages, *site_rates), (n_pool_pages, *pool_rates) = map(lookup_rates, roots)
    w_site = n_site_pages - 1
    w_pool = min(max(n_pool_pages - n_site_pages, 0), POOL_PAGES)
    return (
        NodeScores(
            *(
                (w_site * x + w_pool * y) / (w_site + w_pool)
                for x, y in zip(site_rates, pool_rates)
            )
        )
        if w_site + w_pool
        else None
    )


def _join_page_nodes(site_pages: DataFrame, node_rates: DataFrame) -> DataFrame:
    @F.arrow_udf("ARRAY<BIGINT>")
    def get_node_ids(sites: pa.Array, html_docs: pa.Array) -> pa.Array:
        parsed = _parse_pages(sites, html_docs)
        node_ids = (
            {root ^ node.path for node in page.nodes for root in roots}
            for page, roots in parsed
        )
        return pa.array(map(list, node_ids), pa.list_(pa.int64()))

    keyed_pages = site_pages.withColumn("page", F.xxhash64("site", "html"))
    page_nodes = keyed_pages.select(
        "page", F.explode(get_node_ids("site", "html")).alias("node")
    )
    rates_map = F.expr("map_from_entries(collect_set(struct(node, rates))) AS own")
    return lookup(
        keyed_pages,
        lookup(page_nodes, node_rates, "node").groupBy("page").agg(rates_map),
        "page",
        "left",
    )


def _merge_features(batches: Batches, n_shards: int) -> Batches:
    buffer = []
    for batch in batches:
        buffer += _extract_features(batch)
        if sum(map(len, buffer)) >= _MERGE_BATCH_SIZE:
            yield _group_by_shard(pa.concat_tables(buffer), n_shards)
            buffer = []
    if buffer:
        yield _group_by_shard(pa.concat_tables(buffer), n_shards)


def _extract_features(batch: pa.RecordBatch) -> list[pa.Table]:
    """Extract every page's node features: one table for the site trees, one for the pooled trees."""
    nodes = []
    style_features = []
    page_features = []
    sizes = []
    texts = []
    for page, roots in _parse_pages(batch["site"], batch["html"]):
        page_hash = xxh64_intdigest(
            "\n".join(block.text for block in page.blocks).encode()
        )
        blocks_by_path = defaultdict(list)
        for block in page.blocks:
            blocks_by_path[page.nodes[block.node].path].append(block)
        for path, style in {node.path: node.style for node in page.nodes}.items():
            nodes.append([root ^ path for root in roots])
            style_features.append(-1 - 2 * (style >> 34))
            page_features.append(-2 - 2 * (page_hash >> 35))
            sizes.append(
                round(
                    sum(
                        len(text) * (1 - link_density)
                        for _, text, link_density in blocks_by_path[path]
                    )
                )
            )
            texts.append(" ".join(block.text for block in blocks_by_path[path]))
    vocabulary, codes, lengths = split_words(
        pc.utf8_lower(pa.array(texts, pa.large_string()))
    )
    node_indices = np.arange(len(nodes))
    node_word_pairs = pc.unique(
        np.repeat(node_indices, lengths) << 32 | codes
    ).to_numpy()
    word_features = (hash_strings(vocabulary) % (2**31 - 1) + 1).astype(np.int32)[
        node_word_pairs & 0xFFFFFFFF
    ]
    feature_nodes = np.concatenate(
        [node_word_pairs >> 32, node_indices, node_indices, node_indices]
    )
    features = np.concatenate(
        [word_features, style_features, page_features, np.zeros_like(node_indices)]
    ).astype(np.int32)
    counts = np.concatenate(
        [np.ones(len(node_word_pairs) + 2 * len(node_indices), np.int64), sizes]
    )
    ids_by_tree = np.array(nodes, np.int64).T
    return [
        pa.table({"node": ids[feature_nodes], "feature": features, "n": counts})
        for ids in ids_by_tree
    ]


def _group_by_shard(feature_counts: pa.Table, n_shards: int) -> pa.RecordBatch:
    totals = feature_counts.group_by(["node", "feature"], use_threads=False).aggregate(
        [("n", "sum")]
    )
    nodes, features, counts = (
        totals[name].to_numpy() for name in ("node", "feature", "n_sum")
    )
    shards = (
        ((nodes ^ features).view(np.uint64) * _ODD_MULTIPLIER >> 32) % n_shards
    ).astype("i4")
    order = np.lexsort((nodes, shards))
    shard_ids, lengths = np.unique(shards, return_counts=True)
    list_columns = [
        to_lists(column[order], lengths) for column in (nodes, features, counts)
    ]
    return pa.record_batch(
        [shard_ids, *list_columns], ["shard", "node", "feature", "n"]
    )
