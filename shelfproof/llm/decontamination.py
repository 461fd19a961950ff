"""Detect benchmark items in documents using sliding-window SimHash in pure Spark SQL.

Documents are fingerprinted at every word offset, for each window size the items require. Each item
is indexed by full-length windows and by short windows that fit in the segment any near-duplicate
must leave unedited. Both sizes depend only on the item's length. Joining on Hamming blocks finds
all window pairs within the radius, and the spans around each match are then verified exactly.
Fingerprints use word bigrams because a few common words would make unrelated windows look similar.

The index can be arbitrarily large. Only a Bloom filter of its keys is broadcast, and the few
windows that pass it are joined to the index, so documents are fingerprinted once regardless of
benchmark size.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfproof.llm.corpus import (
    doc_key,
    select_with_barrier,
    filter_by_keys,
    configure_session,
)
from shelfproof.llm.screening import bloom_prefilter
from shelfproof.llm.window_simhash import (
    explode_hamming_blocks,
    compute_window_fingerprints,
)
from shelfproof.operators.joins import lookup
from shelfproof.operators.lineage import checkpoint_to_parquet

# Words are runs of letters and digits. Upper-casing also normalizes sharp s (U+00DF) to "SS".
_WORD_HASHES_SQL = r"""transform(
    array_remove(split(upper(nvl(text, '')), r'[^A-Z\p{L}\p{M}\p{N}]+'), ''), word -> xxhash64(word)
) AS words"""
_BIGRAM_HASHES_SQL = (
    "transform(slice(words, 2, size(words)), (word, i) -> xxhash64(words[i], word))"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds and search settings for matching benchmark items.

    Each window size costs one fingerprint per corpus word, so sizes are rounded down to their top
    ``size_bits`` bits (2 gives 12, 16, 24, 32 and so on). None disables rounding.
    """

    radius: int = 3
    shingle_words: int = 5
    min_similarity: float = 0.8
    size_bits: int | None = 2


def find_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each match's document ``key``, ``item_id``, ``start``, ``n_words`` and ``similarity``.

    Word offsets are zero-based, and case and punctuation are ignored. Similarity is the weighted
    Jaccard index of the span's and the item's shingle multisets. Shingles found in more items get
    lower weights, and an item shorter than a shingle counts as one. Among mostly overlapping spans,
    only the most similar are kept. Null texts and texts without words never match. Items with
    identical words each get a row, and duplicate rows are removed. Runtime is linear in text
    length, and memory use is about 100 bytes per word.
    """
    configure_session(docs.sparkSession)
    tokenized = select_with_barrier(benchmark, "item_id", _WORD_HASHES_SQL).filter(
        "size(words) > 0"
    )
    repartitioned = tokenized.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "words"
    )
    by_words = repartitioned.groupBy(F.xxhash64("words").alias("item"), "words")
    items = checkpoint_to_parquet(
        by_words.agg(F.collect_set(F.struct("item_id")).alias("ids"))
    )
    texts = docs.select(doc_key().alias("key"), "text")
    candidates = checkpoint_to_parquet(
        _extract_candidate_spans(
            texts, _find_alignments(texts, items, config), items, config
        )
    )
    spans = candidates.select("pair", "item", "words").distinct()
    similarities = _compute_similarities(spans, items.drop("ids"), config.shingle_words)
    verified = similarities.filter(F.col("similarity") >= config.min_similarity)
    item_ids = items.selectExpr("item", "inline(ids)", "size(words) AS length")
    overlap_frame = (
        "ORDER BY start / length RANGE BETWEEN 0.5D PRECEDING AND 0.5D FOLLOWING"
    )
    best_matches = (
        lookup(candidates, verified, "pair")
        .join(item_ids, "item")
        .selectExpr(
            "*",
            f"max(similarity) OVER (PARTITION BY key, item {overlap_frame}) AS best",
        )
        .filter("similarity = best")
    )
    columns = ["key", "item_id", "start", "size(words) AS n_words", "similarity"]
    return checkpoint_to_parquet(best_matches.selectExpr(*columns).distinct())


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each ``doc_id`` with a ``contaminated`` flag and its matched item count, ``n_items``.

    ``item_id`` and ``similarity`` come from the most similar span, with ties broken by lowest id,
    and are null for clean documents. If the benchmark is empty, all documents are clean.
    """
    summary = (
        find_benchmark_spans(docs, benchmark, config)
        .groupBy("key")
        .agg(
            F.expr("size(collect_set(struct(item_id))) AS n_items"),
            F.expr("min_by(item_id, struct(-similarity, item_id)) AS item_id"),
            F.max("similarity").alias("similarity"),
        )
    )
    return lookup(
        docs.select(doc_key().alias("key")), summary, "key", "left"
    ).selectExpr(
        "key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "bigint(nvl(n_items, 0)) AS n_items",
        "item_id",
        "similarity",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, leaving the other rows unchanged."""
    return filter_by_keys(
        docs, find_benchmark_spans(docs, benchmark, config), "left_anti"
    )


def plan_windows(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Derive window sizes ``full`` and ``short`` and the short-window ``spacing`` from ``length``.

    Sizes are measured in bigrams (``pairs``); a single word counts as one. Assuming equal weights,
    a match at the minimum similarity has at most ``edits`` edits, each removing and adding
    shingles. It therefore has an unedited run of ``intact`` bigrams, and every such run contains a
    short window that starts one position before a multiple of the spacing.
    """
    threshold = f"{config.min_similarity}D"
    overlap = config.shingle_words - 1
    n_shingles = f"greatest(length - {overlap}, 1)"
    lost_per_edit = max(overlap, 1)
    max_edits = f"floor({n_shingles} * (1 - {threshold}) / (1 + {threshold}) / {lost_per_edit} + 1e-9)"
    intact_shingles = f"ceil({threshold} * ({n_shingles} + edits * {lost_per_edit}) / (edits + 1) - 1e-9)"

    def round_down(size: str) -> str:
        dropped_bits = f"greatest(length(bin({size})) - {config.size_bits or 64}, 0)"
        return f"int(shiftleft(shiftright({size}, {dropped_bits}), {dropped_bits}))"

    return (
        items.withColumns(
            {"edits": F.expr(max_edits), "pairs": F.expr("greatest(length - 1, 1)")}
        )
        .withColumn(
            "intact",
            F.expr(f"greatest(least(pairs, {intact_shingles} + {overlap} - 1), 1)"),
        )
        # Shrink the window slightly to avoid indexing one at every word offset.
        .withColumn("short", F.expr("greatest(intact - least(length DIV 16, 4), 1)"))
        .withColumns(
            {"short": F.expr(round_down("short")), "full": F.expr(round_down("pairs"))}
        )
        .withColumn("spacing", F.expr("intact - short + 1"))
    )


def _find_alignments(
    texts: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Find candidate ``start`` offsets per document and ``item`` from near-matching windows."""
    planned = plan_windows(
        items.selectExpr("item", "words", "size(words) AS length"), config
    )
    sizes = planned.selectExpr("explode(array(short, full))").distinct().collect()
    sizes = sorted(size for (size,) in sizes) or [1]
    is_edge_window = "size = full AND start IN (0, pairs - full)"
    should_index = f"({is_edge_window}) OR (size = short AND (start + 1) % spacing = 0)"
    item_bigrams = select_with_barrier(
        planned,
        "* EXCEPT (words)",
        f"IF(length = 1, words, {_BIGRAM_HASHES_SQL}) AS words",
    )
    item_windows = compute_window_fingerprints(item_bigrams, sizes).filter(should_index)
    item_windows = checkpoint_to_parquet(
        item_windows.selectExpr("item", "start AS lead", "size", "fingerprint")
    )
    index = explode_hamming_blocks(item_windows, config.radius, with_neighbours=True)
    features = f"explode(array({_BIGRAM_HASHES_SQL}{', words' if 1 in sizes else ''})) AS words"
    tokenized = select_with_barrier(texts, "key", _WORD_HASHES_SQL)
    doc_windows = compute_window_fingerprints(
        tokenized.selectExpr("key", features), sizes
    )
    probes = bloom_prefilter(
        explode_hamming_blocks(doc_windows, config.radius),
        index,
        "block",
        index.count(),
    )
    probes = checkpoint_to_parquet(
        probes.selectExpr("key", "start", "fingerprint AS found", "block")
    )
    filtered_index = checkpoint_to_parquet(
        bloom_prefilter(index, probes, "block", probes.count())
    )
    hamming_distance = F.expr("bit_count(found ^ fingerprint)")
    matches = probes.join(filtered_index, "block").filter(
        hamming_distance <= config.radius
    )
    return checkpoint_to_parquet(
        matches.selectExpr("key", "item", "start - lead AS start").distinct()
    )


def _extract_candidate_spans(
    texts: DataFrame, alignments: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Extract the ``words`` and ``start`` offset of each candidate span for an ``item``.

    Candidates are the aligned span and nearby spans that start and end with a run of the item's
    shingles. Any other span can be trimmed without lowering its similarity.
    """
    shingle_words = config.shingle_words
    candidate_docs = bloom_prefilter(
        texts, alignments, "xxhash64(key)", alignments.count()
    )
    item_shingles = items.selectExpr(
        "item",
        "size(words) AS length",
        f"{_shingle_hashes_sql(shingle_words)} AS wanted",
    )
    aligned = lookup(alignments, item_shingles, "item").join(
        select_with_barrier(candidate_docs, "key", _WORD_HASHES_SQL), "key"
    )
    margin = f"int(ceil(length * {1 / max(config.min_similarity, 0.5) - 1}D))"
    region_start = f"greatest(start - {margin}, 0)"
    columns = ["key", "item", "start", "length", "wanted"]
    region_words = f"slice(words, {region_start} + 1, start + length + {margin} - {region_start}) AS words"
    regions = select_with_barrier(
        aligned, *columns, f"{region_start} AS low", region_words
    )
    match_positions = f"transform({_shingle_hashes_sql(shingle_words)}, (s, at) -> IF(array_contains(wanted, s), at, NULL))"
    regions = select_with_barrier(
        regions, "*", f"array_compact({match_positions}) AS shared"
    )
    regions = select_with_barrier(
        regions.filter(f"size(shared) > 0 OR length < {shingle_words}"),
        "*",
        "filter(shared, (at, n) -> NOT get(shared, n - 1) <=> at - 1) AS opens",
        "filter(shared, (at, n) -> NOT get(shared, n + 1) <=> at + 1) AS closes",
    )
    bounds = f"""array_append(
        flatten(transform(opens, a -> transform(
            filter(closes, b -> 2 * (b - a + 1) >= size(wanted)), b -> array(a, b + {shingle_words})))),
        array(greatest(start, 0) - low, start + length - low))"""
    spans = regions.selectExpr("*", f"explode({bounds}) AS at").selectExpr(
        "key",
        "item",
        "low + at[0] AS start",
        "slice(words, at[0] + 1, at[1] - at[0]) AS words",
    )
    return spans.distinct().withColumn("pair", F.xxhash64("item", "words"))


def _shingle_hashes_sql(shingle_words: int) -> str:
    """Build SQL that hashes each shingle of ``words``; input shorter than a shingle yields one."""
    shingle = ", ".join(f"get(words, i + {offset})" for offset in range(shingle_words))
    starts = f"sequence(0, greatest(size(words) - {shingle_words}, 0))"
    return f"transform({starts}, i -> xxhash64({shingle}))"


def _compute_similarities(
    spans: DataFrame, items: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the weighted Jaccard ``similarity`` of each span-item ``pair``."""
    shingles = f"explode({_shingle_hashes_sql(shingle_words)}) AS shingle"
    shingle_weight = F.expr("1 / (1 + ln(count(DISTINCT item))) AS weight")
    weights = (
        items.selectExpr("item", shingles)
        .groupBy("shingle")
        .agg(shingle_weight)
        .filter("weight < 1")
    )
    pairs = lookup(spans, items.toDF("item", "item_words"), "item")
    unpivoted = pairs.selectExpr(
        "pair", "stack(2, true, words, false, item_words) AS (in_span, words)"
    )
    shingle_counts = (
        unpivoted.selectExpr("pair", "in_span", shingles)
        .groupBy("pair", "shingle")
        .agg(F.expr("count_if(in_span) AS a"), F.expr("count_if(NOT in_span) AS b"))
    )
    weighted = lookup(shingle_counts, weights, "shingle", "left").fillna(
        {"weight": 1.0}
    )
    jaccard = "round(sum(weight * least(a, b)) / sum(weight * greatest(a, b)), 9) AS similarity"
    return weighted.groupBy("pair").agg(F.expr(jaccard))
