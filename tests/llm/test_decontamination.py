"""Decontamination tests. All benchmark items defined here are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from shelfproof.llm import queries
from shelfproof.llm.decontamination import (
    MatchConfig,
    find_benchmark_spans,
    detect_contamination,
    decontaminate,
    plan_windows,
)
from shelfproof.llm.screening import bloom_prefilter
from shelfproof.llm.window_simhash import (
    explode_hamming_blocks,
    compute_window_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_corpus,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_dataframe, stored


def benchmark(spark, items):
    return with_conflicting_columns(
        create_dataframe(spark, "item_id BIGINT, text STRING", items)
    )


def terms(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.upper())


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def shingles(text: str) -> list[tuple]:
    words = terms(text)
    return list(zip(*(words[offset:] for offset in range(5))))


def brute_force_matches(texts: dict, items: dict) -> dict[tuple, float]:
    """Return the maximum span similarity for each (document, item) pair that scores at least 0.8."""
    counts = {item_id: Counter(shingles(text)) for item_id, text in items.items()}
    inverted_index = defaultdict(set)
    best_scores = {}
    for item_id, item_shingles in counts.items():
        for shingle in item_shingles:
            inverted_index[shingle].add(item_id)
    weights = defaultdict(
        lambda: 1,
        {
            shingle: 1 / (1 + math.log(len(ids)))
            for shingle, ids in inverted_index.items()
        },
    )
    for doc_id, doc_shingles in (
        (doc_id, shingles(text)) for doc_id, text in texts.items()
    ):
        for item_id in {
            item_id
            for shingle in doc_shingles
            for item_id in inverted_index.get(shingle, ())
        }:
            item_weight = sum(
                n * weights[shingle] for shingle, n in counts[item_id].items()
            )
            for start in range(len(doc_shingles)):
                remaining = counts[item_id].copy()
                shared_weight = 0
                extra_weight = 0
                for shingle in doc_shingles[
                    start : start + 2 * counts[item_id].total()
                ]:
                    remaining[shingle] -= 1
                    shared_weight += weights[shingle] * (remaining[shingle] >= 0)
                    extra_weight += weights[shingle] * (remaining[shingle] < 0)
                    if (
                        similarity := round(
                            shared_weight / (item_weight + extra_weight), 9
                        )
                    ) >= 0.8:
                        best_scores[doc_id, item_id] = max(
                            similarity, best_scores.get((doc_id, item_id), 0)
                        )
                    if extra_weight > item_weight / 4 + 1:
                        break
    return best_scores


def generate_mutated_texts(n_items: int, texts_per_item: int) -> tuple[dict, dict]:
    """Return ``(texts, items)``, where each text embeds a mutated benchmark item.

    Items are mutated by substituting, inserting or deleting words, or by truncation.
    """
    rng, texts = random.Random(0), {}
    items = {
        n: generate_text(f"item {n}", rng.randrange(14, 130), "south")
        for n in range(n_items)
    }
    for words in (
        text.split() for text in items.values() for _ in range(texts_per_item)
    ):
        for _ in range(1 + rng.randrange(1 + len(words) // 45)):
            start = rng.randrange(len(words))
            length = rng.randrange(1, 4)
            edit_spans = [
                (start, start + length),
                (start, start),
                (0, length),
                (len(words) - length, len(words)),
            ]
            words[slice(*rng.choice(edit_spans))] = generate_text(
                rng.random(), rng.randrange(3)
            ).split()
        prefix, suffix = (
            generate_text(rng.random(), rng.randrange(20), "south") for _ in range(2)
        )
        texts[len(texts)] = " ".join([prefix, *words, suffix])
    return texts, items


def collect_best_matches(
    spark, texts: dict, items: dict, config=MatchConfig()
) -> dict[tuple, float]:
    docs = documents(spark, [(*row, None) for row in texts.items()])
    matches = find_benchmark_spans(docs, benchmark(spark, items.items()), config)
    best_scores = matches.groupBy("key.doc_id", "item_id").max("similarity")
    return {
        (doc_id, item_id): similarity
        for doc_id, item_id, similarity in best_scores.collect()
    }


def test_window_fingerprints_are_bitwise_majorities(spark):
    rng = random.Random(0)
    sizes = [1, 2, 7, 8, 30, 96]
    hashed_texts = [
        [to_signed_int64(rng.getrandbits(64)) for _ in range(n)]
        for n in (0, 1, 8, 45, 200)
    ]
    hashed_texts += [[-1] * 101 + [0] * 99 + [-1] * 60]

    def compute_bitwise_majority(hashes):
        bit_counts = (
            sum(word_hash >> bit & 1 for word_hash in hashes) for bit in range(64)
        )
        return to_signed_int64(
            sum((2 * ones > len(hashes)) << bit for bit, ones in enumerate(bit_counts))
        )

    df = spark.createDataFrame(
        list(enumerate(hashed_texts)), "id INT, words ARRAY<BIGINT>"
    )
    assert_rows_equal(
        compute_window_fingerprints(df, sizes),
        [
            (
                doc_id,
                start,
                size,
                compute_bitwise_majority(hashes[start : start + size]),
            )
            for doc_id, hashes in enumerate(hashed_texts)
            for size in sizes
            for start in range(len(hashes) - size + 1)
        ],
    )


@pytest.mark.parametrize("radius", [0, 3, 5])
def test_fingerprints_within_hamming_radius_share_a_block(spark, radius):
    rng = random.Random(0)
    original = 0x9E3779B97F4A7C15
    flip_masks = [
        0,
        *(sum(1 << bit for bit in rng.sample(range(64), radius)) for _ in range(3000)),
    ]
    rows = [
        (window_id, 9, to_signed_int64(original ^ mask))
        for window_id, mask in enumerate([*flip_masks, 2**64 - 1])
    ]
    windows = create_dataframe(
        spark, "id BIGINT, size BIGINT, fingerprint BIGINT", rows
    )
    index = explode_hamming_blocks(
        windows.filter("id = 0"), radius, with_neighbours=True
    )
    matched_ids = (
        explode_hamming_blocks(windows, radius)
        .join(index, "block", "left_semi")
        .select("id")
        .distinct()
    )
    assert_rows_equal(
        matched_ids, [(window_id,) for window_id in range(len(flip_masks))]
    )


def test_prefilter_has_few_false_positives_on_large_index(spark):
    def generate_windows(first_id: int, count: int):
        ids = spark.range(first_id, first_id + count)
        return ids.selectExpr("16 AS size", "xxhash64(id) AS fingerprint")

    index = explode_hamming_blocks(
        generate_windows(-20_000, 20_000), 3, with_neighbours=True
    )
    candidates = bloom_prefilter(
        explode_hamming_blocks(generate_windows(-50, 100_050), 3),
        index,
        "block",
        index.count(),
    )
    assert 2 * 50 <= candidates.count() < 2 * 50 + 100


def test_every_intact_item_span_contains_an_indexed_window(spark):
    lengths = spark.range(1, 400).selectExpr("int(id) AS length")
    for row in plan_windows(lengths, MatchConfig()).collect():
        assert 2 / 3 * row.pairs < row.full <= row.pairs
        for span_start in range(row.pairs - row.intact + 1):
            window_starts = range(span_start, span_start + row.intact - row.short + 1)
            assert any((start + 1) % row.spacing == 0 for start in window_starts)
    assert (
        plan_windows(lengths, MatchConfig(size_bits=None))
        .filter("full != pairs")
        .isEmpty()
    )


def test_fuzzy_matches_equal_brute_force_and_ignore_unrelated_items(spark):
    texts, items = generate_mutated_texts(40, 10)
    expected = brute_force_matches(texts, items)
    assert (
        200 < len(expected) < len(texts)
        and collect_best_matches(spark, texts, items) == expected
    )
    unrelated_items = {
        -1: "five words of another kind",
        -2: generate_text("other", 700, "east"),
    }
    assert collect_best_matches(spark, texts, items | unrelated_items) == expected


def test_finds_spans_at_any_offset_with_exact_similarity(spark):
    items = {n: generate_text(f"item {n}", n, "south") for n in (14, 23, 40, 150)}
    items[41] = " ".join(
        [*items[150].split()[:20], generate_text("ending", 21, "south")]
    )
    rows, expected = generate_corpus(4), []
    for item_id, text in items.items():
        for offset in range(5):
            rows.append(
                (
                    len(rows),
                    f"{generate_text(offset, offset)} {text.upper()} {generate_text(0, offset)}",
                    None,
                )
            )
            expected.append((rows[-1][0], item_id, offset, item_id, 1.0))
    edited_words = items[150].split()
    edited_words[10] = edited_words[140] = "changed"
    shuffled_text = " ".join(random.Random(0).sample(items[14].split(), 14))
    rows.append(
        (
            100,
            " ".join([generate_text(1, 30), *edited_words, generate_text(2, 30)]),
            None,
        )
    )
    rows += [(101, " ".join(edited_words[:90]), None), (102, shuffled_text, None)]

    (similarity,) = brute_force_matches({100: rows[-3][1]}, items).values()
    expected.append((100, 150, 41, 139, similarity))
    exact_size_config = MatchConfig(size_bits=None)
    actual = find_benchmark_spans(
        documents(spark, rows), benchmark(spark, items.items()), exact_size_config
    )
    assert_rows_equal(actual.selectExpr("key.doc_id", "* EXCEPT (key)"), expected)


def test_handles_edge_case_documents_and_items(spark):
    item_text = "Straße 7, zhi fy ba"
    items = benchmark(
        spark,
        [
            (2, item_text),
            (2, item_text),
            (1, item_text),
            (3, None),
            (4, "?"),
            (None, "lone"),
        ],
    )
    contaminated_rows = [
        (None, item_text.upper(), None),
        (9011, f"{EDGE_CASE_ROWS[7][1]} lone", None),
    ] * 2
    docs = documents(spark, EDGE_CASE_ROWS + contaminated_rows)
    expected_clean = [(doc_id, False, 0, None, None) for doc_id, _, _ in EDGE_CASE_ROWS]
    expected_contaminated = [(None, True, 2, 1, 1.0), (9011, True, 1, None, 1.0)] * 2
    assert_rows_equal(
        detect_contamination(docs, items), expected_clean + expected_contaminated
    )
    assert_rows_equal(
        decontaminate(docs, items), documents(spark, EDGE_CASE_ROWS).collect()
    )


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert detect_contamination(
        documents(spark, []), benchmark(spark, [(1, "a b")])
    ).isEmpty()
    assert (
        decontaminate(
            documents(spark, generate_corpus(1)), benchmark(spark, [])
        ).count()
        == 3
    )


def test_sample_corpus_matches_substring_search(spark, sample):
    items, texts = (
        {
            row[id_col]: f" {' '.join(terms(row['text']))} "
            for row in stored(sample, table_name)
        }
        for table_name, id_col in (("benchmark", "item_id"), ("documents", "doc_id"))
    )
    expected = [
        (doc_id, sum(item in text for item in items.values()))
        for doc_id, text in texts.items()
    ]
    assert sum(n for _, n in expected) > 10
    assert_rows_equal(
        queries.benchmark_contamination(spark, sample).select("doc_id", "n_items"),
        expected,
    )
