import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfproof.llm import queries
from shelfproof.llm.corpus import held_out
from shelfproof.llm.hmm import Hmm
from shelfproof.llm.lm_scoring import (
    NUM_SHARED_SYMBOLS,
    Vocabulary,
    fit_baum_welch,
    expected_counts,
    compute_hmm_scores,
    score,
    hash_to_shared_symbols,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_corpus,
    documents,
    in_order,
    split_lowercase_words,
)


def random_hmm(num_states: int, num_symbols: int) -> Hmm:
    dirichlet = np.random.default_rng(1).dirichlet
    return Hmm(
        dirichlet([1] * num_states),
        dirichlet([1] * num_states, num_states),
        dirichlet([1] * num_symbols, num_states).T.copy(),
    )


def test_forward_backward_matches_sum_over_all_paths():
    model = random_hmm(3, 4)
    sequences = [[2, 0], [1], [3, 3, 0, 1, 2], [0, 1]]
    likelihoods = []
    counts = Hmm(*map(np.zeros_like, model))
    for symbols in sequences:
        path_probs = {
            path: model.start[path[0]]
            * math.prod(model.transition[state_pair] for state_pair in pairwise(path))
            * math.prod(model.emission[pair] for pair in zip(symbols, path))
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            counts.start[path[0]] += prob / likelihoods[-1]
            for state_pair in pairwise(path):
                counts.transition[state_pair] += prob / likelihoods[-1]
            for pair in zip(symbols, path):
                counts.emission[pair] += prob / likelihoods[-1]
    batch = np.concatenate(sequences), np.array([len(symbols) for symbols in sequences])
    assert model.log10_likelihoods(*batch) == pytest.approx(np.log10(likelihoods))
    assert np.vstack(model.expected_counts(*batch)) == pytest.approx(np.vstack(counts))


def test_counts_are_exact_and_scores_are_independent_of_broadcast_size(spark):
    rows = generate_corpus(15) + EDGE_CASE_ROWS
    tokenized_docs = [[*split_lowercase_words(text), None] for _, text, _ in rows]
    held_out_mask = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id, _, _ in rows
    ]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out_mask)
        if not is_held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected_rows = [
        (
            row[0],
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),)
        for row, tokens, is_held_out in zip(rows, tokenized_docs, held_out_mask)
    ]
    joined_rows, broadcast_rows = (
        compute_hmm_scores(
            documents(spark, rows), held_out(10), 3, 2, broadcast_size, min_count=2
        ).collect()
        for broadcast_size in (0, 10_000)
    )
    for joined_row, broadcast_row, expected in zip(
        *map(in_order, (joined_rows, broadcast_rows, expected_rows)), strict=True
    ):
        assert (
            joined_row[:6] == pytest.approx(expected) and -math.inf < joined_row[6] < 0
        )
        assert joined_row == pytest.approx(broadcast_row)


def whole(model) -> tuple[Hmm, dict[int, int]]:
    """Collect a sharded model into one HMM and map each tail symbol to its emission row."""
    tail = sorted(model.tail.collect())
    emission = np.vstack([model.head.emission, *(row.emission for row in tail)])
    tail_indices = {
        row.symbol: index for index, row in enumerate(tail, len(model.head.emission))
    }
    return model.head._replace(emission=emission), tail_indices


@pytest.mark.parametrize("min_count", [1, 2])
def test_distributed_counts_and_scores_match_local_computation(spark, min_count):
    rows = generate_corpus(12)
    docs = documents(spark, rows).selectExpr("doc_id", "doc_id < 3 AS held_out", "text")
    vocabulary = Vocabulary.count(docs.where("NOT held_out"), 0, min_count)
    encoded = vocabulary.encode(docs.repartition(5))
    training = encoded._replace(rows=encoded.rows.where("NOT held_out"))
    sharded_model = fit_baum_welch(training, vocabulary, states=3, iterations=1)
    (model, tail_indices), vocab_rows = (
        whole(sharded_model),
        vocabulary.counts.collect(),
    )
    counts = Counter({row.token: row["count"] for row in vocab_rows})
    frequent_tokens = vocabulary.frequent["token"].to_pylist()
    dedicated_symbols = {
        token: symbol
        for symbol, token in enumerate(frequent_tokens, NUM_SHARED_SYMBOLS)
    }
    dedicated_symbols |= {
        row.token: tail_indices[row.symbol] for row in vocab_rows if row.symbol
    }
    assert len(tail_indices) > 50 and set(dedicated_symbols) == {
        token for token, n in counts.items() if n >= min_count
    }
    assert model.emission.sum(axis=0) == pytest.approx(1)

    tokenized_docs = [[*split_lowercase_words(text), ""] for _, text, _ in rows]
    symbol = {
        token: hash_to_shared_symbols(pa.array([token]))[0]
        for token in set().union(*tokenized_docs)
    } | dedicated_symbols
    training_symbols = np.array(
        [[symbol[token] for token in tokens] for tokens in tokenized_docs[3:]]
    )
    local_counts = model.expected_counts(
        training_symbols.ravel(), np.full(*training_symbols.shape)
    )
    distributed_counts, _ = whole(expected_counts(training, sharded_model))
    assert np.allclose(
        np.vstack(distributed_counts), np.vstack(local_counts), atol=1e-3
    )

    symbol_totals = Counter(dict.fromkeys(range(NUM_SHARED_SYMBOLS), 0.1))
    for token, n in counts.items():
        symbol_totals[symbol[token]] += n + 0.1
    for row in score(encoded, vocabulary, sharded_model).collect():
        state_probs, log_likelihood = model.start, 0
        for token in tokenized_docs[row.doc_id]:
            token_prob = (counts[token] + 0.1) / symbol_totals[symbol[token]]
            state_probs = (
                state_probs * model.emission[symbol[token]] * token_prob
            ) @ model.transition
            (
                state_probs,
                log_likelihood,
            ) = state_probs / state_probs.sum(), log_likelihood + math.log10(
                state_probs.sum()
            )
        assert row.score == pytest.approx(log_likelihood)


def test_hmm_outperforms_unigram_baseline_on_held_out_text(spark, sample):
    scores = queries.markov_scores(spark, sample).where("held_out").toPandas()
    assert (scores.score - scores.base_score).sum() / scores.n_tokens.sum() > 0.25
    assert (scores.score > scores.base_score).mean() > 0.95


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = compute_hmm_scores(
        documents(spark, [(1, "a b", None)]), F.lit(True), iterations=1
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, pytest.approx(0))
    assert row.score == pytest.approx(-3 * math.log10(1024))
    assert compute_hmm_scores(
        documents(spark, []), held_out(10), iterations=1
    ).isEmpty()
