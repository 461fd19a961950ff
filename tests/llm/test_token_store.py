import zlib
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfproof.llm import dac, queries
from shelfproof.llm.token_store import TokenStore
from shelfproof.llm.tokens import DEFAULT_TOKENIZER, Encoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_corpus,
    documents,
    unpack_token_ids,
    reference_token_ids,
    tokenizer_path,
)
from tests.support import assert_rows_equal, to_multiset, create_dataframe, stored

FRAGMENTS = [*"aZéİß1.,!'&<|> \t\n\xa0\x1ć 😀", "'s", "word", "<|endoftext|>"]


def encode_in_memory(ids) -> bytes:
    return b"".join(dac.encode(np.zeros(0, dac.DOCUMENT), np.array(ids, np.uint32)))


@pytest.mark.parametrize(
    "name, by_piece", [(DEFAULT_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_piece):
    encoder = Encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))
    assert encoder.by_piece == by_piece

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
        )
    )
    def assert_ids_match(texts):
        ids, lengths = encoder.encode(pa.array(texts, pa.string()), end_id=1)
        expected = [[*reference_token_ids(text, name), 1] for text in texts]
        assert lengths.tolist() == list(map(len, expected)) and ids.tolist() == sum(
            expected, []
        )

    assert_ids_match()


@settings(max_examples=60, deadline=None, database=None)
@given(st.integers(0, 2000), st.integers(0, 32), st.integers(0, 99))
def test_dac_round_trips_arbitrary_id_ranges(size, bits, seed):
    rng = np.random.default_rng(seed)
    ids = rng.integers(0, 2**bits, size) >> rng.integers(0, bits + 1, size)
    dac_file = dac.DacFile(pa.BufferReader(encode_in_memory(ids)))
    assert dac_file.ids(0, size).tolist() == ids.tolist()
    for start, stop in np.sort(rng.integers(0, size + 1, (20, 2))).tolist():
        assert dac_file.ids(start, stop).tolist() == ids[start:stop].tolist()


def test_dac_reads_few_bytes_per_lookup_and_compresses_small_ids():
    ids = np.minimum(np.random.default_rng(0).zipf(1.3, 200_000), 2**20)
    encoded = encode_in_memory(ids)
    source = Mock(wraps=pa.BufferReader(encoded))
    dac_file = dac.DacFile(source)
    position = int(np.flatnonzero(ids == 2**20)[-1])
    source.reset_mock()
    assert (
        dac_file.ids(position, position + 1).tolist() == [2**20]
        and len(dac_file.widths) > 2
    )
    assert sum(call.args[0] for call in source.read_at.call_args_list) < 100 * len(
        dac_file.widths
    )
    assert len(encoded) < 1.1 * len(ids)
    with pytest.raises(EOFError):
        dac.DacFile(pa.BufferReader(encoded[:-1])).ids(0, len(ids))


def test_store_round_trips_documents_and_tokens_in_doc_id_order(spark, tmp_path):
    rows = EDGE_CASE_ROWS + generate_corpus(20)
    store_dir = tmp_path / "token ids é"
    store = TokenStore(spark, store_dir).write(
        documents(spark, rows), end_id=1, file_tokens=1000
    )
    assert store.manifest().count() > 8
    # Simulate an orphaned partial file left by a task that failed mid-write.
    (store_dir / "ids" / "000000-000000000000-lost.dac").write_bytes(b"DACIDS")
    actual = sorted(
        TokenStore(spark, store_dir).documents().collect(), key=lambda row: row.start
    )
    expected = [(doc_id, (*reference_token_ids(text), 1)) for doc_id, text, _ in rows]
    assert to_multiset(
        (row.doc_id, tuple(unpack_token_ids(row.ids))) for row in actual
    ) == to_multiset(expected)
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(k for k, _ in expected if k is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    ids = [token for row in actual for token in unpack_token_ids(row.ids)]
    positions = [*range(0, len(ids), 997), len(ids) - 1, 0]
    positions_df = create_dataframe(
        spark, "position BIGINT", [(pos,) for pos in [*positions, -1, len(ids), None]]
    )
    assert_rows_equal(
        store.tokens_at(positions_df), [(pos, ids[pos]) for pos in positions]
    )
    with pytest.raises(FileExistsError):
        store.write(documents(spark, []), end_id=1)


def test_empty_corpus_writes_empty_store(spark, tmp_path):
    assert (
        TokenStore(spark, tmp_path)
        .write(documents(spark, []), end_id=1)
        .documents()
        .isEmpty()
    )


def test_checksums_match_reference_tokenizer(spark, sample):
    expected, start = [], 0
    for row in sorted(stored(sample, "documents"), key=lambda row: row["doc_id"]):
        ids = np.array([*reference_token_ids(row["text"]), 1], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(queries.addressable_token_ids(spark, sample), expected)
