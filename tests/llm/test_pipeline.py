import pyarrow.parquet as pq

import corpus_pipeline
from shelfproof.llm.corpus import SCHEMAS
from shelfproof.operators.lineage import checkpoint_to_parquet
from shelfproof.sources.tables import table_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_corpus,
    documents,
    unpack_token_ids,
    reference_token_ids,
    generate_text,
)
from tests.support import arrow_table, assert_rows_equal, to_multiset

BENCHMARK_ITEM = generate_text("item", 20)


def write_tables(data_dir, **tables) -> str:
    for name, rows in tables.items():
        pq.write_table(arrow_table(SCHEMAS[name], rows), table_path(data_dir, name))
    return str(data_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    clean_rows = (
        generate_corpus(15)
        + EDGE_CASE_ROWS[-5:]
        + [(800, generate_text("long", 3000), "north")]
    )
    rejected_by_stage = {
        "language_id": [*EDGE_CASE_ROWS[:3], (700, "12 34 " * 30, "north")],
        "quality_rules": [
            (701, "ka ti", "north"),
            (702, generate_text(1).replace(" ", " | "), "north"),
        ],
        "near_dedup": [
            (703, clean_rows[0][1].replace(" ", "\n", 3), "north"),
            clean_rows[1],
        ],
        "decontamination": [
            (
                704,
                f"{generate_text('before')} {BENCHMARK_ITEM} {generate_text('after')}",
                "north",
            )
        ],
    }
    data_dir = write_tables(tmp_path, benchmark=[(1, BENCHMARK_ITEM)])
    docs = documents(spark, sum(rejected_by_stage.values(), clean_rows))
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = checkpoint_to_parquet(stage(spark, docs, data_dir))
        del rejected_by_stage[name]
        assert_rows_equal(
            docs,
            documents(spark, sum(rejected_by_stage.values(), clean_rows)).collect(),
        )
    chunks = packing_stage(spark, docs, data_dir).collect()
    encoded = [
        (doc_id, [*reference_token_ids(text), 0]) for doc_id, text, _ in clean_rows
    ]
    assert to_multiset(
        (row.doc_id, *unpack_token_ids(row.ids)) for row in chunks
    ) == to_multiset(
        (doc_id, *ids[start : start + 2048])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 2048)
    )


def test_pipeline_handles_long_and_edge_case_texts(spark, tmp_path):
    mixed_row = (
        801,
        f"{generate_text('strange', 300)} {EDGE_CASE_ROWS[6][1]}",
        "north",
    )
    rows = [*generate_corpus(15), *EDGE_CASE_ROWS, mixed_row]
    data_dir = write_tables(tmp_path, documents=rows, benchmark=[(1, BENCHMARK_ITEM)])
    token_counts = dict(
        corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("length").collect()
    )
    for doc_id, text, _ in [*generate_corpus(15), *EDGE_CASE_ROWS[6:8], mixed_row]:
        assert token_counts[doc_id] == len(reference_token_ids(text)) + 1
    assert token_counts.keys().isdisjoint([*range(9001, 9007), 9009])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_tables(tmp_path, documents=[], benchmark=[(1, BENCHMARK_ITEM)])
    )
    assert packed_df.isEmpty() and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        packed_df.columns
    )
