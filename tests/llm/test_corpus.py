import pyarrow as pa

from shelfproof.llm.corpus import TEXT_SPARK_CONF, configure_session
from shelfproof.llm.packing import chunk_documents
from shelfproof.session import SKEW_SETTINGS


def test_arrow_batches_are_size_limited_without_splitting_oversized_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"texts": [len(batch)], "size": [batch.nbytes]})

    session = spark.newSession()
    configure_session(session)
    length_expr = "IF(id < 200, 100000, 9000000)"
    texts = session.range(0, 201, 1, 1).selectExpr(
        f"repeat('x', {length_expr}) AS text"
    )
    *regular_batches, last_batch = texts.mapInArrow(
        measure_batches, "texts BIGINT, size BIGINT"
    ).collect()
    assert sum(batch.texts for batch in regular_batches) + last_batch.texts == 201
    assert (
        max(batch.size for batch in regular_batches)
        < 4_500_000
        < 9_000_000
        < last_batch.size
    )


def test_operator_configures_input_session_and_preserves_overrides(spark):
    session = spark.newSession()
    overrides = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    for name in SKEW_SETTINGS:
        session.conf.unset(name)
    for name, value in overrides.items():
        session.conf.set(name, value)
    chunk_documents(session.sql("SELECT 1 AS doc_id, 'a' AS text"), 8, end_id=0)
    expected = SKEW_SETTINGS | TEXT_SPARK_CONF | overrides
    assert {name: session.conf.get(name) for name in expected} == expected
