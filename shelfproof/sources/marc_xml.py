"""Parse MARC XML into nested columns.

This is the only audit step that runs Python on executors, because Spark's XML functions either
fail the job on a malformed record or silently accept part of it. Input is passed in Arrow batches,
and all downstream processing uses Spark SQL.
"""

import sys
from collections.abc import Collection, Iterator
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RECORD_SCHEMA = """fault STRING, leaders ARRAY<STRING>,
    controlfields ARRAY<STRUCT<tag: STRING, content: STRING>>,
    datafields ARRAY<STRUCT<field_no: BIGINT, tag: STRING, ind1: STRING, ind2: STRING,
                            subfields: ARRAY<STRUCT<code: STRING, content: STRING>>>>"""


def parse_marc(bibs: DataFrame, tags: Collection[str] | None = None) -> DataFrame:
    """Replace the ``marc`` column with parsed ``leaders``, ``controlfields`` and ``datafields``.

    If ``tags`` is given, only those fields are returned. For unparseable records, all three columns
    are null and ``fault`` is ``missing`` or ``ill_formed``. A DOCTYPE counts as ill-formed.
    """
    record_schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_type = to_arrow_type(record_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("marc").to_pylist()
            records = pa.array(
                (_parse_record(text, tags) for text in texts), arrow_type
            )
            passthrough = batch.drop_columns("marc")
            yield pa.record_batch(
                [*passthrough.columns, *records.flatten()],
                [*passthrough.schema.names, *record_schema.names],
            )

    parallelism = bibs.sparkSession.sparkContext.defaultParallelism
    if bibs.rdd.getNumPartitions() < parallelism // 2:
        bibs = bibs.repartition(parallelism)
    return bibs.mapInArrow(
        parse_batches, StructType([*bibs.drop("marc").schema, *record_schema])
    )


def _parse_record(text: str | None, tags: Collection[str] | None) -> tuple:
    if not text:
        return "missing", None, None, None
    try:
        if "<!DOCTYPE" in text:
            _reject_doctype(text)
        root = ElementTree.fromstring(text)
    except (ElementTree.ParseError, expat.ExpatError):
        return "ill_formed", None, None, None
    leaders = []
    controlfields = []
    datafields = []
    field_no = 0
    for element in root:
        name = _local_name(element)
        tag = element.get("tag")
        is_selected = tags is None or tag in tags
        if name == "datafield":
            field_no += 1
            if is_selected:
                subfields = [
                    (s.get("code"), _element_text(s))
                    for s in element
                    if _local_name(s) == "subfield"
                ]
                indicators = element.get("ind1"), element.get("ind2")
                datafields.append((field_no, tag, *indicators, subfields))
        elif name == "controlfield" and is_selected:
            controlfields.append((tag, _element_text(element)))
        elif name == "leader":
            leaders.append(_element_text(element))
    return None, leaders, controlfields, datafields


def _reject_doctype(text: str) -> None:
    """Raise on an actual DOCTYPE declaration, before any entities it defines are expanded."""

    def raise_on_doctype(*args):
        raise expat.ExpatError("document type declaration")

    parser = expat.ParserCreate()
    parser.StartDoctypeDeclHandler = raise_on_doctype
    parser.Parse(text, True)


def _local_name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def _element_text(element: ElementTree.Element) -> str:
    return "".join(element.itertext()) if len(element) else element.text or ""
