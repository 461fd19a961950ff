"""Parse dismissals from SQL insert scripts. The scripts are matched by regex and never executed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfproof.functions.text import literal
from shelfproof.operators.ordering import (
    group_size,
    last_non_null,
    row_number,
    scan_groups,
)
from shelfproof.sources.folders import Folder
from shelfproof.sources.tables import empty_table

# A statement is INSERT INTO <table> VALUES ('<report>',<system>,<copy>),...; with quotes doubled.
# Possessive quantifiers keep matching linear and avoid stack overflows on long statements.
_INSERT_PREFIX = "INSERT INTO "
_INSERT_HEADER_PATTERN = rf"{_INSERT_PREFIX}[\w.]++\s++VALUES\s*+"
_NAME_PATTERN = r"(?:[^']++|'')*+"
_NUMBER_PATTERN = r"\s*+([+-]?[0-9]++)\s*+"
_TUPLE_SUFFIX_PATTERN = rf"'\s*+,{_NUMBER_PATTERN},{_NUMBER_PATTERN}\)"
_TUPLE_PATTERN = rf"\(\s*+'({_NAME_PATTERN}){_TUPLE_SUFFIX_PATTERN}"
_STATEMENT_PATTERN = (
    rf"{_INSERT_HEADER_PATTERN}{_TUPLE_PATTERN}(?:\s*+,\s*+{_TUPLE_PATTERN})*+\s*+;"
)
# A statement fragment that ends inside a quoted name, so it may continue in the next chunk.
_UNCLOSED_QUOTE_PATTERN = rf"\A(?:{_INSERT_HEADER_PATTERN}\(\s*+')?{_NAME_PATTERN}(?:{_TUPLE_SUFFIX_PATTERN}\s*+,\s*+\(\s*+'{_NAME_PATTERN})*+\z"
# Other text matches only up to the next statement, so a malformed post cannot consume later ones.
_OTHER_TEXT_PATTERN = rf"\S(?:(?!{_INSERT_PREFIX}).)*+"
# Script filenames are their write timestamps, to the second, e.g. 20250131235959.sql.
_TIMESTAMP_FILENAME_PATTERN = r"\A(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)\.sql\z"


def read_script_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in ``folder``, split on the insert prefix. Large files span multiple tasks."""
    return spark.read.text(str(folder), lineSep=_INSERT_PREFIX).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_name AS script",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS serial",
        "value",
    )


def read_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``script`` as ``text`` segments, indexed by ``piece_no``, with statements intact.

    A segment is a single chunk unless a quoted name contains the insert prefix.
    """
    if not Folder(spark, folder).names():
        return empty_table(spark, "script STRING, piece_no BIGINT, text STRING")
    has_unclosed_quote = f"concat({literal(_INSERT_PREFIX)}, value) RLIKE {literal(_UNCLOSED_QUOTE_PATTERN)}"
    reversed_chunks = scan_groups(
        read_script_chunks(spark, folder).selectExpr(
            "*", f"IF({has_unclosed_quote}, NULL, serial) AS closing"
        ),
        ["path"],
        [F.desc("block"), F.desc("serial")],
        from_end=row_number(),
        pieces=group_size(),
        closed_by=last_non_null("closing"),
    )
    prefixed_chunk_sql = (
        f"IF(piece_no = 0, value, concat({literal(_INSERT_PREFIX)}, value))"
    )
    return (
        reversed_chunks.withColumn("piece_no", F.expr("pieces - from_end"))
        .groupBy("path", "script", "closed_by")
        .agg(
            F.min("piece_no").alias("piece_no"),
            F.expr(
                f"listagg({prefixed_chunk_sql}) WITHIN GROUP (ORDER BY piece_no) AS text"
            ),
        )
        .drop("path", "closed_by")
    )


def split_statements(scripts: DataFrame) -> DataFrame:
    """Return one row per ``statement``, with its ``tuples`` and a ``valid`` flag.

    ``statement_no`` and ``statement_hash`` remain stable when the script is appended to.
    """
    split_pattern = literal(f"(?s){_STATEMENT_PATTERN}|{_OTHER_TEXT_PATTERN}")
    full_match_pattern = literal(rf"\A{_STATEMENT_PATTERN}\z")
    names_sql, systems_sql, copies_sql = (
        f"regexp_extract_all(statement, {literal(_TUPLE_PATTERN)}, {group})"
        for group in (1, 2, 3)
    )
    ids_fit_bigint = "forall(concat(systems, copies), id -> id IS NOT NULL)"
    return (
        scripts.selectExpr(
            "*",
            f"posexplode(regexp_extract_all(text, {split_pattern}, 0)) AS (place, statement)",
        )
        .selectExpr(
            "*",
            f"{names_sql} AS names",
            f"try_cast({systems_sql} AS ARRAY<BIGINT>) AS systems",
            f"try_cast({copies_sql} AS ARRAY<BIGINT>) AS copies",
        )
        .selectExpr(
            "script",
            "piece_no + place AS statement_no",
            "xxhash64(place, statement) AS statement_hash",
            "statement",
            "arrays_zip(names, systems, copies) AS tuples",
            f"statement RLIKE {full_match_pattern} AND {ids_fit_bigint} AS valid",
        )
    )


def parse_script_entries(statements: DataFrame) -> DataFrame:
    """Explode valid statements into one entry per tuple, using the filename's timestamp if any."""
    timestamp_sql = f"regexp_replace(script, {literal(_TIMESTAMP_FILENAME_PATTERN)}, '$1-$2-$3 $4:$5:$6')"
    entries = statements.filter("valid").selectExpr(
        "script",
        "statement_no",
        "statement_hash",
        f"try_cast({timestamp_sql} AS TIMESTAMP_NTZ) AS stored_at",
        "inline(tuples) AS (report_name, system_id, copy_id)",
    )
    return entries.withColumn(
        "report_name", F.replace("report_name", F.lit("''"), F.lit("'"))
    )
