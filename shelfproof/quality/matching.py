"""Match bibs that describe the same work, without generating all pairs within a match group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfproof.catalog import Catalog
from shelfproof.functions.text import literal, is_in
from shelfproof.operators.graph import connected_components
from shelfproof.operators.joins import semi_join, lookup
from shelfproof.operators.lineage import checkpoint_to_parquet
from shelfproof.quality.records import explode_subfields
from shelfproof.sources.marc_xml import parse_marc

# Maps each report to the bib format expected for the copies it flags.
EXPECTED_FORMATS = {
    "large_print_item_on_other_bib": "lpbook",
    "other_item_on_large_print_bib": "book",
    "other_item_on_audio_bib": "book",
    "ebook_bib_with_items": "book",
    "audio_item_on_other_bib": "cdaudiobook",
    "eaudio_bib_with_items": "cdaudiobook",
}


def extract_isbns(bibs_df: DataFrame) -> DataFrame:
    """Extract each bib's ISBNs, stripping hyphens and trailing qualifiers."""
    subfields_df = explode_subfields(
        parse_marc(bibs_df.select("bib_id", "marc"), tags={"020"})
    ).filter("code = 'a'")
    isbn_sql = "upper(replace(regexp_extract(content, '^ *([0-9xX-]*)', 1), '-', ''))"
    return subfields_df.selectExpr("bib_id", f"{isbn_sql} AS isbn").filter(
        "length(isbn) IN (10, 13)"
    )


def group_bibs_by_isbn(bibs_df: DataFrame) -> DataFrame:
    """Group bibs linked transitively by shared ISBNs, adding each group's lowest ID and size."""
    isbns_df = checkpoint_to_parquet(extract_isbns(bibs_df))
    id_bounds_df = isbns_df.groupBy("isbn").agg(
        F.min("bib_id").alias("b"), F.max("bib_id").alias("last")
    )
    edges_df = lookup(isbns_df, id_bounds_df.filter("b < last"), "isbn").selectExpr(
        "bib_id AS a", "b"
    )
    components_df = connected_components(edges_df).toDF("bib_id", "group_id")
    group_sizes_df = components_df.groupBy("group_id").agg(
        F.count("*").alias("group_size")
    )
    return lookup(components_df, group_sizes_df, "group_id")


def extract_work_keys(bibs_df: DataFrame) -> DataFrame:
    """Extract lowercase alphanumeric ``title`` and ``author`` keys for each bib with a title."""

    def normalize_first_subfield_a(tag: str) -> str:
        subfields_sql = (
            f"flatten(filter(datafields, field -> field.tag = '{tag}').subfields)"
        )
        content_sql = f"coalesce(get(filter({subfields_sql}, part -> part.code = 'a'), 0).content, '')"
        return f"regexp_replace(lower({content_sql}), r'[^\\p{{L}}\\p{{Nd}}]+', '')"

    records_df = parse_marc(
        bibs_df.select("bib_id", "bib_deleted", "marc"), tags={"100", "245"}
    )
    return records_df.selectExpr(
        "bib_id",
        "bib_deleted",
        f"{normalize_first_subfield_a('245')} AS title",
        f"{normalize_first_subfield_a('100')} AS author",
    ).filter("title != ''")


def suggest_target_bibs(findings_df: DataFrame, catalog: Catalog) -> DataFrame:
    """For each finding, suggest another live bib of the same work in the copy's expected format.

    Candidates are aggregated per work and format to a count and the two lowest IDs. The second ID
    is used when the first is the finding's current bib.
    """
    format_map_args = ", ".join(
        f"{literal(report)}, {literal(fmt)}" for report, fmt in EXPECTED_FORMATS.items()
    )
    misplaced_df = findings_df.filter(
        is_in("report_name", EXPECTED_FORMATS)
    ).selectExpr(
        "report_name",
        "copy_id",
        "bib_id",
        f"map({format_map_args})[report_name] AS wanted_format",
    )
    misplaced_df = checkpoint_to_parquet(misplaced_df)
    match_keys = ["title", "author", "wanted_format"]
    formats_df = catalog.format_rows.filter(
        is_in("format", sorted(set(EXPECTED_FORMATS.values())))
    )
    required_ids_df = misplaced_df.select("bib_id").union(formats_df.select("bib_id"))
    work_keys_df = checkpoint_to_parquet(
        extract_work_keys(
            semi_join(catalog.bibs, required_ids_df, required_ids_df.count())
        )
    )
    candidates_df = work_keys_df.filter("NOT bib_deleted AND bib_id > 0").join(
        formats_df.distinct().withColumnRenamed("format", "wanted_format"), "bib_id"
    )
    candidate_stats_df = candidates_df.groupBy(*match_keys).agg(
        F.expr("count(*) AS homes"), F.expr("min(bib_id) AS first")
    )
    top_candidates_df = (
        lookup(candidates_df, candidate_stats_df, match_keys)
        .groupBy(*match_keys, "homes", "first")
        .agg(F.expr("min(nullif(bib_id, first)) AS second"))
    )
    self_matches_df = candidates_df.selectExpr("bib_id", "wanted_format", "1 AS own")
    matched_df = lookup(
        lookup(misplaced_df, work_keys_df, "bib_id"), top_candidates_df, match_keys
    )
    return (
        lookup(matched_df, self_matches_df, ["bib_id", "wanted_format"], "left")
        .selectExpr(
            *misplaced_df.columns,
            "IF(first = bib_id, second, first) AS target_bib_id",
            "homes - coalesce(own, 0) AS candidates",
        )
        .filter("candidates > 0")
    )
