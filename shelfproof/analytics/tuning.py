"""Vocabulary tuning: match statistics for existing keywords and discovery of missing ones."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfproof.catalog import Catalog
from shelfproof.functions.keywords import FIELD_TEXT, CueMasks, Keywords
from shelfproof.functions.text import string_array, literal, is_in
from shelfproof.operators.holdings import live_call_numbers, single_format_copies
from shelfproof.operators.joins import lookup
from shelfproof.operators.lineage import checkpoint_to_parquet
from shelfproof.operators.suppression import mark_suppressed
from shelfproof.plans.audit import Audit
from shelfproof.plans.rules import Rule
from shelfproof.plans.vocabulary import STANDARD_VOCABULARY, Vocabulary

ITEM_FIELDS = ("label", "location", "modifier")
ITEM_CUES = (
    "dvd_cue",
    "vhs_cue",
    "video_cue",
    "music_cue",
    "large_print_cue",
    "audio_cue",
)

_FIELD_STACK_ARGS = ", ".join(
    f"'{field}', {FIELD_TEXT[field]}" for field in ITEM_FIELDS
)
_UNPIVOT_FIELDS_SQL = (
    f"stack({len(ITEM_FIELDS)}, {_FIELD_STACK_ARGS}) AS (field_name, text)"
)


def get_cue_keywords(vocabulary: Vocabulary = STANDARD_VOCABULARY) -> list[str]:
    """Return the sorted, distinct keywords used by the item cues."""
    groups = [
        group
        for name in ITEM_CUES
        for group in getattr(vocabulary, name).fields.values()
    ]
    return sorted(
        {
            word
            for group in groups
            for word in group.anywhere + group.leading + group.words
        }
    )


def compute_cue_flags(
    catalog: Catalog, vocabulary: Vocabulary = STANDARD_VOCABULARY
) -> DataFrame:
    """Flag the cues each live copy matches, with null where missing text makes a match unknown."""
    cues = {name: getattr(vocabulary, name) for name in ITEM_CUES}
    masks = CueMasks(cues.values())
    copies, labels, locations = (
        df.selectExpr("*", f"{masks.mask(field)} AS {field}_cues")
        for df, field in [
            (catalog.live_copies, "modifier"),
            (catalog.call_numbers, "label"),
            (catalog.locations, "location"),
        ]
    )
    return lookup(
        lookup(copies, labels, "call_number"), locations, "location"
    ).selectExpr(
        "copy_id",
        *(f"{masks.test(cue)} AS {name}" for name, cue in cues.items()),
        f"{is_in('circ_modifier', vocabulary.audio_modifiers)} AS audio_modifier",
    )


def count_keyword_hits(catalog: Catalog, keywords: Sequence[str]) -> DataFrame:
    """Count copies matching each keyword per field, as a substring, word prefix and whole word."""
    copies = lookup(catalog.live_copies, live_call_numbers(catalog), "call_number")
    # Most texts contain no keyword and the rest repeat, so filtering and grouping first leaves few
    # rows for the per-keyword checks.
    text_counts = (
        lookup(copies, catalog.locations, "location")
        .selectExpr(_UNPIVOT_FIELDS_SQL)
        .filter(Keywords(tuple(keywords)).found_in("text"))
        .groupBy("field_name", "text")
        .count()
    )
    matches_sql = ", ".join(
        f"""IF({Keywords((keyword,)).found_in("text")}, struct(
                {literal(keyword)} AS keyword,
                {Keywords(leading=(keyword,)).found_in("text")} AS at_start,
                {Keywords(words=(keyword,)).found_in("text")} AS as_word), NULL)"""
        for keyword in keywords
    )
    hit_counts = (
        text_counts.selectExpr(
            "field_name", "count", f"inline(array_compact(array({matches_sql})))"
        )
        .groupBy("field_name", "keyword")
        .agg(
            F.expr("sum(count) AS hits"),
            F.expr("sum(IF(at_start, count, 0)) AS start_hits"),
            F.expr("sum(IF(as_word, count, 0)) AS word_hits"),
        )
    )
    grid = catalog.spark.sql(
        f"SELECT explode({string_array(ITEM_FIELDS)}) AS field_name"
    )
    grid = grid.selectExpr(
        "field_name", f"explode({string_array(keywords)}) AS keyword"
    )
    return grid.join(hit_counts, ["field_name", "keyword"], "left").fillna(0)


def compare_rules(
    catalog: Catalog, ignore_list: DataFrame, baseline: Rule, candidate: Rule
) -> DataFrame:
    """Return the copies that ``candidate`` adds or drops relative to ``baseline``, in one pass."""
    rules = [replace(baseline, name="dropped"), replace(candidate, name="added")]
    changed = (
        Audit(catalog, ignore_list, rules)
        .flagged()
        .groupBy("copy_id", "system_id", "bib_id")
        .agg(F.expr("count(*) AS rules"), F.expr("any(report_name = 'added') AS added"))
        .filter("rules = 1")
        .withColumn("report_name", F.lit(baseline.name))
    )
    return mark_suppressed(changed, ignore_list).selectExpr(
        "copy_id",
        "system_id",
        "bib_id",
        "IF(added, 'added', 'dropped') AS outcome",
        "suppressed",
    )


def find_frequent_prefixes(catalog: Catalog, min_percent: int = 1) -> DataFrame:
    """Find label prefixes (first words) used by at least ``min_percent`` of a system's copies."""
    word_pattern = literal(r"[^ \t\r\n]+")
    prefixes = live_call_numbers(catalog).selectExpr(
        "call_number",
        f"lower(regexp_extract(call_number_label, {word_pattern}, 0)) AS prefix",
    )
    copies = lookup(catalog.live_copies, prefixes.filter("prefix != ''"), "call_number")
    counts = catalog.with_system(copies).groupBy("system_id", "prefix").count()
    totals = counts.groupBy("system_id").agg(F.sum("count").alias("system_copies"))
    return (
        lookup(counts, totals, "system_id")
        .filter(f"100 * count >= {int(min_percent)} * system_copies")
        .selectExpr("system_id", "prefix", "count AS copies", "system_copies")
    )


def mine_format_association_rules(
    catalog: Catalog,
    min_copies: int = 5,
    min_confidence: float = 0.5,
    default_format: str = "book",
) -> DataFrame:
    """Mine association rules from a token in a field to a format other than ``default_format``."""
    copies = lookup(
        single_format_copies(catalog), catalog.locations, "location", "left"
    )
    # Add one empty sentinel token per copy to compute format totals in the same pass.
    words_sql = "array_distinct(regexp_extract_all(coalesce(text, ''), '[a-z]+', 0))"
    tokens_sql = f"concat({words_sql}, IF(field_name = 'label', array(''), array()))"
    counts = checkpoint_to_parquet(
        copies.selectExpr("format", _UNPIVOT_FIELDS_SQL)
        .selectExpr("field_name", f"explode({tokens_sql}) AS token", "format")
        .groupBy("field_name", "token", "format")
        .agg(F.count("*").alias("copies"))
    )
    token_key = ["field_name", "token"]
    per_token = counts.groupBy(*token_key).agg(F.sum("copies").alias("word_copies"))
    per_format = counts.filter("token = ''").selectExpr(
        "format", "copies AS format_copies"
    )
    rules = counts.filter(
        f"token != '' AND format != {literal(default_format)} AND copies >= {int(min_copies)}"
    )
    rules = rules.join(per_token, token_key).selectExpr(
        "*", "copies / word_copies AS confidence"
    )
    format_support = (
        F.col("format_copies") / per_format.agg(F.sum("format_copies")).scalar()
    )
    strong_rules = rules.filter(F.col("confidence") >= min_confidence)
    return lookup(strong_rules, per_format, "format").select(
        *token_key,
        "format",
        "copies",
        "confidence",
        (F.col("confidence") / format_support).alias("lift"),
    )
