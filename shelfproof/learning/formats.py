"""Predict copy formats from shelving attributes and bib formats from MARC records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfproof.catalog import Catalog
from shelfproof.functions import marc
from shelfproof.functions.text import literal
from shelfproof.learning.classifier import (
    predict_class,
    tagged_token_sql,
    tagged_words_sql,
)
from shelfproof.operators.holdings import single_format_copies
from shelfproof.operators.joins import lookup

# Hold out one in five bibs, with all their copies, from training to measure accuracy.
HOLDOUT_CONDITION = "bib_id % 5 = 0"

# Offsets in MARC field 007: category of material, specific material designation and video format.
_CARRIER_POSITIONS = [marc.Position('tag="007">', offset) for offset in (0, 1, 4)]
# All subfields of the edition and physical description fields.
_DESCRIPTION_PATTERN = r'tag="(?:250|300)"[^>]*>((?:[^<]++|</?subfield[^>]*+>)*+)'


def shelving_tokens_sql() -> str:
    """Return SQL that tokenizes a copy's label, location name and loan type."""
    first_word_sql = r"regexp_extract(lower(call_number_label), r'^\s*(\p{L}*)', 1)"
    token_exprs = [
        tagged_words_sql("label", "call_number_label"),
        tagged_token_sql("prefix", first_word_sql),
        tagged_token_sql("location", "lower(trim(location_name))"),
        tagged_token_sql("modifier", "lower(trim(circ_modifier))"),
    ]
    return f"concat({', '.join(token_exprs)})"


def record_tokens_sql() -> str:
    """Return SQL that tokenizes raw MARC text, so even malformed records produce tokens."""
    leader_codes = [marc.RECORD_TYPE.code(), marc.BIB_LEVEL.code()]
    carrier_codes = [position.code() for position in _CARRIER_POSITIONS]
    form_codes = [marc.FORM_008.code(), marc.FORM_006.code()]
    fields_sql = (
        f"array_join(regexp_extract_all(marc, {literal(_DESCRIPTION_PATTERN)}), ' ')"
    )
    description_sql = f"regexp_replace({fields_sql}, '<[^>]*>', ' ')"
    token_exprs = [
        tagged_token_sql("kind", *leader_codes),
        tagged_token_sql("carrier", *carrier_codes),
        tagged_token_sql("form", *form_codes),
        tagged_token_sql("codes", *leader_codes, *carrier_codes, *form_codes),
        tagged_token_sql("online", marc.has_online_link()),
        tagged_words_sql("description", description_sql),
    ]
    return f"concat({', '.join(token_exprs)})"


def predict_copy_formats(catalog: Catalog) -> DataFrame:
    """Return the format predicted from each copy's shelving alongside its bib's format."""
    copies_with_location = lookup(
        single_format_copies(catalog), catalog.locations, "location", "left"
    )
    copies = copies_with_location.selectExpr(
        "copy_id",
        "bib_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "format",
        f"{shelving_tokens_sql()} AS tokens",
    )
    predictions = predict_class(copies, "format", is_training="NOT held_out")
    return predictions.drop("tokens").withColumnRenamed("predicted", "predicted_format")


def predict_bib_formats(catalog: Catalog) -> DataFrame:
    """Predict each bib's format from its MARC record, for bibs with at most one format."""
    formats = catalog.format_rows.groupBy("bib_id").agg(
        F.expr("count(*) AS format_rows"), F.expr("max(format) AS format")
    )
    split_sql = f"CASE WHEN format IS NULL THEN 'missing' WHEN {HOLDOUT_CONDITION} THEN 'test' ELSE 'train' END"
    bibs = (
        catalog.live_bibs.selectExpr("bib_id", f"{record_tokens_sql()} AS tokens")
        .join(formats, "bib_id", "left")
        .filter("format_rows IS NULL OR format_rows = 1 AND format IS NOT NULL")
        .selectExpr("bib_id", f"{split_sql} AS usage", "format", "tokens")
    )
    predictions = predict_class(bibs, "format", is_training="usage = 'train'")
    return predictions.drop("tokens").withColumnRenamed("predicted", "predicted_format")
