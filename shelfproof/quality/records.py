"""Field extraction and structural validation for MARC records."""

from pyspark.sql import DataFrame

from shelfproof.functions import marc
from shelfproof.sources.folders import OutputFolder
from shelfproof.sources.marc_xml import parse_marc

# Structural checks for well-formed records. They only need the 008, 245 and 856 fields.
_FIELDS_008 = "filter(controlfields, field -> field.tag = '008')"
_VALIDATION_CHECKS = {
    "bad_leader": "size(leaders) != 1 OR length(get(leaders, 0)) != 24",
    "bad_008": f"size({_FIELDS_008}) != 1 OR length(get({_FIELDS_008}, 0).content) != 40",
    "no_title": """NOT exists(datafields,
        field -> field.tag = '245' AND exists(field.subfields, part -> part.code <=> 'a'))""",
    "hidden_link": """NOT online_link AND exists(datafields,
        field -> field.tag = '856' AND field.ind1 = '4' AND field.ind2 = '0')""",
}


def extract_fixed_fields(bibs: DataFrame) -> DataFrame:
    """Extract each bib's fixed-field codes and the two flags used by the electronic reports."""
    return bibs.selectExpr(
        "bib_id",
        f"{marc.RECORD_TYPE.code()} AS record_type",
        f"{marc.BIB_LEVEL.code()} AS bib_level",
        f"{marc.FORM_008.code()} AS form_008",
        f"{marc.FORM_006.code()} AS form_006",
        f"{marc.has_online_link()} IS TRUE AS online_link",
        f"{marc.is_electronic()} IS TRUE AS electronic",
    )


def explode_subfields(records: DataFrame) -> DataFrame:
    """Explode parsed ``records`` into one row per subfield, numbered in document order."""
    return (
        records.selectExpr("bib_id", "inline(datafields)")
        .selectExpr("*", "posexplode(subfields) AS (place, part)")
        .selectExpr(
            "bib_id",
            "field_no",
            "place + 1L AS subfield_no",
            "tag",
            "ind1",
            "ind2",
            "part.*",
        )
    )


def parse_and_store(bibs: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Parse each bib once, write to ``folder``, and return (parsed records, rejected bibs)."""
    parsed_df = parse_marc(bibs.select("bib_id", "marc")).selectExpr(
        "*", "fault IS NULL AS readable"
    )
    output = OutputFolder(bibs.sparkSession, f"{folder}/parsed_marc")
    stored_df = output.replace_table(parsed_df, "readable")
    return stored_df.filter("readable"), stored_df.filter("NOT readable").select(
        "bib_id", "fault"
    )


def find_validation_errors(bibs: DataFrame) -> DataFrame:
    """Return one row per bib and error that makes the reports' MARC text checks unreliable."""
    flagged_df = bibs.selectExpr(
        "bib_id", f"{marc.has_online_link()} AS online_link", "marc"
    )
    checks_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in _VALIDATION_CHECKS.items()
    )
    errors_sql = f"IF(fault IS NULL, array_compact(array({checks_sql})), array(fault))"
    records = parse_marc(flagged_df, tags={"008", "245", "856"})
    return records.selectExpr("bib_id", f"explode({errors_sql}) AS problem")
