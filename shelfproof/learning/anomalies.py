"""Anomaly scores for each copy relative to its library system, without keyword rules."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfproof.catalog import Catalog
from shelfproof.operators.holdings import with_format
from shelfproof.operators.joins import lookup
from shelfproof.operators.lineage import checkpoint_to_parquet

_FIRST_WORD_SQL = r"regexp_extract(lower(call_number_label), r'\S+', 0)"
# Features compared between copies. All classification numbers normalize to the same prefix.
_FEATURE_EXPRS = {
    "label_prefix": rf"regexp_replace({_FIRST_WORD_SQL}, r'\d\S*', '#')",
    "location_name": "lower(trim(location_name))",
    "modifier": "lower(trim(circ_modifier))",
}
# Weight of the consortium-wide prior, as a pseudo-count added to a system's own copy count.
PRIOR_WEIGHT = 20


def compute_anomaly_scores(catalog: Catalog) -> DataFrame:
    """Return every copy with its anomaly ``score`` in bits and its ``oddest_field``.

    The score sums the surprisal of the copy's label, location and loan type among copies with the
    same system and format. Small groups are smoothed toward the consortium-wide distribution.
    """
    bibs = with_format(catalog.bibs.select("bib_id"), catalog)
    call_numbers = lookup(catalog.call_numbers, bibs, "bib_id", "left")
    copies = lookup(catalog.copies, call_numbers, "call_number", "left")
    copies = catalog.with_system(
        lookup(copies, catalog.locations, "location", "left"), "left"
    )
    copies = checkpoint_to_parquet(
        copies.selectExpr(
            "copy_id",
            "system_id",
            "bib_id",
            "coalesce(STRING(system_id), '') AS peers",
            "coalesce(format, '') AS format",
            *(
                f"coalesce({expr}, '') AS {feature}"
                for feature, expr in _FEATURE_EXPRS.items()
            ),
        )
    )
    surprisal = checkpoint_to_parquet(_compute_surprisal(copies))

    def join_surprisal(df: DataFrame, feature: str) -> DataFrame:
        feature_surprisal = surprisal.filter(f"trait = '{feature}'").selectExpr(
            "peers", "format", f"value AS {feature}", f"bits AS {feature}_bits"
        )
        return lookup(df, feature_surprisal, ["peers", "format", feature])

    score_structs = ", ".join(
        f"struct({feature}_bits AS bits, '{feature}' AS trait)"
        for feature in _FEATURE_EXPRS
    )
    return reduce(join_surprisal, _FEATURE_EXPRS, copies).selectExpr(
        "copy_id",
        "system_id",
        "bib_id",
        "format",
        *_FEATURE_EXPRS,
        f"{' + '.join(f'{feature}_bits' for feature in _FEATURE_EXPRS)} AS score",
        f"greatest({score_structs}).trait AS oddest_field",
    )


def _compute_surprisal(copies: DataFrame) -> DataFrame:
    """Compute -log2 of each value's smoothed probability per system, format and feature."""
    stack_args = ", ".join(f"'{feature}', {feature}" for feature in _FEATURE_EXPRS)
    counts = (
        copies.selectExpr(
            "peers",
            "format",
            f"stack({len(_FEATURE_EXPRS)}, {stack_args}) AS (trait, value)",
        )
        .groupBy("peers", "format", "trait", "value")
        .count()
    )
    grouping_keys = {
        "in_system": ["peers", "format", "trait"],
        "alike_anywhere": ["format", "trait", "value"],
        "anywhere": ["format", "trait"],
    }
    stats = counts
    for total_column, keys in grouping_keys.items():
        stats = lookup(
            stats, counts.groupBy(*keys).agg(F.sum("count").alias(total_column)), keys
        )
    probability_sql = f"(count + {PRIOR_WEIGHT} * alike_anywhere / anywhere) / (in_system + {PRIOR_WEIGHT})"
    return stats.selectExpr(
        "peers", "format", "trait", "value", f"log2(1 / ({probability_sql})) AS bits"
    )
