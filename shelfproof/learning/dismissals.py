"""Predict which findings are likely false positives, based on past dismissals."""

from pyspark.sql import DataFrame

from shelfproof.learning.classifier import predict_chance, tagged_token_sql
from shelfproof.learning.formats import shelving_tokens_sql
from shelfproof.operators.holdings import with_format
from shelfproof.operators.lineage import checkpoint_to_parquet
from shelfproof.operators.suppression import FINDING_KEY
from shelfproof.plans.audit import TEXT_COLUMNS, Audit

# Hold out one in five copies from training for evaluation.
HOLDOUT_CONDITION = "copy_id % 5 = 0"


def predict_dismissals(audit: Audit) -> DataFrame:
    """Return every finding with the predicted probability that staff dismiss it.

    A word can cause false positives in one rule but not another, so the features also include each
    token crossed with the report name.
    """
    copy_tokens_sql = (
        f"concat({shelving_tokens_sql()}, {tagged_token_sql('format', 'format')})"
    )
    tokens_sql = f"""concat(described, transform(described, token -> concat(report_name, '/', token)),
                        {tagged_token_sql("report", "report_name")}, {tagged_token_sql("system", "system_id")})"""
    findings = (
        with_format(audit.showing(*TEXT_COLUMNS).findings(), audit.catalog)
        .selectExpr("*", f"{copy_tokens_sql} AS described")
        .selectExpr(
            *FINDING_KEY,
            f"{HOLDOUT_CONDITION} AS held_out",
            "suppressed",
            f"{tokens_sql} AS tokens",
        )
    )
    scored = predict_chance(
        checkpoint_to_parquet(findings), "suppressed", is_training="NOT held_out"
    )
    return scored.drop("tokens")
