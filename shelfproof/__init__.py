"""Audit a library consortium's catalog with Spark."""

from shelfproof.catalog import Catalog
from shelfproof.functions.keywords import Cue, Keywords
from shelfproof.plans.audit import Audit
from shelfproof.plans.rules import Rule, standard_rules
from shelfproof.plans.vocabulary import Vocabulary

__all__ = [
    "Audit",
    "Catalog",
    "Cue",
    "Keywords",
    "Rule",
    "Vocabulary",
    "standard_rules",
]
