"""Evaluate multiple rules in a single pass over the catalog.

Each table is scanned once and reduced to flags during the scan, so MARC text is never shuffled and
other text is shuffled only if a job outputs it. Call numbers are joined to bibs, and copies to call
numbers and locations. Users, systems and dismissals are joined afterwards, for flagged copies only.
"""

from collections.abc import Sequence
from copy import copy
from functools import cached_property, reduce
from string import Template

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfproof.catalog import Catalog
from shelfproof.functions import marc
from shelfproof.functions.keywords import FIELD_TEXT, MASK_BITS, CueMasks
from shelfproof.functions.text import string_array, literal, is_in
from shelfproof.operators.holdings import held_bibs
from shelfproof.operators.joins import semi_join, lookup
from shelfproof.operators.lineage import BROADCAST_ROW_LIMIT, checkpoint_to_parquet
from shelfproof.operators.ordering import (
    top_n_per_group,
    group_size,
    row_number,
    scan_groups,
)
from shelfproof.operators.suppression import drop_suppressed, mark_suppressed
from shelfproof.plans.details import get_display_columns, shown_from, with_details
from shelfproof.plans.rules import BIB_ROLES, COPY_ROLES, STANDARD_RULES, Rule
from shelfproof.session import get_shuffle_partitions, shuffles_sized_for
from shelfproof.sources.tables import SCHEMAS, empty_table, read_table

# Default maximum number of findings per report and system.
DEFAULT_CAP = 15
WORKLIST_KEY = ["report_name", "system_id"]
FINDING_COLUMNS = [
    "report_name",
    "copy_id",
    "system_id",
    "bib_id",
    "circ_lib",
    "suppressed",
]
TEXT_COLUMNS = ("barcode", "circ_modifier", "call_number_label", "location_name")
# A bib is "held" if any of its copies, joined to its call number, satisfies this predicate.
LIVE_HOLDING_CONDITION = "NOT deleted AND NOT call_number_deleted"

_CUE_COLUMNS = [f"{field}_cues" for field in FIELD_TEXT]


def marc_flags(bibs: DataFrame) -> DataFrame:
    """Replace the MARC text in ``bibs`` with boolean flags that are independent of the rules."""
    return bibs.selectExpr(
        "* EXCEPT (marc, merged_to)",
        f"{marc.is_spoken_audio()} AS marc_spoken_audio",
        f"{marc.is_electronic()} AS marc_electronic",
        f"{marc.is_ebook()} AS marc_ebook",
    )


class Audit:
    """Evaluates rules against a catalog and applies an ignore list.

    Findings have one row per report and copy, with ``report_name``, ``system_id`` and the copy,
    call number and location columns. ``TEXT_COLUMNS`` are dropped unless requested via ``showing``.
    """

    def __init__(
        self,
        catalog: Catalog,
        ignore: DataFrame | None = None,
        rules: Sequence[Rule] = STANDARD_RULES,
    ):
        if ignore is None:
            ignore = empty_table(catalog.spark, SCHEMAS["ignore_list"])
        self.catalog = catalog
        self.ignore = ignore
        self.rules = tuple(rules)
        self.report_names = [rule.name for rule in self.rules]
        if not 1 <= len(set(self.report_names)) == len(self.rules) <= MASK_BITS:
            raise ValueError(
                f"an audit needs 1 to {MASK_BITS} rules with different names"
            )
        self._masks = CueMasks(cue for rule in self.rules for cue in rule.cues.values())
        self._hidden = set(TEXT_COLUMNS)
        # SQL predicate selecting the bibs that need a holdings check for at least one rule.
        bib_conditions = [
            f"({rule.on_held_bibs})" for rule in self.rules if rule.on_held_bibs
        ]
        self.watched = f"({' OR '.join(bib_conditions)})" if bib_conditions else None

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, rules: Sequence[Rule] = STANDARD_RULES
    ) -> "Audit":
        """Create an audit from a directory containing the catalog tables and ``ignore_list``."""
        ignore_list = read_table(spark, data_dir, "ignore_list")
        return cls(Catalog.from_folder(spark, data_dir), ignore_list, rules)

    def showing(self, *columns: str) -> "Audit":
        """Return a new audit that keeps the given ``TEXT_COLUMNS`` in its findings."""
        audit = copy(self)
        audit._hidden = self._hidden - set(columns)
        return audit

    def using(self, shelves: DataFrame, **tables: DataFrame) -> "Audit":
        """Return a new audit that uses precomputed ``shelves`` and overrides ``tables`` by name."""
        audit = copy(self)
        audit.shelves, audit.ignore = shelves, tables.pop("ignore_list", self.ignore)
        audit.catalog = self.catalog.replacing(**tables)
        return audit

    def around(self, copies: DataFrame, max_rows: int) -> "Audit":
        """Return a new audit restricted to the call numbers and bibs referenced by ``copies``.

        ``max_rows`` is an upper bound on the row count of ``copies``.
        """
        catalog = self.catalog
        call_numbers = checkpoint_to_parquet(
            semi_join(catalog.call_numbers, copies.select("call_number"), max_rows)
        )
        bibs, formats = catalog.bibs, catalog.format_rows
        # Prune bibs only via a broadcast join: shuffling MARC text costs more than evaluating it.
        if max_rows <= BROADCAST_ROW_LIMIT:
            bib_ids = call_numbers.select("bib_id")
            bibs = semi_join(bibs, bib_ids, max_rows)
            formats = semi_join(formats, bib_ids, max_rows)
        return self.using(self.shelves_of(call_numbers, self.bib_flags(bibs, formats)))

    def matches(self, copies: DataFrame) -> DataFrame:
        """Return copies that match a rule or are live holdings of a ``watched`` bib.

        Rows include the ``shelves`` columns and ``hits``, a bitmask with one bit per rule. A single
        rule is also applied as a filter, which Catalyst pushes down to the scans. Multiple rules
        are evaluated only in the bitmask, so each condition is compiled once and the stage's
        generated code stays small enough for the JVM's JIT compiler.
        """
        locations = self.catalog.locations.selectExpr(
            "*",
            f"{self._masks.mask('location')} AS location_cues",
            "true AS location_known",
        )
        df = copies.selectExpr("*", f"{self._masks.mask('modifier')} AS modifier_cues")
        df = lookup(
            lookup(df, self.shelves, "call_number"), locations, "location", "left"
        )
        conditions = [self._condition(rule) for rule in self.rules]
        hits_expr = " | ".join(
            f"IF({cond}, {1 << bit}L, 0L)" for bit, cond in enumerate(conditions)
        )
        if len(conditions) == 1:
            df = df.selectExpr("*", f"{hits_expr} AS hits")
            is_hit = conditions[0]
        else:
            df = df.selectExpr("*", f"explode(array({hits_expr})) AS hits")
            is_hit = "hits != 0"
        matched_df = df.filter(
            f"{is_hit} OR {self.watched or 'false'} AND {LIVE_HOLDING_CONDITION}"
        )
        return matched_df.drop(*_CUE_COLUMNS, *self._hidden)

    def flagged(
        self, copies: DataFrame | None = None, held_bib_ids: DataFrame | None = None
    ) -> DataFrame:
        """Return findings before suppression.

        Each row of ``copies`` is evaluated independently; extra columns pass through.
        ``held_bib_ids`` lists the bibs with a live copy on a live call number. Both are derived
        from the catalog by default. If a rule needs a holdings check and ``held_bib_ids`` is
        omitted, the matches are computed eagerly and checkpointed.
        """
        catalog = self.catalog
        input_copies = catalog.copies if copies is None else copies
        if not self.watched or held_bib_ids is not None:
            return self.confirmed(self.matches(input_copies), held_bib_ids)
        is_full_scan = copies is None or copies is catalog.live_copies
        with shuffles_sized_for(
            catalog.spark, catalog.copies.count() if is_full_scan else 0
        ):
            matches = checkpoint_to_parquet(self.matches(input_copies))
        watched_matches = matches.filter(self.watched)
        if is_full_scan:
            held_bib_ids = (
                watched_matches.filter(LIVE_HOLDING_CONDITION)
                .select("bib_id")
                .distinct()
            )
        else:
            call_numbers = semi_join(
                catalog.call_numbers, watched_matches.select("bib_id"), matches.count()
            )
            held_bib_ids = held_bibs(call_numbers, catalog.copies)
        return self.using(self.shelves, usr=self._users_named_in(matches)).confirmed(
            matches, held_bib_ids
        )

    def confirmed(
        self, matches: DataFrame, held_bib_ids: DataFrame | None
    ) -> DataFrame:
        """Return one row per rule hit that has a system and passes its user and holdings checks.

        If ``held_bib_ids`` is None, every bib is treated as held.
        """
        df = self.catalog.with_system(
            matches.filter("hits != 0") if self.watched else matches
        )
        required_roles = {role for rule in self.rules for role in rule.users}
        roles = [role for role in (*COPY_ROLES, *BIB_ROLES) if role in required_roles]
        df = reduce(self.catalog.with_user, roles, df)
        if self.watched and held_bib_ids is None:
            df = df.selectExpr("*", "true AS bib_held")
        elif self.watched:
            df = lookup(
                df, held_bib_ids.selectExpr("*", "true AS bib_held"), "bib_id", "left"
            )
        explode_expr = (
            f"posexplode({string_array(self.report_names)}) AS (bit, report_name)"
        )
        findings = df.selectExpr("*", explode_expr).filter(
            f"bit_get(hits, bit) = 1 AND {self._demands()}"
        )
        return findings.drop("hits", "bit")

    def findings(
        self, copies: DataFrame | None = None, held_bib_ids: DataFrame | None = None
    ) -> DataFrame:
        """Return all findings, with dismissed ones flagged as ``suppressed``."""
        return mark_suppressed(self.flagged(copies, held_bib_ids), self.ignore)

    def candidates(self, copies: DataFrame) -> DataFrame:
        """Return findings for ``copies`` assuming every bib is held, so copies are independent."""
        return mark_suppressed(self.confirmed(self.matches(copies), None), self.ignore)

    def open_findings(
        self, copies: DataFrame | None = None, held_bib_ids: DataFrame | None = None
    ) -> DataFrame:
        """Return findings that no system has dismissed."""
        return drop_suppressed(self.flagged(copies, held_bib_ids), self.ignore)

    def interdependent_shelves(self) -> DataFrame:
        """Return the call numbers of bibs where a copy's findings can depend on other copies."""
        shelves = self.shelves.filter(self.watched or "false")
        return shelves.select("call_number", "bib_id", "call_number_deleted")

    def working_order(self) -> list[Column | str]:
        """Return the sort keys within a worklist.

        ``newest_first`` rules sort by edit date descending, nulls first. Other rules sort by bib.
        """
        sort_by_date = is_in(
            "report_name", [rule.name for rule in self.rules if rule.newest_first]
        )
        return [
            F.expr(f"IF({sort_by_date}, edit_date, NULL)").desc_nulls_first(),
            F.expr(f"IF({sort_by_date}, NULL, bib_id)"),
            "copy_id",
        ]

    def capped(self, findings: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
        """Return the top ``cap`` findings per report and system, numbered in ``row_no``."""
        return top_n_per_group(
            findings, WORKLIST_KEY, self.working_order(), cap, "row_no"
        )

    def numbered(self) -> DataFrame:
        """Return the IDs of all open findings, with ``row_no`` and worklist size (``backlog``)."""
        ids = self.open_findings().select(
            *WORKLIST_KEY, "bib_id", "copy_id", "edit_date"
        )
        sort_keys = self.working_order()
        return scan_groups(
            ids, WORKLIST_KEY, sort_keys, row_no=row_number(), backlog=group_size()
        )

    def report_rows(self, cap: int | None = None) -> DataFrame:
        """Return open findings with display columns. Columns a report does not use are null.

        If ``cap`` is set, keep at most that many per report and system, numbered in ``row_no``.
        """
        columns = get_display_columns(self.rules)
        findings = self.showing(*map(shown_from, columns)).open_findings()
        if cap is not None:
            findings = self.capped(findings, cap)
        return with_details(findings, self.catalog, self.rules, columns)

    def reports(self) -> DataFrame:
        """Return one row per ``report_name``, so summaries can include reports without findings."""
        names = string_array(self.report_names)
        return self.catalog.spark.sql(f"SELECT explode({names}) AS report_name")

    @cached_property
    def shelves(self) -> DataFrame:
        """Call numbers inner-joined to their bibs, with the columns and flags the rules need."""
        catalog = self.catalog
        bibs = self.bib_flags(catalog.bibs, catalog.format_rows)
        return self.shelves_of(catalog.call_numbers, bibs)

    def shelves_of(self, call_numbers: DataFrame, bib_flags: DataFrame) -> DataFrame:
        """Build the ``shelves`` DataFrame for the given call numbers."""
        with_label_cues = call_numbers.selectExpr(
            "*", f"{self._masks.mask('label')} AS label_cues"
        )
        return lookup(with_label_cues, bib_flags, "bib_id")

    def bib_flags(self, bibs: DataFrame, format_rows: DataFrame) -> DataFrame:
        """Return ``bibs`` with MARC and format flags, joining the inputs on all shared columns."""
        return self.with_format_flags(marc_flags(bibs), format_rows)

    def with_format_flags(self, bibs: DataFrame, format_rows: DataFrame) -> DataFrame:
        """Add format flags to ``bibs`` that already have their ``marc_flags``."""
        join_keys = format_rows.drop("format").columns
        formats = format_rows.groupBy(*join_keys).agg(
            F.expr(f"bit_or({self._masks.mask('format')}) AS format_cues"),
            F.expr("count(*) = 1 AND count(format) = 1 AS single_format"),
        )
        # The join below needs this shuffle unless formats is broadcast. Repartitioning explicitly
        # starts the slow MARC scan immediately instead of waiting for that broadcast.
        bibs = bibs.repartition(get_shuffle_partitions(bibs.sparkSession), *join_keys)
        return bibs.join(formats, join_keys, "left").fillna({"format_cues": 0})

    def _users_named_in(self, matches: DataFrame) -> DataFrame:
        """Return users referenced by rule hits, so tasks avoid loading the full table per role."""
        id_expr = f"explode(array({', '.join((*COPY_ROLES, *BIB_ROLES))})) AS id"
        user_ids = matches.filter("hits != 0").selectExpr(id_expr).distinct()
        return self.catalog.table("usr").join(user_ids, "id", "left_semi")

    def _condition(self, rule: Rule) -> str:
        cue_predicates = {
            name: self._masks.test(cue) for name, cue in rule.cues.items()
        }
        condition = f"(({rule.condition}) AND ({rule.on_held_bibs or 'true'}))"
        return Template(condition).safe_substitute(cue_predicates)

    def _demands(self) -> str:
        """Build the SQL predicate for each rule's required user existence and holdings checks."""
        cases = []
        for rule in self.rules:
            flags = [f"{role}_known" for role in rule.users]
            flags += ["bib_held"] if rule.on_held_bibs else []
            cases.append(
                f"WHEN {literal(rule.name)} THEN {' AND '.join(flags) or 'true'}"
            )
        return f"CASE report_name {' '.join(cases)} END"
