"""A Parquet table that supports upserts, deletes and key lookups without a full scan."""

import json
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfproof.operators.joins import prefilter_by_keys
from shelfproof.operators.lineage import checkpoint_to_parquet
from shelfproof.sources.folders import BatchFolder, Folder

# Session setting for the target number of rows per table partition.
PART_ROWS_SETTING = "spark.shelfproof.partRows"
PART_ROWS = 500_000
# Each partition's files are sorted into this many hash slots of roughly one Parquet page each.
SLOTS = 1024

# Parquet page skipping only works for a short list of equality predicates.
_SLOTS_PER_SCAN = 32
_MAX_SCANS = 2 * SLOTS // _SLOTS_PER_SCAN
# Above this many slots, a lookup touches about half of a partition's pages, so scan it in full.
_MAX_WANTED_SLOTS = SLOTS // 4
_MIN_PAGE_ROWS = 16
_FIRST_KEYS = 2000
_SLOT_WORD_SQL = "lpad(hex(bit_or(IF(_slot DIV 64 = {}, shiftleft(1L, int(_slot % 64)), 0L))), 16, '0')"
_SLOT_BITMAP_SQL = f"unhex(concat({', '.join(map(_SLOT_WORD_SQL.format, reversed(range(SLOTS // 64))))}))"


@dataclass(frozen=True)
class _Layout:
    """Manifest mapping base (``full``) and delta (``changes``) folders to their partitions."""

    parts: int = 1
    rows_written: int = 0
    full: dict[str, list[int]] = field(default_factory=dict)
    changes: dict[str, list[int]] = field(default_factory=dict)


class KeyedTable:
    """A merge-on-read table hash-partitioned by ``partition_keys`` (all ``keys`` by default).

    Each partition is a base snapshot followed by delta batches. A merge writes only the changed
    rows and compacts any partition that has accumulated ``max_changes`` deltas. The whole table
    is rewritten into more partitions only when it may have doubled in size.

    The same hash assigns each row a slot, and files are sorted by slot. Key lookups push their
    slots down to the scan, which skips the Parquet pages of all other slots.

    Commits are atomic and labeled. A commit with an existing label is skipped and returns False,
    so replaying a batch is idempotent. Keys must not be null, and ``partition_keys`` must be a
    subset of ``keys``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_keys: Sequence[str] | None = None,
        max_changes: int = 16,
    ):
        self._batches = BatchFolder(spark, path)
        self._stored_schema = f"{schema}, _serial BIGINT, _gone BOOLEAN, _slot BIGINT"
        self._located_by = list(partition_keys or keys)
        self._max_changes = max_changes
        self._part_rows = int(spark.conf.get(PART_ROWS_SETTING, str(PART_ROWS)))
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names

    def labels(self) -> list[str]:
        """Return all commit labels, oldest first."""
        return [name.partition("-")[2] for name in self._batches.names()]

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits."""
        layout = self._layout()
        base_df = self._stored(layout.full, range(layout.parts)).select(*self.columns)
        if not layout.changes:
            return base_df
        changes = self._stored(layout.changes, range(layout.parts))
        unchanged_df = base_df.join(changes, self.keys, "left_anti").select(
            *self.columns
        )
        return unchanged_df.union(self._newest(changes))

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows that match ``lookup_df``, scanning only the relevant slots.

        ``lookup_df`` must consist of key columns, including all partition keys. It is evaluated
        more than once.
        """
        layout = self._layout()
        folders, (bitmaps, n_keys) = layout.full | layout.changes, self._slots(
            lookup_df, layout.parts
        )
        scans = [
            self._stored(folders, partitions).filter(predicate)
            for partitions, predicate in _plan_scans(bitmaps)
        ]
        stored_df = (
            reduce(DataFrame.union, scans) if scans else self._stored(folders, [])
        )
        if n_keys is None:
            matched_df = stored_df.join(lookup_df, lookup_df.columns, "left_semi")
        else:
            matched_df = prefilter_by_keys(stored_df, lookup_df, n_keys)
        return (
            self._newest(matched_df)
            if layout.changes
            else matched_df.select(*self.columns)
        )

    def is_read_whole(self, n_keys: int) -> bool:
        """Return whether ``matching`` needs a full scan for ``n_keys`` mostly distinct keys."""
        return n_keys >= SLOTS * self._layout().parts

    def scanned_for(self, lookup_df: DataFrame, max_keys: int) -> DataFrame:
        """Return the rows that match ``lookup_df`` (up to ``max_keys`` rows) using one full scan.

        Unlike ``matching``, this accepts non-key lookup columns. An update can then make a row
        stop matching, so every change also acts as a tombstone for earlier versions of that row.
        """
        layout = self._layout()
        stored_df = self._stored(layout.full | layout.changes, range(layout.parts))
        matched_df = prefilter_by_keys(stored_df, lookup_df, max_keys)
        if not layout.changes:
            return matched_df.select(*self.columns)
        changes = self._stored(layout.changes, range(layout.parts))
        tombstones = changes.select(*self.keys, "_serial", F.lit(True).alias("_gone"))
        return self._newest(
            matched_df.unionByName(tombstones, allowMissingColumns=True)
        )

    def replace(self, label: str, df: DataFrame, size: int | None = None) -> bool:
        """Overwrite the table with ``df``, counting its rows unless given an estimated ``size``."""
        if label in self.labels():
            return False
        df = df.select(*self.columns)
        if size is None:
            size = (df := checkpoint_to_parquet(df)).count()
        self._commit(label, _Layout(1 + size // self._part_rows, size), full=df)
        return True

    def merge(
        self, label: str, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> bool:
        """Delete the keys in ``deletes``, then apply ``upserts`` (one row per key)."""
        if label in (labels := self.labels()) or not labels:
            return self.replace(label, upserts)
        changes = upserts.select(*self.columns, F.lit(False).alias("_gone"))
        if deletes is not None:
            tombstones = deletes.select(*self.keys, F.lit(True).alias("_gone"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        layout, base_df = self._layout(), None
        delta_counts = Counter(
            p for partitions in layout.changes.values() for p in partitions
        )
        if layout.rows_written > 2 * layout.parts * self._part_rows:
            size = (base_df := self.read()).count()
            layout = _Layout(1 + size // self._part_rows, size)
        elif to_compact := {
            p for p, count in delta_counts.items() if count >= self._max_changes
        }:
            stored_df = self._stored(layout.full, to_compact).union(
                self._stored(layout.changes, to_compact)
            )
            retained = (
                _exclude_parts(folders, to_compact)
                for folders in (layout.full, layout.changes)
            )
            layout, base_df = _Layout(
                layout.parts, layout.rows_written, *retained
            ), self._newest(stored_df)
        self._commit(label, layout, full=base_df, changes=changes)
        return True

    def superseded(self) -> list[str]:
        """Return the paths of commits superseded by newer base snapshots, for cleanup."""
        layout = self._layout()
        referenced = {
            folder.partition("/")[0] for folder in layout.full | layout.changes
        }
        stale = set(self._batches.names()) - referenced
        latest_base = max(layout.full, default="")
        return [
            f"{self._batches.path}/{name}"
            for name in sorted(stale)
            if name < latest_base
        ]

    def _part(self, n_partitions: int):
        return F.pmod(F.xxhash64(*self._located_by), F.lit(n_partitions)).alias("part")

    def _slot(self):
        return F.pmod(
            F.shiftright(F.xxhash64(*self._located_by), 40), F.lit(SLOTS)
        ).alias("_slot")

    def _slots(
        self, lookup_df: DataFrame, n_partitions: int
    ) -> tuple[dict[int, int], int | None]:
        """Return per-partition slot bitmaps for ``lookup_df``, and its row count if known.

        No shuffle is needed if the first rows are the entire input, or already force a full scan
        of a single-partition table. Otherwise a 128-byte bitmap is collected per partition.
        """
        slots_df = lookup_df.select(self._part(n_partitions), self._slot())
        bitmaps = defaultdict(int)
        for partition, slot in (sample := slots_df.take(_FIRST_KEYS)):
            bitmaps[partition] |= 1 << slot
        if len(sample) < _FIRST_KEYS:
            return bitmaps, len(sample)
        if n_partitions == 1 and bitmaps[0].bit_count() > _MAX_WANTED_SLOTS:
            return bitmaps, None
        stats = (
            slots_df.groupBy("part")
            .agg(F.count("*"), F.expr(_SLOT_BITMAP_SQL))
            .collect()
        )
        return {p: int.from_bytes(bitmap) for p, _, bitmap in stats}, sum(
            n for _, n, _ in stats
        )

    def _layout(self) -> _Layout:
        if not (names := self._batches.names()):
            return _Layout()
        return _Layout(
            **json.loads(self._batches.read_text(f"{names[-1]}/_layout.json"))
        )

    def _stored(
        self, folders: dict[str, list[int]], partitions: Collection[int]
    ) -> DataFrame:
        paths = [
            f"{name}/part={p}"
            for name, available in folders.items()
            for p in available
            if p in partitions
        ]
        return self._batches.read(self._stored_schema, paths)

    def _newest(self, stored_df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.keys).orderBy(
            F.desc("_serial"), "_gone"
        )
        ranked_df = stored_df.withColumn("_age", F.row_number().over(newest_first))
        return ranked_df.filter("_age = 1 AND _gone IS NOT TRUE").select(*self.columns)

    def _commit(
        self,
        label: str,
        retained_layout: _Layout,
        full: DataFrame | None,
        changes: DataFrame | None = None,
    ) -> None:
        version = max(
            (int(name.partition("-")[0]) + 1 for name in self._batches.names()),
            default=0,
        )
        name = f"{version:010d}-{label}"
        layout = asdict(retained_layout)
        spark = self._batches.spark
        if changes is not None:
            changes = changes.withColumn("_serial", F.lit(version).cast("bigint"))
        with self._batches.staged(name) as path:
            for kind, df in {"full": full, "changes": changes}.items():
                if df is None:
                    continue
                self._write(df, retained_layout.parts, f"{path}/{kind}")
                if partition_dirs := Folder(spark, f"{path}/{kind}").names():
                    layout[kind][f"{name}/{kind}"] = [
                        int(d.removeprefix("part=")) for d in partition_dirs
                    ]
            if changes is not None:
                written_df = spark.read.schema(self._stored_schema).parquet(
                    f"{path}/changes"
                )
                layout["rows_written"] += written_df.count()
            Folder(spark, path).write_text("_layout.json", json.dumps(layout))

    def _write(self, df: DataFrame, n_partitions: int, path: str) -> None:
        """Write ``df`` as partitioned Parquet, sorted by slot.

        Dictionary encoding is disabled because reading any page would load the whole dictionary.
        """
        partitioned_df = df.select("*", self._part(n_partitions)).hint(
            "rebalance", "part"
        )
        output_df = partitioned_df.select("*", self._slot())
        options = {
            "parquet.page.row.count.limit": max(
                self._part_rows // SLOTS, _MIN_PAGE_ROWS
            ),
            "parquet.enable.dictionary": False,
            "compression": "zstd",
        }
        writer = output_df.sortWithinPartitions(
            "part", "_slot", *self.keys
        ).write.options(**options)
        writer.partitionBy("part").parquet(path)


def _plan_scans(bitmaps: Mapping[int, int]) -> Iterator[tuple[set[int], str]]:
    """Yield a few (partitions, predicate) scans that cover each requested slot exactly once.

    ``bitmaps`` maps each partition to its requested slots. A scan reads all of its slots from all
    of its partitions, so partitions are split across more scans when the savings outweigh the
    per-scan overhead.
    """
    if dense_partitions := {
        p for p, bitmap in bitmaps.items() if bitmap.bit_count() > _MAX_WANTED_SLOTS
    }:
        yield dense_partitions, "true"
    sparse_partitions = sorted(bitmaps.keys() - dense_partitions)

    def build_scans(n_groups: int) -> list[tuple[set[int], Sequence[int]]]:
        scans = []
        for partitions in (
            sparse_partitions[group::n_groups] for group in range(n_groups)
        ):
            group_bitmap = reduce(or_, map(bitmaps.get, partitions), 0)
            for slots in batched(
                (n for n in range(SLOTS) if group_bitmap >> n & 1), _SLOTS_PER_SCAN
            ):
                mask = sum(1 << slot for slot in slots)
                scans.append(({p for p in partitions if bitmaps[p] & mask}, slots))
        return scans

    def estimate_cost(scans: list[tuple]) -> int:
        return sum(
            len(partitions) * len(slots) + _SLOTS_PER_SCAN
            for partitions, slots in scans
        )

    candidate_plans = (
        scans for scans in map(build_scans, (1, 4, 16)) if len(scans) <= _MAX_SCANS
    )
    for partitions, slots in min(candidate_plans, key=estimate_cost):
        # Files written before slots were introduced have a null _slot.
        yield partitions, " OR ".join(
            ["_slot IS NULL", *(f"_slot = {slot}L" for slot in slots)]
        )


def _exclude_parts(
    folders: dict[str, list[int]], excluded: set[int]
) -> dict[str, list[int]]:
    return {
        name: remaining
        for name, partitions in folders.items()
        if (remaining := sorted({*partitions} - excluded))
    }
