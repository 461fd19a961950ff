"""SimHash fingerprints for every sliding word window of a text, in pure Spark SQL.

Each fingerprint bit is the majority vote of that bit over the window's word hashes. The 64 counters
are bit-sliced: plane k holds bit k of every counter, so one integer operation updates them all.

At every eighth word, a window's counts are computed as the sum of two shorter windows. In between,
they are updated incrementally by adding the incoming word and subtracting the outgoing one. Each
window therefore costs about fifteen operations, regardless of its size.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import chain, pairwise

from pyspark.sql import DataFrame

from shelfproof.llm.corpus import select_with_barrier

_TILE_SIZE = 8
# A count changes by less than 8 within a tile, so this many planes are enough to track it.
_ROLLING_BIT_PLANES = 4


class _ExpressionGraph:
    """A DAG of named SQL expressions, evaluated with one projection per depth level."""

    def __init__(self):
        self._depths: dict[str, int] = {}
        self._gates: dict[str, tuple[str, Sequence[str]]] = {}

    def wire(self, template: str, *inputs: str) -> str:
        """Register ``template``, formatted with ``inputs``, as a new column and return its name."""
        name = f"wire_{len(self._depths)}"
        self._depths[name] = 1 + max(
            (self._depths.get(col, 0) for col in inputs), default=0
        )
        self._gates[name] = f"{template.format(*inputs)} AS {name}", inputs
        return name

    def added_to(self, df: DataFrame, outputs: Iterable[str]) -> DataFrame:
        """Add ``outputs`` to ``df``, dropping intermediate columns once no longer needed."""
        needed, projections, columns = self._gates.keys() & outputs, [], df.columns
        while needed:
            max_depth = max(map(self._depths.get, needed))
            computed = sorted(col for col in needed if self._depths[col] == max_depth)
            needed -= set(computed)
            projections.append(
                [*sorted(needed), *(self._gates[col][0] for col in computed)]
            )
            needed |= self._gates.keys() & (
                dep for col in computed for dep in self._gates[col][1]
            )
        for projection in reversed(projections):
            df = df.selectExpr(*columns, *projection)
        return df


def compute_window_fingerprints(df: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Explode the hashed ``words`` of each row into one row per sliding window of each size.

    Output rows have the window's ``start``, ``size`` and ``fingerprint``. Tied bits resolve to 0.
    """
    other_cols = df.drop("words").columns
    df, bit_counts = _count_tile_bits(df.filter(f"size(words) >= {min(sizes)}"), sizes)
    n_planes = max(_ROLLING_BIT_PLANES, max(sizes).bit_length())
    structs = (
        f"struct({n} AS size, array({', '.join(bit_counts[n])}) AS planes)"
        for n in sizes
    )
    tiles = df.selectExpr(
        *other_cols, "words", f"inline(array({', '.join(structs)}))"
    ).selectExpr(
        "*",
        f"explode(IF(size > size(words), NULL, sequence(0, size(words) - size, {_TILE_SIZE}))) tile",
    )
    tiles, low_planes, majority, near_mask = _compute_majority_margins(tiles, n_planes)
    state = {f"low_{k}": plane for k, plane in enumerate(low_planes)} | {
        "top": majority,
        "near": near_mask,
    }
    state_exprs = (f"{value} AS {name}" for name, value in state.items())
    # The barrier also keeps each generated method small enough for the JVM to compile.
    tiles = select_with_barrier(
        tiles, *other_cols, "words", "size", "tile", *state_exprs
    )
    tiles, fingerprints = _compute_rolling_fingerprints(tiles, *state)
    windows = tiles.selectExpr(
        "*", f"posexplode(array({', '.join(fingerprints)})) AS (step, bits)"
    )
    in_bounds = windows.filter("tile + step + size <= size(words)")
    return in_bounds.selectExpr(
        *other_cols, "tile + step AS start", "size", "bits AS fingerprint"
    )


def explode_hamming_blocks(
    windows: DataFrame, radius: int, with_neighbours: bool = False
) -> DataFrame:
    """Explode each window into one row per fingerprint block, with ``block`` as the join key.

    Two fingerprints within ``radius`` differ by at most one bit in some block (Norouzi et al.,
    2012), so they share a key if one side sets ``with_neighbours`` to also emit every one-bit
    variant. Blocks can then be twice as wide as for exact matching: 32 bits up to a radius of 3.
    """
    n_blocks = max(2, radius // 2 + 1)
    blocks = list(pairwise(64 * i // n_blocks for i in range(n_blocks + 1)))

    def build_block_key(bits: str, low: int | str, high: int | str) -> str:
        block = (
            f"shiftrightunsigned(shiftleft({bits}, 64 - {high}), 64 - {high} + {low})"
        )
        return f"xxhash64({block} | shiftleft(64L * size + {low}, 32))"

    if not with_neighbours or radius < n_blocks:
        keys = ", ".join(build_block_key("fingerprint", *bounds) for bounds in blocks)
        return windows.selectExpr("*", f"explode(array({keys})) AS block")
    flips = ", ".join(
        f"struct({low} AS low, {high} AS high, shiftleft({int(bit < high)}L, {bit}) AS flip)"
        for low, high in blocks
        for bit in range(low, high + 1)
    )
    variants = windows.selectExpr("*", f"inline(array({flips}))")
    return variants.selectExpr(
        *windows.columns,
        f"{build_block_key('fingerprint ^ flip', 'low', 'high')} block",
    )


def _count_tile_bits(
    df: DataFrame, sizes: Sequence[int]
) -> tuple[DataFrame, dict[int, list[str]]]:
    """Compute the count bit planes for each window size, as arrays with one element per tile."""
    graph = _ExpressionGraph()
    tile_starts = graph.wire(f"sequence(0, size(words) - 1, {_TILE_SIZE})")

    def zip_op(a: str, operator: str, b: str) -> str:
        return f"zip_with({a}, {b}, (x, y) -> x {operator} y)"

    def add_planes(a: str, b: str, c: str | None = None) -> tuple[str, str]:
        half_sum = graph.wire(zip_op("{0}", "^", "{1}"), a, b)
        and_expr = zip_op("{0}", "&", "{1}")
        if c is None:
            return half_sum, graph.wire(and_expr, a, b)
        carry = graph.wire(
            zip_op(and_expr, "|", zip_op("{2}", "&", "{3}")), a, b, half_sum, c
        )
        return graph.wire(zip_op("{0}", "^", "{1}"), half_sum, c), carry

    @cache
    def get_words_at(offset: int) -> str:
        return graph.wire(
            f"transform({{0}}, start -> get(words, start + {offset}))", tile_starts
        )

    @cache
    def count_bits(size: int) -> list[str]:
        if size == 1:
            return [get_words_at(0)]
        head_size = 1 << (size - 1).bit_length() - 1
        addends = defaultdict(
            list, {k: [plane] for k, plane in enumerate(count_bits(head_size))}
        )
        if size <= _TILE_SIZE:
            addends[0][:0] = map(get_words_at, range(head_size, size))
        else:
            tail_slice = f"slice({{0}}, {head_size // _TILE_SIZE + 1}, size({{0}}))"
            for k, plane in enumerate(count_bits(size - head_size)):
                addends[k].append(graph.wire(tail_slice, plane))
        for k in range(size.bit_length()):
            while len(addends[k]) > 1:
                total, carry = add_planes(*addends[k][:3])
                addends[k] = [*addends[k][3:], total]
                addends[k + 1].append(carry)
        return [addends[k][0] for k in range(size.bit_length())]

    bit_counts = {size: count_bits(size) for size in sizes}
    return graph.added_to(df, chain(*bit_counts.values())), bit_counts


def _compute_majority_margins(
    tiles: DataFrame, n_planes: int
) -> tuple[DataFrame, list[str], str, str]:
    """Subtract the majority threshold from each count, in two's complement.

    Return the updated DataFrame, the low planes of the margin, a mask of the bits that have a
    majority, and a mask of the bits within 8 of the threshold.
    """
    graph, carry, margin = _ExpressionGraph(), "0L", []
    for k in range(n_planes):
        plane = graph.wire(
            f"nvl(get(get(planes, {k}), int(tile DIV {_TILE_SIZE})), 0L)"
        )
        bit = graph.wire(f"shiftright(shiftleft(~bigint(size >> 1), {63 - k}), 63)")
        margin.append(graph.wire("{0} ^ {1} ^ {2}", plane, bit, carry))
        carry = graph.wire("({0} & {1}) | ({2} & ({0} | {1}))", plane, bit, carry)
    near_mask = " & ".join(
        f"({plane} ^ {carry})" for plane in margin[_ROLLING_BIT_PLANES - 1 :]
    )
    return (
        graph.added_to(tiles, [*margin, carry]),
        margin[:_ROLLING_BIT_PLANES],
        carry,
        near_mask,
    )


def _compute_rolling_fingerprints(
    tiles: DataFrame, *state: str
) -> tuple[DataFrame, list[str]]:
    """Compute the fingerprint at each tile offset. A bit flips when its low planes wrap around."""
    *planes, majority, near_mask = state
    graph = _ExpressionGraph()
    fingerprints = [majority]
    for offset in range(_TILE_SIZE - 1):
        outgoing = graph.wire(f"nvl(get(words, tile + {offset}), 0L)")
        incoming = graph.wire(f"nvl(get(words, tile + size + {offset}), 0L)")
        carry = graph.wire("{0} & ({1} ^ {2})", near_mask, outgoing, incoming)
        for k, plane in enumerate(planes):
            planes[k] = graph.wire("{0} ^ {1}", plane, carry)
            carry = graph.wire("{0} & ({1} ^ {2})", carry, plane, outgoing)
        fingerprints.append(graph.wire("{0} ^ {1}", fingerprints[-1], carry))
    return graph.added_to(tiles, fingerprints), fingerprints
