"""Joins optimised for skewed keys and large history tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfproof.operators import lineage
from shelfproof.operators.lineage import broadcast_if_small

# Keys per 64-bit Bloom filter word, giving a false positive rate of about 2%.
_KEYS_PER_WORD = 6


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must be unique on ``keys``, with skew handling.

    Spark broadcasts ``lookup_df`` if it is small. Otherwise, adaptive query execution splits a
    skewed key across tasks, but only if both sides were shuffled for this join and no later step
    relies on its partitioning. Joining on temporary copies of the keys guarantees both, even when
    ``lookup_df`` was just grouped by them or the result is grouped by them next. The copies use
    ``greatest(k, k)`` because, unlike an alias, Catalyst does not trace it back to ``k``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    join_keys = [f"_{key}_key" for key in keys]
    key_exprs = [
        f"greatest({key}, {key}) AS {alias}" for key, alias in zip(keys, join_keys)
    ]
    right_df = lookup_df.selectExpr(*key_exprs, f"* EXCEPT ({', '.join(keys)})")
    return (
        df.selectExpr("*", *key_exprs).join(right_df, join_keys, how).drop(*join_keys)
    )


def semi_join(df: DataFrame, keys_df: DataFrame, max_keys: int) -> DataFrame:
    """Return the rows of ``df`` that match ``keys_df``, which has at most ``max_keys`` rows.

    If the keys are small enough to broadcast, unmatched rows are dropped at the scan, unshuffled.
    """
    return df.join(
        broadcast_if_small(keys_df.distinct(), max_keys), keys_df.columns, "left_semi"
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, max_keys: int) -> DataFrame:
    """Like ``semi_join``, but filter at the scan regardless of the number of keys.

    If there are too many keys to broadcast, a bounded-size Bloom filter is built from them, and
    only the rows that pass it are shuffled for the exact match. That match is a sort-merge join,
    since Spark estimates size from the files and would broadcast a large, well-compressed key set.
    """
    keys = keys_df.columns
    if max_keys <= lineage.BROADCAST_ROW_LIMIT:
        return df.join(F.broadcast(keys_df), keys, "left_semi")
    n_words = min(1 + max_keys // _KEYS_PER_WORD, lineage.BROADCAST_ROW_LIMIT)
    dtypes = df.dtypes
    key_hash = f"xxhash64({', '.join(f'try_cast({k} AS {dtype})' for k, dtype in dtypes if k in keys)})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (0, 6, 12, 18)
    )
    word_idx = f"pmod(shiftright({key_hash}, 24), {n_words})"
    bloom_filter = keys_df.groupBy(F.expr(f"{word_idx} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    might_contain = F.expr(f"{word_idx} = _word AND (({mask}) & ~_bits) = 0")
    candidates = df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
    return candidates.join(keys_df.hint("merge"), keys, "left_semi")


def unseen(df: DataFrame, history: DataFrame, id_col: str) -> DataFrame:
    """Return the rows of ``df`` whose ``id_col`` is not in ``history``. Reads ``df`` twice.

    IDs increase over time, so pushing down their range lets Parquet skip nearly all of the history.
    """
    min_id, max_id = df.selectExpr(f"min({id_col})", f"max({id_col})").first()
    return df.join(
        history.filter(history[id_col].between(min_id, max_id)), id_col, "left_anti"
    )
