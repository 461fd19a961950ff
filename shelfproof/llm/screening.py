"""Filter out rows with no matching join key before the shuffle, using only Spark SQL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At 72 bytes per row, the broadcast stays under 19 MB regardless of the number of keys.
MAX_BLOCKS = 1 << 18

_KEYS_PER_BLOCK = 16
_WORDS_PER_BLOCK = 7


def bloom_prefilter(
    probe_df: DataFrame, build_df: DataFrame, key: str, n_keys: int
) -> DataFrame:
    """Return the ``probe_df`` rows whose ``key`` is in ``build_df``, plus a few false positives.

    ``key`` is a SQL expression for a 64-bit hash. The keys are aggregated into a split-block Bloom
    filter (Putze et al., 2007) with one row per block. The false positive rate is about 1 in
    20,000, and rises once ``n_keys`` exceeds four million.
    """
    n_blocks = min(MAX_BLOCKS, 1 << (n_keys // _KEYS_PER_BLOCK).bit_length())
    block_id = F.expr(f"shiftright({key}, {6 * _WORDS_PER_BLOCK}) & {n_blocks - 1}")
    masks = {
        f"_word_{i}": f"shiftleft(1L, int(({key} >> {6 * i}) & 63))"
        for i in range(_WORDS_PER_BLOCK)
    }
    word_aggs = (F.expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items())
    bloom = build_df.groupBy(block_id.alias("_block")).agg(*word_aggs)
    all_bits_set = F.expr(
        " AND ".join(f"({word} & {mask}) != 0" for word, mask in masks.items())
    )
    return probe_df.join(
        F.broadcast(bloom), (block_id == F.col("_block")) & all_bits_set
    ).select(*probe_df.columns)
