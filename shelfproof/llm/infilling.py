"""Transform documents for fill-in-the-middle (FIM) training (Bavarian et al., 2022).

Each text is split at two boundaries and its middle is moved to the end, with a sentinel before each
part. Split points are sampled as boundary ranks from a hash of the document id, then mapped to
offsets by the document's learned index. A corpus stored with its index can therefore be re-split
for every epoch in pure SQL.
"""

from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfproof.llm.corpus import doc_id, select_with_barrier, configure_session
from shelfproof.llm.rank_index import build_boundary_index, boundary_offset


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for the FIM rate, the suffix-first rate among FIM texts, and the sentinel tokens.

    ``sentinels`` precede the prefix, suffix and middle, respectively. They must not overlap each
    other or themselves, since a sentinel and its adjacent text could then form a spurious one.
    """

    seed: int = 1
    percent: int = 90
    suffix_first_percent: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self):
        has_substring = any(a in b for a, b in permutations(self.sentinels, 2))
        pairs = product(self.sentinels, repeat=2)
        if has_substring or any(
            b.startswith(a[i:]) for a, b in pairs for i in range(1, len(a))
        ):
            raise ValueError(f"the sentinels can overlap: {self.sentinels}")


def index_texts(docs: DataFrame, unit: str = "token", max_error: int = 63) -> DataFrame:
    """Return ``doc_id``, ``text`` and its boundary ``index``. Null text becomes an empty string."""
    configure_session(docs.sparkSession)
    texts = docs.select(doc_id(), F.expr("nvl(text, '') AS text"))
    return texts.withColumn("index", build_boundary_index("text", unit, max_error))


def fill_in_middle(
    indexed_docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply the FIM transformation to the output of ``index_texts``.

    Returns ``doc_id``, the unit count ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``. The form is ``psm``, ``spm`` or ``plain`` (text unchanged, both sizes null). A text
    is always plain if it is empty, contains a sentinel or has a null id. If the split points are
    equal, the middle is empty. Duplicate rows are split identically. No shuffle is needed, and
    memory use is a small multiple of the text size.
    """
    text, index = F.col("text"), F.col("index")
    digest = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col("doc_id").cast("string")), 256
    )
    first_hash, second_hash, fim_hash, order_hash = (
        F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("bigint")
        for i in range(4)
    )
    has_sentinel = F.greatest(
        *(text.contains(sentinel) for sentinel in config.sentinels)
    )
    order = F.when(order_hash % 100 < config.suffix_first_percent, "spm").otherwise(
        "psm"
    )
    form = F.when(
        (fim_hash % 100 < config.percent) & (text != "") & ~has_sentinel, order
    )
    split_ranks = [
        split_hash % (index["n"] + 1) for split_hash in (first_hash, second_hash)
    ]
    with_offsets = select_with_barrier(
        indexed_docs.select("doc_id", "text", "index", digest.alias("digest")),
        "doc_id",
        "text",
        "index.n",
        form.otherwise("plain").alias("form"),
        boundary_offset(index, F.least(*split_ranks)).alias("low"),
        boundary_offset(index, F.greatest(*split_ranks)).alias("high"),
    )
    parts = [
        "left(text, low)",
        "substr(text, high + 1)",
        "substr(text, low + 1, high - low)",
    ]
    prefix, suffix, middle = (
        F.concat(F.lit(sentinel), F.expr(part))
        for sentinel, part in zip(config.sentinels, parts)
    )
    output = (
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(text)
    )
    return with_offsets.select(
        "doc_id",
        "n",
        "form",
        F.expr("IF(form = 'plain', NULL, low) AS prefix_chars"),
        F.expr("IF(form = 'plain', NULL, high - low) AS middle_chars"),
        output.alias("output"),
    )


def restore_texts(
    examples: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add the original text as ``restored``, reconstructed from only ``output`` and ``form``."""
    prefix_sentinel, suffix_sentinel, middle_sentinel = config.sentinels
    head, middle = (
        F.substring_index("output", middle_sentinel, side) for side in (1, -1)
    )

    def split_head(leading_sentinel: str, separator: str) -> tuple[Column, Column]:
        first, second = (F.substring_index(head, separator, side) for side in (1, -1))
        return F.substr(first, F.lit(len(leading_sentinel) + 1)), second

    prefix, suffix = split_head(prefix_sentinel, suffix_sentinel)
    from_psm = F.concat(prefix, middle, suffix)
    suffix, prefix = split_head(suffix_sentinel, prefix_sentinel)
    from_spm = F.concat(prefix, middle, suffix)
    restored = F.when(F.col("form") == "psm", from_psm).when(
        F.col("form") == "spm", from_spm
    )
    return examples.withColumn("restored", restored.otherwise(F.col("output")))
