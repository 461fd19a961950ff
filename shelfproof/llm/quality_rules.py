"""Filter out documents that are repetitive or do not resemble prose in their language.

Each document's character-class and common-word histograms are compared with its language's
reference using Jensen-Shannon distance. Everything runs in Spark SQL, and no text is shuffled.
"""

from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfproof.llm.corpus import select_with_barrier, configure_session
from shelfproof.operators.lineage import broadcast_if_small, checkpoint_to_parquet
from shelfproof.operators.ordering import top_n_per_group

# Splitting on a single literal character avoids a regex match per word.
_WORDS_SQL = (
    r"array_remove(split(regexp_replace(nvl(text, ''), r'[\t-\r]', ' '), ' '), '')"
)
# Strip whitespace and lowercase or caseless letters, which leaves few characters in prose. The first
# pass removes most of them with an enumerated character class, which Java tests in a single lookup.
_MARKS_SQL = rf"""regexp_replace(
    regexp_replace(nvl(text, ''), '[{ascii_lowercase} ]+', ''),
    r'[\t-\r\p{{Ll}}\p{{Lo}}\p{{Lm}}\p{{M}}]+', '')"""
# Character classes: uppercase letters, digits, sentence punctuation and everything else.
_PUNCTUATION = r".,;:!?\x27\x22()\-\p{Pi}\p{Pf}¡¿。、"
_MARK_CLASSES = (r"\p{L}", r"\p{N}", _PUNCTUATION, rf"^\p{{L}}\p{{N}}{_PUNCTUATION}")
_N_CLASSES = 2 + len(_MARK_CLASSES)
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document. Distances use base-2 logarithms and range from 0 to 1.

    Sampling noise gives a short text a squared distance inversely proportional to its length, so
    each squared threshold is increased by its ``slack`` divided by that length. Texts shorter than
    ``judged_chars`` or ``judged_words`` skip the corresponding distance check.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    char_distance: float = 0.18
    char_slack: float = 25.0
    judged_chars: int = 50
    word_distance: float = 0.3
    word_slack: float = 5.0
    judged_words: int = 25


def build_language_references(
    docs: DataFrame, n_common_words: int = 20, min_words: int = 1000
) -> DataFrame:
    """Compute ``class_shares``, ``common`` words and ``word_shares`` per ``language`` in ``docs``.

    The last word share covers all other words, and frequency ties are broken by ascending word.
    Null languages and those with fewer than ``min_words`` words get no reference. The result is
    checkpointed.
    """
    configure_session(docs.sparkSession)
    docs_with_lang = docs.filter("lang IS NOT NULL").selectExpr(
        "lang AS language", "text"
    )
    grouped_words = docs_with_lang.selectExpr(
        "language", f"explode({_WORDS_SQL}) AS word"
    ).groupBy("language", "word")
    order_by = [F.desc("count"), "word"]
    top_words = (
        top_n_per_group(
            grouped_words.count(), ["language"], order_by, n_common_words, "place"
        )
        .groupBy("language")
        .agg(F.expr("sort_array(collect_list(struct(place, word, count))) AS top"))
    )
    class_sums = ", ".join(f"sum(classes[{i}])" for i in range(_N_CLASSES))
    totals = (
        select_with_barrier(
            _tokenize(docs_with_lang, "language"),
            "language",
            "n_words",
            "n_chars",
            _class_counts_sql(),
        )
        .groupBy("language")
        .agg(F.sum("n_words"), F.sum("n_chars"), F.expr(f"array({class_sums})"))
        .toDF("language", "n_words", "n_chars", "classes")
    )
    references = totals.filter(F.col("n_words") >= min_words).join(
        top_words, "language"
    )
    return checkpoint_to_parquet(
        references.selectExpr(
            "language",
            f"{_shares_sql('classes', 'n_chars')} AS class_shares",
            "top.word AS common",
            f"{_shares_sql(_append_other_count_sql('top.count'), 'n_words')} AS word_shares",
        )
    )


def compute_quality_signals(
    docs: DataFrame,
    references: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each ``doc_id`` with its quality metrics, both distances and the ``kept`` flag.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by repeated n-grams. ``base_failed`` flags texts that are too short
    (including null or empty) or too repetitive. A distance is null, and its check is skipped, if
    the text has no words or its language has no reference. Each text, however long, is held in
    memory as arrays of its words.
    """
    signals = _apply_quality_rules(docs, F.struct("doc_id"), references, thresholds)
    return signals.select(
        "row.doc_id", *_METRIC_COLUMNS, "kept", "char_distance", "word_distance"
    )


def filter_by_quality(
    docs: DataFrame,
    references: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that ``compute_quality_signals`` flags as ``kept``, unchanged."""
    return (
        _apply_quality_rules(docs, F.struct("*"), references, thresholds)
        .filter("kept")
        .select("row.*")
    )


def _apply_quality_rules(
    docs: DataFrame,
    row_struct: Column,
    references: DataFrame,
    thresholds: QualityThresholds,
) -> DataFrame:
    n_languages, n_common_words = references.selectExpr(
        "count(*)", "nvl(max(size(common)), 1)"
    ).first()
    reference_lookup = broadcast_if_small(references, n_languages * n_common_words)
    df = docs.select(row_struct.alias("row"), F.col("lang").alias("language"), "text")
    df = _tokenize(
        df.join(reference_lookup, "language", "left"), "row", *references.columns
    )
    df = select_with_barrier(
        df, "* EXCEPT (words)", "transform(words, word -> xxhash64(word)) AS words"
    )
    removal_exprs = (
        f"array_remove(words, xxhash64(get(common, {i})))"
        for i in range(n_common_words)
    )
    common_word_counts = [
        f"n_words - size({other_words})" for other_words in removal_exprs
    ]
    window_words = ", ".join(
        f"words[i + {offset}]" for offset in range(thresholds.repeat_window)
    )
    window_starts = f"sequence(0, size(words) - {thresholds.repeat_window})"
    counts = select_with_barrier(
        df,
        "row",
        "class_shares",
        "word_shares",
        "n_words",
        "n_chars",
        "word_chars",
        f"{_count_marks_sql('#*$%&|<>')} AS n_symbols",
        _class_counts_sql(),
        f"slice(array({', '.join(common_word_counts)}), 1, array_size(common)) AS uses",
        r"filter(split(text, '\n'), line -> line RLIKE r'[^ \t-\r]') AS lines",
        f"""IF(n_words < {thresholds.repeat_window}, array(),
            transform({window_starts}, i -> xxhash64({window_words}))) AS windows""",
    )
    metrics = select_with_barrier(
        _with_repeat_word_count(counts, thresholds.repeat_window),
        "row",
        "n_chars",
        *_METRIC_COLUMNS[:3],
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        "n_repeat_words",
        f"""n_words < {thresholds.min_words}
            OR 100 * n_repeat_words > {thresholds.max_repeat_percent} * n_words AS base_failed""",
        f"{_distance(_shares_sql('classes', 'n_chars'), 'class_shares')} AS char_distance",
        f"{_distance(_shares_sql(_append_other_count_sql('uses'), 'n_words'), 'word_shares')} AS word_distance",
    )
    outlier_conditions = [
        _exceeds_distance_sql(
            "char",
            thresholds.char_distance,
            thresholds.char_slack,
            thresholds.judged_chars,
        ),
        _exceeds_distance_sql(
            "word",
            thresholds.word_distance,
            thresholds.word_slack,
            thresholds.judged_words,
        ),
    ]
    return metrics.withColumn(
        "kept", F.expr(f"NOT (base_failed OR {' OR '.join(outlier_conditions)})")
    )


def _tokenize(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract ``words`` and ``marks`` from ``text``, along with its word and character counts."""
    token_exprs = [
        "nvl(text, '') AS text",
        f"{_WORDS_SQL} AS words",
        f"{_MARKS_SQL} AS marks",
    ]
    count_exprs = [
        "bigint(size(words)) AS n_words",
        "bigint(length(text)) AS n_chars",
        "bigint(length(array_join(words, ''))) AS word_chars",
    ]
    return select_with_barrier(
        select_with_barrier(df, *passthrough_cols, *token_exprs), "*", *count_exprs
    )


def _class_counts_sql() -> str:
    whitespace_count = "n_chars - word_chars"
    lowercase_count = "word_chars - length(marks)"
    counts = [whitespace_count, lowercase_count, *map(_count_marks_sql, _MARK_CLASSES)]
    return f"array({', '.join(counts)}) AS classes"


def _count_marks_sql(characters: str) -> str:
    return (
        f"bigint(length(marks) - length(regexp_replace(marks, r'[{characters}]+', '')))"
    )


def _with_repeat_word_count(df: DataFrame, window_size: int) -> DataFrame:
    """Replace the hashed ``windows`` with ``n_repeat_words``, sorting to make duplicates adjacent."""
    indexed_windows = "transform(windows, (hash, start) -> named_struct('hash', hash, 'start', start))"
    all_distinct = "size(array_distinct(windows)) = size(windows)"
    sorted_windows = (
        f"IF({all_distinct}, array(), sort_array({indexed_windows})) AS sorted"
    )
    is_duplicate = (
        "(w, i) -> w.hash IN (get(sorted, i - 1).hash, get(sorted, i + 1).hash)"
    )
    duplicate_starts = f"sort_array(filter(sorted, {is_duplicate}).start) AS starts"
    covered_word_counts = f"transform(starts, (start, i) -> least({window_size}, get(starts, i + 1) - start))"
    df = select_with_barrier(df, "* EXCEPT (windows)", sorted_windows)
    df = select_with_barrier(df, "* EXCEPT (sorted)", duplicate_starts)
    return df.withColumn(
        "n_repeat_words", F.expr(_array_sum_sql(covered_word_counts, "0L"))
    )


def _array_sum_sql(values: str, zero: str) -> str:
    return f"aggregate({values}, {zero}, (total, value) -> total + value)"


def _append_other_count_sql(counts: str) -> str:
    return f"array_append({counts}, n_words - {_array_sum_sql(counts, '0L')})"


def _shares_sql(counts: str, total: str) -> str:
    return f"transform({counts}, n -> n / {total})"


def _distance(shares: str, reference_shares: str) -> str:
    """Build SQL for the Jensen-Shannon distance between two probability arrays."""
    p_term, q_term = (
        f"IF({prob} > 0, {prob} * log2(2 * {prob} / (p + q)), 0)" for prob in "pq"
    )
    divergence = _array_sum_sql(
        f"zip_with({shares}, {reference_shares}, (p, q) -> ({p_term} + {q_term}) / 2)",
        "0D",
    )
    return f"IF(n_words > 0, sqrt(abs({divergence})), NULL)"


def _exceeds_distance_sql(
    unit: str, threshold: float, slack: float, min_length: int
) -> str:
    max_distance = f"sqrt({threshold**2}D + {slack}D / greatest(n_{unit}s, 1))"
    return f"(n_{unit}s >= {min_length} AND {unit}_distance > {max_distance}) <=> true"
