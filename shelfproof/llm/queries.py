"""Queries that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfproof.llm.corpus import held_out, sample_labelled_docs, read_corpus
from shelfproof.llm.decontamination import detect_contamination
from shelfproof.llm.infilling import fill_in_middle, index_texts, restore_texts
from shelfproof.llm.language_id import fit_filters, identify_languages
from shelfproof.llm.lm_scoring import compute_hmm_scores
from shelfproof.llm.near_duplicates import find_near_duplicates
from shelfproof.llm.packing import chunk_documents, pack_sequences
from shelfproof.llm.perplexity import perplexity_filter, fit_reference_model
from shelfproof.llm.personal_data import find_personal_data
from shelfproof.llm.pii_candidates import BASE_KINDS
from shelfproof.llm.quality_rules import (
    build_language_references,
    compute_quality_signals,
)
from shelfproof.llm.site_style import extract_main_text
from shelfproof.llm.token_store import TokenStore
from shelfproof.llm.toxicity import ToxicityClassifier
from shelfproof.session import new_scratch_folder

SEQUENCE_TOKENS = 2048
TRUSTED_DOCUMENTS = 3000


def markov_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under an HMM trained on 90% of the corpus."""
    return compute_hmm_scores(read_corpus(spark, sf_dir), held_out(10))


def perplexity_quality(
    spark: SparkSession, sf_dir: str, trusted_documents: int | None = TRUSTED_DOCUMENTS
) -> DataFrame:
    """Compute each document's perplexity and flag the best 90% in each language.

    The model trains on at most ``trusted_documents`` documents labelled good; None uses them all.
    """
    docs = read_corpus(spark, sf_dir)
    labels = read_corpus(spark, sf_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    trusted = sample_labelled_docs(docs, labels.filter("label = 1"), trusted_documents)
    return perplexity_filter(docs, fit_reference_model(trusted), trusted=trusted)


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the corpus when fitting the filters."""
    docs = read_corpus(spark, sf_dir)
    predictions = identify_languages(docs, fit_filters(docs.filter(~held_out(5))))
    return predictions.select(
        "doc_id", held_out(5).alias("held_out"), "lang_pred", "score"
    )


def addressable_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus to a token store and read back each document's position and checksum."""
    store = TokenStore(spark, new_scratch_folder(spark, "token-ids"))
    stored_docs = store.write(read_corpus(spark, sf_dir), end_id=1).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the packed sequence, offset and token id checksum of every document chunk."""
    chunks = chunk_documents(read_corpus(spark, sf_dir), SEQUENCE_TOKENS, end_id=0)
    return pack_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best match for each."""
    return detect_contamination(
        read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "benchmark")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    docs = read_corpus(spark, sf_dir)
    labels = read_corpus(spark, sf_dir, "labels")
    scores = ToxicityClassifier.fit(docs, labels.filter(~held_out(5))).score(docs)
    return scores.select("doc_id", held_out(5).alias("held_out"), *scores.columns[1:])


def divergence_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's quality signals and verdict against all text in its language."""
    docs = read_corpus(spark, sf_dir)
    return compute_quality_signals(docs, build_language_references(docs))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every web page, removing site boilerplate."""
    return extract_main_text(read_corpus(spark, sf_dir, "pages"))


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate cluster."""
    clusters = find_near_duplicates(
        read_corpus(spark, sf_dir), shingle_words=3, max_distance=3
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, and count and hash its base spans."""
    pii_spans = find_personal_data(read_corpus(spark, sf_dir))
    format_spans_sql = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    return pii_spans.withColumn(
        "base", F.expr("filter(spans, s -> s.base)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def infilling_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's infilling split, with digests of the output and the restored text."""
    examples = restore_texts(fill_in_middle(index_texts(read_corpus(spark, sf_dir))))
    digests = {f"{name}_sha256": F.sha2(name, 256) for name in ("output", "restored")}
    return examples.withColumns(digests).drop("output", "restored")
