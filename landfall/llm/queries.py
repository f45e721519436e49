"""Queries that run the operators with production settings on the full tables in a data directory.

The classifiers are trained on all but one fold of the documents. That fold is flagged as
``held_out`` so that accuracy can be evaluated from the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from landfall.llm.decontamination import find_leaks
from landfall.llm.identifiers import KINDS
from landfall.llm.jaccard import jaccard_classes
from landfall.llm.language import fit_language_model, identify_languages
from landfall.llm.mixing import mix_sources
from landfall.llm.neighbours import build_index
from landfall.llm.quality import fit_quality_model, score_quality
from landfall.llm.sanitisation import sanitise
from landfall.llm.tables import in_fold, repartition_if_small, read_corpus
from landfall.llm.token_counts import count_tokens
from landfall.llm.toxicity import fit_toxicity_model, score_toxicity
from landfall.llm.vocabulary import Vocabulary

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
QUERY_STRIDE = 50


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents").select("doc_id", "text")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_corpus(spark, data_dir, "labels")
    return labels.where(~held_out).select("doc_id", col(label_col).alias("label"))


def _select_predictions(scored_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = expr("int(score >= 0.5) AS predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main language, its share of words and the language switch count."""
    held_out = in_fold(2, 4)
    model = fit_language_model(
        read_corpus(spark, data_dir, "documents").where(~held_out)
    )
    return identify_languages(
        repartition_if_small(_read_texts(spark, data_dir)), model
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        expr("greatest(size(lang_spans) - 1, 0) AS n_switches"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    vocabulary = Vocabulary.load(TOKENIZER_FILE, tokenizer_dir)
    return count_tokens(
        repartition_if_small(_read_texts(spark, data_dir)), vocabulary
    ).selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document read order, weighting each source by the square root of its size."""
    return mix_sources(read_corpus(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts, identifier span digest and all spans to redact."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return sanitise(repartition_if_small(_read_texts(spark, data_dir))).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(pii_spans, s -> s.kind = '{k}'))) AS n_{k}"
            for k in KINDS
        ),
        f"sha2({format_spans_sql(f'filter(pii_spans, s -> s.kind IN {KINDS})')}, 256) AS base_sha256",
        f"{format_spans_sql('pii_spans')} AS spans",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items each document leaks and whether any have changed slot values."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_leaks(
        repartition_if_small(_read_texts(spark, data_dir)), benchmark
    ).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_leaks",
        "array_join(array_distinct(leaks.item_id), ',') AS leaked_items",
        "coalesce(array_max(leaks.coverage), 0D) AS coverage",
        "exists(leaks, leak -> leak.changed_slots > 0) AS reparameterised",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.75."""
    return jaccard_classes(repartition_if_small(_read_texts(spark, data_dir)))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of every 50th vector."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return build_index(embeddings).search(
        embeddings.where(f"vec_id % {QUERY_STRIDE} = 0")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of good quality, with size bucket as the only metadata."""
    docs = _read_texts(spark, data_dir)
    held_out = in_fold(1, 3)
    labels = _read_training_labels(spark, data_dir, "quality", held_out)
    model = fit_quality_model(
        docs, labels, metadata=["floor(log2(octet_length(text)))"]
    )
    return _select_predictions(
        score_quality(repartition_if_small(docs), model), held_out
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic."""
    docs = _read_texts(spark, data_dir)
    held_out = in_fold(0, 5)
    model = fit_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _select_predictions(
        score_toxicity(repartition_if_small(docs), model), held_out
    )
