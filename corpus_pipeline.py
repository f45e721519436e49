"""Training corpus pipeline: filter, deduplicate, decontaminate, sanitise and mix raw documents.

Each stage takes a session, the previous stage's output and the data directory. All stages except
the last return only the columns of ``documents``. Every stage processes texts without truncation
and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from landfall.llm.decontamination import drop_leaks
from landfall.llm.jaccard import drop_near_duplicates
from landfall.llm.language import fit_language_model, identify_languages
from landfall.llm.mixing import mix_sources
from landfall.llm.sanitisation import sanitise
from landfall.llm.tables import DOCUMENT_COLUMNS, repartition_if_small, read_corpus
from landfall.operators.joins import join_skewed
from landfall.sinks.scratch import stage_as_table

MIN_LANGUAGE_SHARE = 0.5


def _select_documents(docs: DataFrame) -> DataFrame:
    return repartition_if_small(docs.select(*DOCUMENT_COLUMNS))


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the documents with at least half of their words in one language.

    The language model is trained on the documents' ``lang`` labels, and its predictions fill in
    NULL labels. Texts that are NULL or contain no letters are dropped; duplicate rows are kept. If
    no document has a ``lang`` to train on, only texts without letters are dropped.
    """
    model = fit_language_model(docs)
    predicate = (
        f"score >= {MIN_LANGUAGE_SHARE}" if model.languages else r"text RLIKE '\\p{L}'"
    )
    identified = identify_languages(_select_documents(docs), model).where(predicate)
    return identified.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate texts, keeping the lowest id per group.

    Documents with no words are never treated as duplicates.
    """
    return drop_near_duplicates(_select_documents(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that leak a ``benchmark`` item. NULL and empty texts are kept."""
    return drop_leaks(_select_documents(docs), read_corpus(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it. All rows are kept; those without PII are unchanged."""
    length = expr("IF(size(pii_spans) > 0, length(sanitised_text), n_chars)")
    masked_columns = {"text": col("sanitised_text"), "n_chars": length}
    return (
        sanitise(_select_documents(docs))
        .withColumns(masked_columns)
        .select(*DOCUMENT_COLUMNS)
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per occurrence of a document in the mix, with its ``position`` and ``epoch``.

    Sources are weighted by the square root of their size, and every document appears at least
    once. NULL is a separate source, and rows with the same source and id share their positions.
    """
    samples = mix_sources(docs).select(
        "position", "epoch", "weight", "source", "doc_id"
    )
    mixed_docs = join_skewed(
        samples, docs.select(*DOCUMENT_COLUMNS), ["source", "doc_id"]
    )
    return mixed_docs.select(*DOCUMENT_COLUMNS, "position", "epoch", "weight")


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_each_copy),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet to the shared folder."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_as_table(stage(spark, docs, sf_dir))
    return docs
