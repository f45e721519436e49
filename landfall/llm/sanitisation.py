"""Information-theoretic sanitisation of personal data.

Masking an identifier is not enough if it can be inferred from its context. An entity ``c`` carries
``IC(c) = -log p(c)`` of information, and a term ``t`` discloses ``PMI(c; t) = log p(c|t) / p(c)``
of that, with probabilities estimated over all documents. Terms that disclose ``IC(c) / strictness``
or more are generalised to their stem, or removed if the stem discloses too much as well (Sanchez
and Batet, "C-sanitized: a privacy model for document redaction and sanitization", JASIST 67, 2016).
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from landfall.llm.batches import (
    Columns,
    annotate,
    map_batches,
    map_texts,
    unique_column_name,
    text_key,
    iter_text_slices,
)
from landfall.llm.identifiers import Span, canonical_value, find_identifiers
from landfall.llm.ragged import Ragged, hash_int64
from landfall.llm.text import DIGIT, LETTER, MARK, Texts, spell
from landfall.operators.joins import broadcast_if_small, join_skewed
from landfall.sinks.scratch import stage_as_table

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_STEM_LENGTH = 3
_SLICES_PER_COUNT = 80


class _Terms:
    """The words in a batch of texts. ``forms`` holds a word hash and a stem hash for each."""

    def __init__(self, texts: list[str]) -> None:
        batch = Texts(texts)
        words = batch.runs(batch.has(LETTER | MARK | DIGIT))
        stems = words._replace(ends=np.minimum(words.ends, words.starts + _STEM_LENGTH))
        word_hashes = batch.hashes(words)
        stem_hashes = hash_int64(batch.hashes(stems))
        text_offsets = batch.offsets[words.owners()]
        self.forms = np.column_stack([word_hashes, stem_hashes])
        self.starts = words.starts - text_offsets
        self.ends = words.ends - text_offsets
        self.offsets = words.offsets

    def of(self, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hashes, start offsets and end offsets of the words in one text."""
        row_slice = slice(self.offsets[row], self.offsets[row + 1])
        return self.forms[row_slice], self.starts[row_slice], self.ends[row_slice]

    def distinct(self) -> Ragged:
        """Return the distinct word and stem hashes of each text."""
        return Ragged(self.forms.ravel(), 2 * self.offsets).distinct()


def _read_spans(column: pa.Array) -> list[list[Span]]:
    return [[Span(**span) for span in spans] for spans in column.to_pylist()]


def _find_entities(texts: list[str], protected: re.Pattern | None) -> Columns:
    def find_spans(text: str) -> list[Span]:
        matches = protected.finditer(text) if protected else ()
        protected_spans = [Span("protected", *match.span()) for match in matches]
        return find_identifiers(text) + protected_spans

    return {"pii_spans": [find_spans(text) for text in texts]}


def _extract_entity_contexts(
    texts: list[str], rows: pa.RecordBatch, reach: int
) -> Iterator[Columns]:
    """Yield each text's distinct entities with the terms within ``reach`` words of a mention."""
    terms = _Terms(texts)
    contexts = defaultdict(list)
    for row, (text, spans) in enumerate(zip(texts, _read_spans(rows["pii_spans"]))):
        forms, starts, ends = terms.of(row)
        for span in spans:
            left = np.searchsorted(ends, span.start, "right")
            right = np.searchsorted(starts, span.end)
            span_windows = [
                forms[max(left - reach, 0) : left],
                forms[right : right + reach],
            ]
            contexts[row, canonical_value(text, span)] += span_windows
    yield {
        "text_key": rows["text_key"].take([row for row, _ in contexts]),
        "entity": spell([value for _, value in contexts]).hashes(),
        "near": [np.unique(np.concatenate(windows)) for windows in contexts.values()],
    }


def _count_document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count documents per term, pre-aggregating in the task so common terms shuffle few rows."""
    text_slices = (texts for batch in batches for texts, _ in iter_text_slices(batch))
    term_arrays = (_Terms(texts).distinct().values for texts in text_slices)
    for chunk in batched(term_arrays, _SLICES_PER_COUNT):
        terms, counts = np.unique(np.concatenate(chunk), return_counts=True)
        yield {"term": terms, "term_docs": counts}


def _extract_term_lists(texts: list[str], rows: pa.RecordBatch) -> Iterator[Columns]:
    yield {"text_key": rows["text_key"], "terms": _Terms(texts).distinct().to_arrow()}


def _group_entities_into_cohorts(mentions: DataFrame, min_support: int) -> DataFrame:
    """Return one row per text and ``cohort``, a group of entities found in exactly the same texts.

    Entities in a cohort share the same disclosing terms, so a long list of addresses is joined to
    its terms only once. ``recurs`` is true if the cohort appears in more than one text.
    """
    entity_stats = (
        mentions.groupBy("entity")
        .agg(
            expr("bit_xor(xxhash64(text_key)) AS cohort"),
            expr("sum(copies) AS entity_docs"),
            expr("count(*) AS texts"),
        )
        .where(f"texts >= {min_support}")
    )
    return (
        join_skewed(mentions, entity_stats, ["entity"])
        .groupBy(
            "text_key", "copies", "cohort", "entity_docs", expr("texts > 1 AS recurs")
        )
        .agg(expr("array_distinct(flatten(collect_list(near))) AS near"))
    )


def _add_candidate_terms(
    texts: DataFrame, cohorts: DataFrame, use_full_text: bool
) -> DataFrame:
    """Add each text's ``terms``.

    Single-text cohorts get only their context terms unless ``use_full_text`` is set.
    """
    term_lists = map_texts(
        texts, _extract_term_lists, "text_key binary, terms array<bigint>"
    ).distinct()
    terms = when(col("recurs") | use_full_text, col("terms")).otherwise(col("near"))
    return (
        join_skewed(term_lists, cohorts, ["text_key"])
        .withColumn("terms", terms)
        .drop("near")
    )


def _find_disclosing_terms(
    docs: DataFrame, candidates: DataFrame, strictness: float, min_support: int
) -> DataFrame:
    """Return the (``cohort``, ``term``) pairs whose PMI reaches the disclosure threshold."""
    cooccurrences = candidates.selectExpr(
        "cohort",
        "entity_docs",
        "recurs",
        "explode(terms) AS term",
        "copies AS both_docs",
    )
    pair_counts = (
        cooccurrences.where("recurs")
        .groupBy("cohort", "entity_docs", "recurs", "term")
        .agg(expr("sum(both_docs) AS both_docs"), expr("count(*) AS texts"))
        .where(f"texts >= {min_support}")
        .drop("texts")
        .union(cooccurrences.where("NOT recurs"))
    )
    doc_frequencies = (
        map_batches(
            docs.select("text"),
            _count_document_frequencies,
            "term bigint, term_docs bigint",
        )
        .groupBy("term")
        .agg(expr("sum(term_docs) AS term_docs"))
    )
    # Hint a sort-merge join: Spark sizes exploded arrays by their file and would broadcast them.
    return (
        join_skewed(pair_counts.hint("merge"), doc_frequencies, ["term"])
        .withColumn("information", expr(f"log2({docs.count()} / entity_docs)"))
        .withColumn("disclosed", expr("information + log2(both_docs / term_docs)"))
        .where(f"disclosed > 0 AND disclosed * {float(strictness)}D >= information")
        .select("cohort", "term", "recurs")
    )


def _find_terms_to_redact(
    candidates: DataFrame, disclosing_terms: DataFrame
) -> DataFrame:
    """Return the ``terms`` of each ``text_key`` that disclose an entity mentioned in that text."""
    single_text_terms = join_skewed(
        disclosing_terms.where("NOT recurs"),
        candidates.where("NOT recurs").select("cohort", "text_key"),
        ["cohort"],
    )
    multi_text_terms = join_skewed(
        candidates.where("recurs").selectExpr(
            "cohort", "text_key", "explode(terms) AS term"
        ),
        broadcast_if_small(disclosing_terms.where("recurs")),
        ["cohort", "term"],
        "left_semi",
    )
    return (
        single_text_terms.select("text_key", "term")
        .union(multi_text_terms.select("text_key", "term"))
        .groupBy("text_key")
        .agg(expr("collect_set(term) AS terms"))
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if end > cursor:
            stem = text[start : start + _STEM_LENGTH]
            replacement = f"{stem}*" if kind == "generalised" else f"[{kind.upper()}]"
            parts += [text[cursor:start], replacement]
            cursor = end
    return "".join([*parts, text[cursor:]])


def _sanitise_texts(
    texts: list[str], entities: pa.Array, disclosing: pa.Array
) -> Columns:
    terms = _Terms(texts)
    all_spans = _read_spans(entities)
    for row, (spans, risky_terms) in enumerate(
        zip(all_spans, Ragged.from_arrow(disclosing))
    ):
        if len(risky_terms):
            forms, starts, ends = terms.of(row)
            word_is_risky, stem_is_risky = np.isin(forms, risky_terms).T
            for span in spans:
                first_word = np.searchsorted(ends, span.start, "right")
                word_is_risky[first_word : np.searchsorted(starts, span.end)] = False
            should_remove = stem_is_risky | (ends - starts <= _STEM_LENGTH)
            for i in np.flatnonzero(word_is_risky):
                kind = "removed" if should_remove[i] else "generalised"
                spans.append(Span(kind, int(starts[i]), int(ends[i])))
        spans.sort(key=lambda span: span.start)
    return {
        "pii_spans": all_spans,
        "sanitised_text": list(map(_redact_spans, texts, all_spans)),
    }


def sanitise(
    docs: DataFrame,
    protected_terms: Sequence[str] = (),
    *,
    strictness: float = 1.1,
    min_support: int = 1,
    context_words: int | None = None,
) -> DataFrame:
    """Redact PII, adding ``pii_spans`` (kind, start, end; sorted by start) and ``sanitised_text``.

    Protected entities are all detected e-mail addresses, IP addresses, card and phone numbers, plus
    case-insensitive matches of ``protected_terms``. They are replaced with ``[EMAIL]``, ``[IP]``,
    ``[CARD]``, ``[PHONE]`` and ``[PROTECTED]``. Terms that disclose an entity are ``generalised``
    (``Quillby`` to ``Qui*``) or ``removed`` (``[REMOVED]``) throughout any document mentioning it.

    A term co-occurs with an entity if both appear in the same text, at any distance. A
    ``strictness`` of 1 redacts only terms that never occur without the entity, such as a rare
    surname above an address; higher values redact more. Small corpora have many rare words, so
    ``min_support`` limits over-redaction by requiring co-occurrence in that many distinct texts. An
    entity found in only one text is disclosed by every word unique to that text; for those entities
    only, ``context_words`` restricts redaction to terms seen within that many words of a mention.

    Documents with no entities are never shuffled, have no spans and keep their text, even if NULL
    or empty. Texts are scanned in full regardless of length. Duplicate rows are preserved and count
    towards document frequency but not support. Existing columns with the two output names are
    overwritten.
    """
    if strictness < 1:
        raise ValueError("strictness must be at least 1")
    pattern = "|".join(
        map(re.escape, sorted(filter(None, protected_terms), key=len, reverse=True))
    )
    protected = (
        re.compile(rf"(?<!\w)(?:{pattern})(?!\w)", re.IGNORECASE) if pattern else None
    )
    annotated_docs = annotate(
        docs, partial(_find_entities, protected=protected), f"pii_spans {_SPANS_TYPE}"
    )
    key_col = unique_column_name(annotated_docs, "text_key")
    terms_col = unique_column_name(annotated_docs, "risky_terms")
    pii_docs = stage_as_table(
        annotated_docs.where("size(pii_spans) > 0").withColumn(key_col, text_key())
    )
    keyed_docs = pii_docs.selectExpr(f"{key_col} AS text_key", "text", "pii_spans")

    contexts = map_texts(
        keyed_docs,
        partial(_extract_entity_contexts, reach=context_words or 0),
        "text_key binary, entity bigint, near array<bigint>",
    )
    mentions = stage_as_table(
        contexts.groupBy(contexts.columns).agg(expr("count(*) AS copies"))
    )
    texts = keyed_docs.drop("pii_spans")
    cohorts = _group_entities_into_cohorts(mentions, min_support)
    candidates = stage_as_table(
        _add_candidate_terms(texts, cohorts, context_words is None)
    )
    disclosing_terms = stage_as_table(
        _find_disclosing_terms(docs, candidates, strictness, min_support)
    )
    terms_to_redact = _find_terms_to_redact(candidates, disclosing_terms).toDF(
        key_col, terms_col
    )
    redacted_docs = annotate(
        join_skewed(pii_docs, terms_to_redact, [key_col], "left"),
        _sanitise_texts,
        f"pii_spans {_SPANS_TYPE}, sanitised_text string",
        col("pii_spans"),
        col(terms_col),
    )
    clean_docs = annotated_docs.where("size(pii_spans) = 0").withColumn(
        "sanitised_text", col("text")
    )
    return clean_docs.union(redacted_docs.drop(key_col, terms_col))
