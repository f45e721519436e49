"""Small synthetic corpora and shared assertions for document operators."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import expr, lit

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ["ka", "ki", "ru", "to", "ma", "shi", "no", "a"],
    "vö": ["vö", "sch", "ung", "ber", "ein", "ach", "en", "a"],
    "лю": ["лю", "на", "ст", "ово", "при", "ка"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "?!… 123",
    "\x00",
    "́",
    "a",
    "𝒳😀 İſ ΟΔΟΣ",
    "x" * 30_000,
]


def words(count, seed, language="ka"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def prose(count, seed, language="ka"):
    return " ".join(words(count, seed, language))


def table(spark, rows, schema):
    """Create a DataFrame with up to two partitions, using Arrow to bypass Python workers."""
    arrow_schema = spark.createDataFrame([], schema).limit(0).toArrow().schema
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).coalesce(2)


def make_documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id bigint, text string")


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def with_clashing_columns(df, *names):
    """Add columns that collide with output or temporary columns, plus a dotted name and a map."""
    clashing_columns = {
        name: lit("mine") for name in (*names, "result", "text_key", "a.b c")
    }
    return df.withColumns({**clashing_columns, "tags": expr("map('k', array(1))")})


def check_operator_on_edge_cases(spark, operator, *output_columns):
    """Assert the common document operator invariants and return the ``EDGE_CASE_TEXTS`` rows."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
        (50, "other"),
    ]
    docs = with_clashing_columns(
        table(spark, rows, "doc_id bigint, text string"), *output_columns
    )
    annotated = operator(docs)
    output_rows = annotated.collect()
    assert sorted(annotated.columns) == sorted(docs.columns)
    assert Counter((row.doc_id, row.text) for row in output_rows) == Counter(rows)
    for row in output_rows:
        assert (row.result, row.text_key, row["a.b c"], row.tags) == ("mine",) * 3 + (
            {"k": [1]},
        )
        assert all(row[name] != "mine" for name in output_columns)
    first, second = (row for row in output_rows if row.text == "twice")
    assert first == second

    empty_result = operator(docs.limit(0))
    assert empty_result.dtypes == annotated.dtypes and empty_result.collect() == []
    return {row.text: row for row in output_rows if row.text in EDGE_CASE_TEXTS}
