"""Expressions on URLs, paths and names. Arguments are columns or column names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    call_function,
    collate,
    concat,
    concat_ws,
    contains,
    endswith,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    sequence,
    split,
    substring_index,
    transform,
    trim,
    when,
)


def sql_string_literal(value: str) -> str:
    """Quote and escape a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def workspace_id(url: Column | str) -> Column:
    """Normalise a workspace URL by appending a trailing ``/`` if it is missing."""
    slash = lit("/")
    return concat(url, when(endswith(url, slash), "").otherwise(slash))


def base_name(path: Column | str) -> Column:
    """Return the part of a path after the last ``/``; empty if the path ends with ``/``."""
    return substring_index(path, "/", -1)


def parent_path(path: Column | str) -> Column:
    """Return the part of a path before the last ``/``; NULL if it contains no ``/``."""
    return when(contains(path, lit("/")), regexp_extract(path, "(?s)^(.*)/", 1))


def path_prefixes(path: Column | str) -> Column:
    """Return an array of a path's prefixes, including the full path: ``a``, ``a/b``, ``a/b/c``."""
    segment_numbers = sequence(lit(1), array_size(split(path, "/")))
    return transform(
        segment_numbers, lambda n: call_function("substring_index", path, lit("/"), n)
    )


def qualified_name(database: Column | str, table: Column | str) -> Column:
    """Return the unquoted ``database.table`` name."""
    return concat_ws(".", database, table)


def config_file_name(name: Column | str) -> Column:
    """Return the file name of a resource's exported configuration."""
    return concat(name, lit(".json"))


def normalise_name(name: Column | str) -> Column:
    """Trim a name, normalise it to Unicode NFC and lowercase it independently of locale.

    Spark has no normalisation function but ships ICU, which is called only for non-ASCII names.
    """
    trimmed = trim(name)
    composed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), trimmed, lit(False)
    )
    lowercased = collate(lower(collate(composed, "UNICODE")), "UTF8_BINARY")
    return when(octet_length(name) > length(name), lowercased).otherwise(lower(trimmed))
