"""Strict JSON parsing with explicit schemas.

The functions take and return SQL strings for use with ``selectExpr`` and ``expr``. A resource's
parser has hundreds of expression nodes, and a SQL string is sent to the JVM in a single call.
"""

import secrets
from collections.abc import Mapping

# The field in which ``from_json`` returns the raw text of a value that doesn't match its schema.
CORRUPT_RECORD_COLUMN = "_misfit_text"

_STRICT_JSON_OPTIONS = f"""
    map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
        'columnNameOfCorruptRecord', '{CORRUPT_RECORD_COLUMN}')"""

# Random, so that input text cannot spoof the wrapper it is parsed in.
_SENTINEL = secrets.randbits(62)
_STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'


def struct_type(types: Mapping[str, str]) -> str:
    """Build a nested struct type string from a mapping of dotted paths to SQL types."""
    fields = {}
    for path, sql_type in types.items():
        key = path.partition(".")[0]
        inner = {
            p.removeprefix(f"{key}."): t
            for p, t in types.items()
            if p.startswith(f"{key}.")
        }
        fields[key] = struct_type(inner) if inner else sql_type
    return f"struct<{', '.join(f'`{key}`: {sql_type}' for key, sql_type in fields.items())}>"


def bind_value(name: str, value: str, expression: str) -> str:
    """Bind an expensive ``value`` to ``name`` in ``expression`` so it is evaluated only once.

    SQL has no let binding, but ``aggregate`` over an empty array passes its initial value straight
    to its finish function.
    """
    return f"aggregate(array(), {value}, (start, nothing) -> start, {name} -> {expression})"


def parse_object(text: str, types: Mapping[str, str]) -> str:
    """Parse the declared fields of a JSON object; NULL for other input or on a schema mismatch.

    Spark's parser stops after the first complete value and ignores trailing content. The text is
    therefore wrapped in an array between two sentinels, where it must parse as exactly one element.
    """
    sentinel = f'{{"_seal":{_SENTINEL}}}'
    wrapped = f"""concat('{{"frame":[{sentinel},', {text}, ',{sentinel}]}}')"""
    element_type = struct_type({**types, "_seal": "string"})
    schema = struct_type(
        {"frame": f"array<{element_type}>", CORRUPT_RECORD_COLUMN: "string"}
    )
    sentinels_match = " AND ".join(
        f"get(read.frame, {i})._seal = '{_SENTINEL}'" for i in (0, 2)
    )
    is_valid = f"{sentinels_match} AND read.{CORRUPT_RECORD_COLUMN} IS NULL"
    parsed = f"from_json({wrapped}, '{schema}', {_STRICT_JSON_OPTIONS})"
    return bind_value("read", parsed, value_or_default(is_valid, "read.frame[1]"))


def parse_entry(text: str, types: Mapping[str, str]) -> str:
    """Parse a valid JSON value permissively, keeping the fields that match the schema.

    On any mismatch, the ``CORRUPT_RECORD_COLUMN`` field holds the raw text.
    """
    return f"from_json({text}, '{struct_type({**types, CORRUPT_RECORD_COLUMN: 'string'})}', {_STRICT_JSON_OPTIONS})"


def parse_array_at_path(text: str, path: str, element_type: str) -> str:
    """Parse the array at a dotted path of a JSON object, treating a missing or null one as empty.

    The result is NULL if the text is not a JSON object or the value is not an array of
    ``element_type``.
    """
    root = parse_object(text, {path: f"array<{element_type}>"})
    elements = f"coalesce({optional_field('root', path)}, array())"
    return bind_value("root", root, value_or_default("root IS NOT NULL", elements))


def _blank_string_literals(text: str) -> str:
    """Replace every string literal in JSON text with an empty string, preserving the structure."""
    return f"""regexp_replace({text}, r'{_STRING_TOKEN}', '""')"""


def parse_raw_array_at_path(text: str, path: str) -> str:
    """Like ``parse_array_at_path``, but return each element as raw JSON text, whatever its type.

    A string element parsed as text loses its quotes and can be mistaken for an object, so strings
    are detected in a copy of the array with its string literals blanked. A VARIANT would preserve
    the types, but rejects duplicate keys.
    """
    array = optional_field(parse_entry(text, {path: "string"}), path)
    blanked = f"from_json({_blank_string_literals(array)}, 'array<string>')"
    raw_json = (
        "IF(shape = '', btrim(to_json(array(entry)), '[]'), coalesce(entry, 'null'))"
    )
    zipped = f"zip_with(entries, {blanked}, (entry, shape) -> {raw_json})"
    raw_elements = value_or_default("size(entries) > 0", zipped, "entries")
    return bind_value(
        "entries", parse_array_at_path(text, path, "string"), raw_elements
    )


def member_types(text: str) -> str:
    """Return the ``key`` and ``json_type`` of each member of a JSON object.

    The types are string, number, boolean, object, array and null. For duplicate keys, the last
    occurrence is kept.
    """
    keys = f"reverse(map_keys(from_json({text}, 'map<string, string>')))"
    blanked = f"reverse(map_values(from_json({_blank_string_literals(text)}, 'map<string, string>')))"
    json_type = """
        decode(left(shape, 1), NULL, 'null', '', 'string', '{', 'object', '[', 'array',
               't', 'boolean', 'f', 'boolean', 'number')"""
    member = f"named_struct('key', key, 'json_type', {json_type})"
    members = f"zip_with(keys, {blanked}, (key, shape) -> {member})"
    return bind_value(
        "keys",
        keys,
        f"filter({members}, (each, n) -> array_position(keys, each.key) = n + 1)",
    )


def strict_cast_bigint(variant: str) -> str:
    """Cast a VARIANT to bigint only if it is a JSON integer. A plain cast accepts "60" and 1.5."""
    return value_or_default(
        f"schema_of_variant({variant}) = 'BIGINT'", f"try_cast({variant} AS bigint)"
    )


def value_or_default(condition: str, value: str, default: str = "NULL") -> str:
    """Return ``value`` if ``condition`` is true, otherwise ``default``."""
    return f"IF({condition}, {value}, {default})"


def enum_flag(value: str, option: str) -> str:
    """Return whether ``value`` equals ``option``, as the string ``true`` or ``false``."""
    return f"string({value} = '{option}')"


def optional_field(record: str, path: str) -> str:
    """Return the field at a dotted path of a parsed object; NULL if it or any parent is missing."""
    return ".".join([record, *(f"`{key}`" for key in path.split("."))])
