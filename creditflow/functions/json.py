"""Schema-on-read JSON access.

A JSON text is parsed once into a VARIANT (``try_parse_json``) and every field
is read from that value, so a document with 26 extracted fields costs one
parse, not 26.

A VARIANT keeps a number's value but not its text: 1.50 becomes 1.5, and an integer
of 41 digits a rounded double. Ids and codes may be written as numbers, so
``parse_json_text`` turns each number into a string of its text behind a mark, which
``json_scalar`` and ``json_text`` take off again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


# A marked number is a string that starts with this character, written as JSON
# writes it; a string that really starts with it gets a second one.
_MARK = "\u0001"
_MARK_JSON = r"\\u0001"
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
# All up to the next number, whole strings included, then the number. One that
# stands where a key belongs stays as it is, so that the text remains invalid.
_TO_NUMBER = r'\G((?:[^"\-0-9]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)' + f"({_NUMBER})" + r"(?![ \t\r\n]*+:)"
_QUOTE = r'(?<!\\)"'  # not one inside a string


def mark_numbers(text: Column) -> Column:
    """JSON text with each number as a marked string. Invalid text stays invalid."""
    doubled = F.regexp_replace(text, _QUOTE + _MARK_JSON, f'"{_MARK_JSON}{_MARK_JSON}')
    return F.regexp_replace(doubled, _TO_NUMBER, f'$1"{_MARK_JSON}$2"')


def parse_json_text(text: Column) -> Column:
    """VARIANT of a JSON text with marked numbers, NULL when the text is not valid
    JSON."""
    return parse_marked(mark_numbers(text))


def parse_marked(text: Column) -> Column:
    """VARIANT of a JSON text, NULL when it is not valid.

    JSON allows an object to repeat a key; the last value counts. Spark rejects
    such objects unless the session allows them, so the setting is made here."""
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(text)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` standing in the expression only once.

    Spark copies an expression to each place that uses it. Where steps build on one
    another, each using the last several times, that multiplies without bound."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def once(value: Column) -> Column:
    """``value`` as a generated column of one row, to use in a ``select``.

    Spark moves a filter below the step that makes its columns and copies their
    expressions into it, so a filter on parsed fields would parse the text again for
    each use. It doesn't do so with generated columns."""
    return F.explode(F.array(value))


def json_text(v: Column) -> Column:
    """Compact JSON text of a parsed value, with its numbers as they were written."""
    numbers = F.regexp_replace(F.to_json(v), _QUOTE + _MARK_JSON + f'({_NUMBER})"', "$1")
    return F.regexp_replace(numbers, _QUOTE + _MARK_JSON + _MARK_JSON, f'"{_MARK_JSON}')


def is_json_string(node: Column) -> Column:
    """True when a VARIANT node holds a JSON string, False for anything else."""
    return F.coalesce((F.schema_of_variant(node) == F.lit("STRING")) & ~_is_number(node), F.lit(False))


def json_number(node: Column) -> Column:
    """The text of a JSON number, NULL when the node holds anything else."""
    return F.when(_is_number(node), F.substring(F.try_variant_get(node, "$", "string"), 2, 2**31 - 1))


def _is_number(node: Column) -> Column:
    text = F.try_variant_get(node, "$", "string")
    return text.startswith(_MARK) & ~text.startswith(_MARK * 2)


def json_node(v: Column, path: str) -> Column:
    """The VARIANT at ``path``: SQL NULL when the path is absent (or ``v`` is
    not a container), a VARIANT null when the JSON value is ``null``."""
    return F.try_variant_get(v, path, "variant")


def has_key(v: Column, path: str) -> Column:
    """True when ``path`` exists, whatever its value (JSON null included)."""
    return json_node(v, path).isNotNull()


def is_json_null(node: Column) -> Column:
    """True when a VARIANT node holds JSON ``null`` (False for SQL NULL)."""
    return F.coalesce(F.is_variant_null(node), F.lit(False))


def _is_container(node: Column, text: Column) -> Column:
    # Objects and arrays render as JSON text starting with '{' or '['; only
    # then pay for the type lookup, since a string may start the same way.
    starts = text.startswith("{") | text.startswith("[")
    kind = F.schema_of_variant(node)
    return F.when(
        starts, kind.startswith("OBJECT") | kind.startswith("ARRAY")
    ).otherwise(F.lit(False))


def json_scalar(v: Column, path: str) -> Column:
    """JSON scalar text at ``path`` (``JSON_VALUE`` semantics).

    A string is returned as it is, a number as it was written, a boolean as its
    JSON text; JSON null, an object, an array or an absent path give NULL.
    """
    node = json_node(v, path)
    text = F.try_variant_get(node, "$", "string")
    plain = F.when(text.startswith(_MARK), F.substring(text, 2, 2**31 - 1)).otherwise(text)
    return F.when(_is_container(node, text), F.lit(None).cast("string")).otherwise(plain)


def looks_like_object(text: Column) -> Column:
    """For text already known to parse as JSON: True when the value is an
    object (its first non-blank character is '{'). Anchored, so only the
    prefix is scanned."""
    return text.rlike(r"^[ \t\r\n]*\{")
