"""Decoding message payloads: bytes to text, text to a typed record, and a reason for every
payload that does not fit.

JSON is parsed with ``try_parse_json`` into Spark's VARIANT type, which keeps each value's
JSON type, so a number where a string belongs is told apart from a string (``from_json``
would coerce it silently). Payloads written as single-quoted Python dict literals are first
rewritten to JSON with string functions, so all decoding stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

# Reasons, in the order they are tested.
NULL_PAYLOAD = "null_payload"
EMPTY_PAYLOAD = "empty_payload"
INVALID_UTF8 = "invalid_utf8"
MISSING_PREFIX = "missing_prefix"
NOT_OBJECT = "not_object"
NO_KNOWN_KEYS = "no_known_keys"
WRONG_TYPE = "wrong_type"
OK = "ok"


def utf8_text(value: Column) -> Column:
    """Payload bytes as text; NULL when the payload is NULL or not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def is_utf8(value: Column) -> Column:
    """True for valid UTF-8, false for invalid bytes, NULL for a NULL payload."""
    return F.is_valid_utf8(value.cast("string"))


# ---------------------------------------------------------------------------- literals
# A Python literal splits into single-quoted strings, double-quoted strings and the
# structure between them; escapes inside strings are skipped as pairs.
_LITERAL_TOKEN = ("(?s)'[^'\\\\]*+(?:\\\\.[^'\\\\]*+)*+'"
                  '|"[^"\\\\]*+(?:\\\\.[^"\\\\]*+)*+"'
                  "|[^'\"]++")
_BACKSLASH_GUARD = "\u0000"


def _json_escape_code_point(hex8: Column) -> Column:
    """JSON escape(s) for a code point given as 8 hex digits (surrogate pair above U+FFFF)."""
    cp = F.conv(hex8, 16, 10).cast("long")
    def u(n: Column) -> Column:
        return F.concat(F.lit("\\u"), F.lpad(F.lower(F.hex(n)), 4, "0"))
    hi = F.lit(0xD800) + F.shiftright(cp - 0x10000, 10)
    lo = F.lit(0xDC00) + (cp - 0x10000).bitwiseAND(F.lit(0x3FF))
    return F.when(cp < 0x10000, u(cp)).otherwise(F.concat(u(hi), u(lo)))


def _python_string_to_json(token: Column) -> Column:
    """Rewrite one quoted Python string literal as a JSON string literal."""
    inner = F.substring(token, F.lit(2), F.length(token) - 2)
    s = F.regexp_replace(inner, r"\\\\", _BACKSLASH_GUARD)
    s = F.regexp_replace(s, r"\\'", "'")
    s = F.regexp_replace(s, r'\\"', '"')
    s = F.regexp_replace(s, '"', '\\\\"')
    s = F.regexp_replace(s, r"\\x([0-9a-fA-F]{2})", "\\\\u00$1")
    codes = F.regexp_extract_all(s, F.lit(r"\\U([0-9a-fA-F]{8})"), 1)
    parts = F.split(s, r"\\U[0-9a-fA-F]{8}", -1)
    tail = F.zip_with(codes, F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(1))),
                      lambda c, p: F.concat(_json_escape_code_point(c), F.coalesce(p, F.lit(""))))
    s = F.concat(F.element_at(parts, 1), F.array_join(tail, ""))
    s = F.regexp_replace(s, _BACKSLASH_GUARD, "\\\\\\\\")
    return F.concat(F.lit('"'), s, F.lit('"'))


def _python_structure_to_json(token: Column) -> Column:
    s = F.regexp_replace(token, r"\bTrue\b", "true")
    s = F.regexp_replace(s, r"\bFalse\b", "false")
    return F.regexp_replace(s, r"\bNone\b", "null")


def literal_to_json(text: Column) -> Column:
    """JSON text for a Python dict literal (as ``str(dict)`` writes it), else NULL.

    Handles the string escapes \\\\, \\', \\", \\n, \\r, \\t, \\xNN, \\uNNNN and \\UNNNNNNNN.
    Text that does not split cleanly into literal tokens gives NULL.
    """
    tokens = F.regexp_extract_all(text, F.lit(_LITERAL_TOKEN), 0)
    converted = F.transform(tokens, lambda t: F.when(
        t.startswith("'") | t.startswith('"'), _python_string_to_json(t)).otherwise(
        _python_structure_to_json(t)))
    clean = F.array_join(tokens, "") == text
    return F.when(clean, F.array_join(converted, ""))


# ---------------------------------------------------------------------------- records
def parse_object(text: Column, allow_literal: bool = False) -> Column:
    """VARIANT of a JSON object (or, if allowed, a dict literal); NULL if not an object."""
    v = F.try_parse_json(text)
    if allow_literal:
        v = F.coalesce(v, F.try_parse_json(literal_to_json(text)))
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def field_type(obj: Column, name: str) -> Column:
    """JSON type of a field: NULL if missing, 'VOID' for JSON null, else e.g. 'STRING'."""
    return F.schema_of_variant(F.try_variant_get(obj, f"$.{name}", "variant"))


def field_fits(obj: Column, name: str, kind: str) -> Column:
    """True when the field is missing, JSON null or of the declared kind and range."""
    t = field_type(obj, name)
    if kind == "string":
        ok = t == "STRING"
    elif kind in ("int32", "int64"):
        ok = t.isin(INTEGER_TYPES)
        if kind == "int32":
            v = F.try_variant_get(obj, f"$.{name}", "bigint")
            ok = ok & v.between(INT32_MIN, INT32_MAX)
    else:
        raise ValueError(f"unknown field kind {kind}")
    return t.isNull() | (t == "VOID") | F.coalesce(ok, F.lit(False))


def field_value(obj: Column, name: str, kind: str) -> Column:
    """The field's value when it fits its kind, else NULL."""
    spark_type = {"string": "string", "int32": "int", "int64": "bigint"}[kind]
    t = field_type(obj, name)
    v = F.try_variant_get(obj, f"$.{name}", spark_type)
    good = (t == "STRING") if kind == "string" else t.isin(INTEGER_TYPES)
    return F.when(good, v)


def has_known_key(obj: Column, fields) -> Column:
    present = [F.try_variant_get(obj, f"$.{name}", "variant").isNotNull() for name, _ in fields]
    out = present[0]
    for p in present[1:]:
        out = out | p
    return out


def reason(value: Column, fields, prefix: str | None = None,
           allow_literal: bool = False) -> Column:
    """The first reason a payload does not fit ``fields``, or 'ok'.

    Order: null_payload, empty_payload, invalid_utf8, missing_prefix (when a prefix is
    required), not_object, no_known_keys, wrong_type.
    """
    text = utf8_text(value)
    body = text
    has_prefix = F.lit(True)
    if prefix is not None:
        has_prefix = F.coalesce(text.startswith(prefix), F.lit(False))
        body = F.substring(text, len(prefix) + 1, 2_147_483_647)
    obj = parse_object(body, allow_literal)
    fits = None
    for name, kind in fields:
        f = field_fits(obj, name, kind)
        fits = f if fits is None else fits & f
    return (F.when(value.isNull(), NULL_PAYLOAD)
            .when(F.length(value) == 0, EMPTY_PAYLOAD)
            .when(text.isNull(), INVALID_UTF8)
            .when(~has_prefix, MISSING_PREFIX)
            .when(obj.isNull(), NOT_OBJECT)
            .when(~has_known_key(obj, fields), NO_KNOWN_KEYS)
            .when(~fits, WRONG_TYPE)
            .otherwise(OK))


def computed_once(df, **columns: Column):
    """Add columns through a one-row generator so each is evaluated once per row.

    Catalyst inlines a projected expression into every later reference and pushes filters
    on it down to the scan; for a costly parse that means parsing once per reference, in a
    filter that runs outside generated code. Generator output cannot be inlined or pushed
    through, so the parse happens exactly once.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
