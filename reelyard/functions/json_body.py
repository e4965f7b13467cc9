"""Typed access to fields of JSON request bodies.

Bodies are parsed once into Spark's VARIANT type, which keeps the JSON type of
every value, so a validator can tell the string "42" from the number 42, a
JSON null from an absent key, and an object from an array. Truncated or
otherwise unparseable JSON parses to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JavaScript white space and line terminators, which Number() trims.
_JS_SPACE = r"[\s\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000\uFEFF]"
_JS_DECIMAL = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
# An array, nested or not, that holds at most one string, number, boolean or null.
_ONE_ELEMENT = r'^\[+([^\[\]{},"]*|"(?:[^"\\]|\\.)*")\]+\z'


def parse_body(col: Column | str = "body") -> Column:
    """The body as a variant, NULL unless it is JSON. Of a repeated key the last value counts, as in JavaScript.

    Whether Spark parses repeated keys depends on a session setting; where it
    doesn't, the object is read key by key. Repeated keys deeper inside a body
    still need the setting.
    """
    col = F.col(col) if isinstance(col, str) else col
    # As the one element of an array, an object followed by anything else is not accepted.
    listed = F.from_json(F.concat(F.lit("["), col, F.lit("]")), "array<map<string,variant>>")
    entries = F.map_entries(F.get(listed, 0))
    last = F.filter(entries, lambda entry, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)),
                                                        lambda later: later["key"] == entry["key"]))
    by_key = F.when((F.size(listed) == 1) & col.rlike(r"^\s*\{"), F.to_variant_object(F.map_from_entries(last)))
    return F.coalesce(F.try_parse_json(col), by_key)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _path(name: str) -> str:
    return f"$.{name}"


def field(v: Column, name: str) -> Column:
    """The field as a variant; SQL NULL when the key is absent."""
    return F.try_variant_get(v, _path(name), "variant")


def json_type(v: Column, name: str) -> Column:
    """'STRING', 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE', 'BOOLEAN', 'VOID' (JSON null), ...; NULL when absent."""
    return F.schema_of_variant(field(v, name))


def present(v: Column, name: str) -> Column:
    return json_type(v, name).isNotNull()


def is_string(v: Column, name: str) -> Column:
    return F.coalesce(json_type(v, name) == "STRING", F.lit(False))


def string_field(v: Column, name: str) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(is_string(v, name), F.try_variant_get(v, _path(name), "string"))


def _digits_value(literal: Column, base: int) -> Column:
    """The double that a literal like 0xff stands for; of any length, infinite beyond the largest double."""
    digits = F.split(F.lower(F.substring(literal, 3, 1 << 20)), "")
    return F.aggregate(digits, F.lit(0.0), lambda value, digit: F.when(digit == "", value).otherwise(
        value * base + F.instr(F.lit("0123456789abcdef"), digit) - 1))


def js_number(v: Column, name: str) -> Column:
    """ECMAScript ToNumber of the field as a double; NULL when the key is absent.

    Numbers keep their value, strings are trimmed and read as decimal, hex,
    octal or binary literals ('' is 0), booleans are 1 or 0, JSON null is 0, an
    array of at most one element reads as the text of that element, and
    anything else is NaN.
    """
    t = json_type(v, name)
    written = F.try_variant_get(v, _path(name), "string")
    single = t.startswith("ARRAY<") & written.rlike(_ONE_ELEMENT)
    element = F.get(F.from_json(F.concat(F.lit("["), F.regexp_extract(written, _ONE_ELEMENT, 1), F.lit("]")),
                                "array<string>"), 0)
    text = F.when(single, F.coalesce(element, F.lit(""))).otherwise(written)
    trimmed = F.regexp_replace(text, rf"^{_JS_SPACE}+|{_JS_SPACE}+$", "")
    unsigned = F.regexp_replace(trimmed, r"^[+-]", "")
    sign = F.when(trimmed.startswith("-"), F.lit(-1.0)).otherwise(F.lit(1.0))
    decimal_value = F.when(trimmed.rlike(_JS_DECIMAL), trimmed.try_cast("double"))
    infinity = F.when(unsigned == "Infinity", sign * F.lit(float("inf")))
    radix = (F.when(trimmed.rlike(r"^0[xX][0-9a-fA-F]+\z"), _digits_value(trimmed, 16))
             .when(trimmed.rlike(r"^0[oO][0-7]+\z"), _digits_value(trimmed, 8))
             .when(trimmed.rlike(r"^0[bB][01]+\z"), _digits_value(trimmed, 2)))
    string_number = F.when(trimmed == "", F.lit(0.0)).otherwise(
        F.coalesce(decimal_value, infinity, radix, F.lit(float("nan"))))
    return (
        F.when(t.isNull(), None)
        .when((t == "STRING") | single, string_number)
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
              F.try_variant_get(v, _path(name), "double"))
        .when(t == "BOOLEAN", F.try_variant_get(v, _path(name), "boolean").cast("double"))
        .when(t == "VOID", F.lit(0.0))
        .otherwise(F.lit(float("nan"))))


def is_whole_in(x: Column, low: int, high: int) -> Column:
    """Whether a double is an integer within [low, high] (NaN and NULL fail)."""
    return F.coalesce((x == F.floor(x)) & (x >= low) & (x <= high) & ~F.isnan(x), F.lit(False))
