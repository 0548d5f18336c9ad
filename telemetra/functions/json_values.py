"""Typed access to parsed JSON messages held as Spark VARIANT values.

Absent and null are different in the envelope: an absent key gives SQL NULL from a path lookup,
while an explicit JSON null gives a variant null.  Bare NaN and Infinity numbers are not JSON, but
senders emit them; the parser keeps such messages by turning each bare token into a marker string
(a NUL character followed by the token) that the helpers below recognise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bare NaN, Infinity and -Infinity tokens outside JSON strings: the look-ahead requires an even
# number of unescaped quotes between the token and the end of the text.  A value is followed by a comma
# or a closing bracket, so a key is never taken for one.
_BARE_NONFINITE = (
    r'(-?Infinity|NaN)(?=[ \t\n\r]*[,\]}])(?=(?:[^"\\]++|\\.)*+(?:"(?:[^"\\]++|\\.)*+"(?:[^"\\]++|\\.)*+)*+$)'
)
_JSON_SPACES = " \t\n\r"
# The parser stops after the first value.  As the first of two array elements, a text that holds more
# than one value moves the second element, this mark, from its place.
_END = "~end~"
# Numbers that may be too large for a double: the parser gives an infinite one.
_HUGE_EXPONENT = r"[eE]\+?0*[1-9]\d\d"
_HUGE_DIGITS = 300


def decode_utf8(value: Column) -> Column:
    """Message bytes as text; null for null, empty or invalid UTF-8 values."""
    return F.try_validate_utf8(value.cast("string"))


def parse_alone(text: Column) -> Column:
    """The one JSON value that a text holds, as the first element of an array; null for other texts."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def _names_nonfinite(text: Column) -> Column:
    return F.contains(text, F.lit("NaN")) | F.contains(text, F.lit("Infinity"))


def _huge_number(text: Column) -> Column:
    """Whether a text may hold a number too large for a double."""
    return text.rlike(_HUGE_EXPONENT) | ((F.octet_length(text) >= _HUGE_DIGITS) & text.rlike(rf"\d{{{_HUGE_DIGITS}}}"))


def parse_json_object_marked(text: Column, first: Column | None = None) -> tuple[Column, Column]:
    """(parsed object, whether bare NaN/Infinity markers may occur in it); see parse_json_object.

    `first` may be a column already holding `parse_alone(text)`, so that the text is parsed
    once.  Only a message that needed the fallback, or that holds a number too large for a double, can
    have markers, so a genuine string that happens to start with a NUL character is never taken for one.
    """
    first = parse_alone(text) if first is None else first
    marked = F.regexp_replace(text, F.lit(_BARE_NONFINITE), F.lit('"\\\\u0000$1"'))
    parsed = F.when(first.isNotNull(), first).when(_names_nonfinite(text), parse_alone(marked))
    bare = F.btrim(text, F.lit(_JSON_SPACES))
    alone = F.startswith(bare, F.lit("{")) & F.endswith(bare, F.lit("}")) & (F.try_variant_get(parsed, "$[1]", "string") == _END)
    return (F.when(alone, F.try_variant_get(parsed, "$[0]", "variant")),
            (first.isNull() & _names_nonfinite(text)) | _huge_number(text))


def parse_json_object(text: Column) -> Column:
    """Text holding exactly one JSON object (white space around allowed), as a VARIANT; null when it doesn't.

    Duplicate keys keep their last value (the session must allow duplicate keys, see
    `allow_duplicate_keys`).  Bare NaN and Infinity are accepted as numbers and kept as markers.
    """
    return parse_json_object_marked(text)[0]


def json_text(v: Column, marked: Column) -> Column:
    """A value as JSON text; a number too large for a double becomes the marker of a bare Infinity."""
    js = F.to_json(v)
    infinite = marked & js.isin('"Infinity"', '"-Infinity"') & (F.schema_of_variant(v) == "DOUBLE")
    return F.when(infinite, F.concat(F.lit('"\\u0000'), F.substring(js, 2, 16))).otherwise(js)


def object_text(v: Column, marked: Column) -> Column:
    """An object as JSON text whose members are written by `json_text`; null stays null."""
    members = F.transform(F.map_entries(F.try_variant_get(v, "$", "map<string,variant>")),
                          lambda m: F.concat(json_string_text(m["key"]), F.lit(":"), json_text(m["value"], marked)))
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))


def allow_duplicate_keys(spark) -> None:
    """JSON objects with a repeated key keep its last value, as common JSON readers do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def get(msg: Column, path: str) -> Column:
    """The variant at a JSON path: SQL NULL when absent, a variant null when JSON null."""
    return F.try_variant_get(msg, path, "variant")


def is_string(v: Column) -> Column:
    return F.startswith(F.to_json(v), F.lit('"'))


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def string_or_null(v: Column) -> Column:
    """The JSON string as is; null when absent, null or not a string."""
    return F.when(v.isNotNull() & ~F.is_variant_null(v) & is_string(v), as_string(v))


def holds_value(text: Column) -> Column:
    """Not null, not '' and not any letter case of 'null'; nothing is trimmed."""
    return text.isNotNull() & (text != "") & (F.lower(text) != "null")


def restore_nonfinite(json_text: Column) -> Column:
    """JSON text with the markers of bare NaN and Infinity turned back into bare tokens."""
    return F.regexp_replace(json_text, F.lit('"\\\\u0000(-?Infinity|NaN)"'), F.lit("$1"))


# ---- tests on a value's JSON text ------------------------------------------------------------
# A value serialised once with to_json answers every type question with a string test, which
# keeps the generated code small and avoids repeated conversions.  `js` is SQL NULL when the key
# is absent.

def js_is_null(js: Column) -> Column:
    return js == F.lit("null")


def js_is_string(js: Column) -> Column:
    return F.startswith(js, F.lit('"'))


def js_is_object(js: Column) -> Column:
    return F.startswith(js, F.lit("{"))


def js_is_nonfinite(js: Column, marked: Column) -> Column:
    """The JSON text of a marker left by a bare NaN or Infinity, in a message with markers."""
    return marked & js.isin('"\\u0000NaN"', '"\\u0000Infinity"', '"\\u0000-Infinity"')


def js_stored_text(js: Column, s: Column, absent: str | None, marked: Column) -> Column:
    """Stored text from JSON text `js` and the string value `s` (set for strings only); a bare
    NaN or Infinity (in a message with markers) is stored as its token."""
    return (F.when(js.isNull(), F.lit(absent).cast("string"))
            .when(js_is_null(js), F.lit(None).cast("string"))
            .when(js_is_nonfinite(js, marked), F.substring(s, 2, 16))
            .when(js_is_string(js), s)
            .otherwise(js))


def js_is_truthy(js: Column) -> Column:
    """Truthiness of a JSON value from its text: absent, null, '', 0, false, [] and {} are false."""
    zero = ~js_is_string(js) & F.coalesce(js.try_cast("double") == 0, F.lit(False))
    return js.isNotNull() & ~js.isin("null", '""', "false", "[]", "{}") & ~zero


def json_string_text(s: Column) -> Column:
    """A SQL string as JSON string text (quoted and escaped)."""
    arr = F.to_json(F.array(s))
    return F.substring(arr, F.lit(2), F.length(arr) - 2)
