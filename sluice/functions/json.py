"""Lenient, exact field extraction from JSON text.

Messages are parsed once into a VARIANT with ``try_parse_json`` (invalid JSON gives NULL)
and each field is read with its JSON type checked, so a quoted number and a bare number
can be told apart without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
DIGITS = r"^[0-9]+\z"
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse(text: Column) -> Column:
    """VARIANT of a JSON document, NULL when the text is not one valid JSON value.

    The parser stops after the first value, so the text is parsed as the first element of an array that a
    sentinel closes: anything after the value breaks the array or moves the sentinel."""
    return F.call_function("try_parse_json", F.concat(F.lit("["), text, F.lit("\n,1]")))


def only_value(parsed: Column, as_type: str = "variant") -> Column:
    """The document itself as ``as_type``, if nothing but white space follows it and it has that type."""
    second = F.call_function("try_variant_get", parsed, F.lit("$[1]"), F.lit("string"))
    third = F.call_function("try_variant_get", parsed, F.lit("$[2]"))
    return F.when((second == "1") & third.isNull(), F.call_function("try_variant_get", parsed, F.lit("$[0]"), F.lit(as_type)))


def fields_type(keys: list[str]) -> str:
    """The type of an object whose ``keys`` are read in one pass, each as a VARIANT (NULL when absent)."""
    return "struct<" + ",".join(f"`{key.replace('`', '``')}`:variant" for key in keys) + ">"


def as_text(value: Column) -> Column:
    """A VARIANT scalar as text (a string's content, a number's digits)."""
    return _as_string(value)


def _field(doc: Column, key: str) -> Column:
    path = "$." + key if key.isidentifier() else "$['" + key + "']"
    return F.call_function("try_variant_get", doc, F.lit(path))


def _kind(value: Column) -> Column:
    return F.call_function("schema_of_variant", value)


def _as_string(value: Column) -> Column:
    return F.call_function("try_variant_get", value, F.lit("$"), F.lit("string"))


def json_string(doc: Column, key: str) -> Column:
    """A field that is a JSON string, kept exactly; any other JSON type gives NULL."""
    value = _field(doc, key)
    return F.when(_kind(value) == "STRING", _as_string(value))


def json_integer(doc: Column, key: str) -> Column:
    """A JSON integer, or a string of decimal digits, as BIGINT; anything else is NULL."""
    value = _field(doc, key)
    kind = _kind(value)
    text = _as_string(value)
    return (F.when(kind.isin(*INTEGER_TYPES), F.call_function("try_variant_get", value, F.lit("$"), F.lit("bigint")))
            .when((kind == "STRING") & text.rlike(DIGITS), text.try_cast("bigint")))


def json_number(doc: Column, key: str) -> Column:
    """A JSON number, or a numeric string, as DOUBLE; anything else is NULL."""
    value = _field(doc, key)
    kind = _kind(value)
    text = _as_string(value)
    numeric = kind.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return (F.when(numeric, F.call_function("try_variant_get", value, F.lit("$"), F.lit("double")))
            .when((kind == "STRING") & text.rlike(NUMERIC_TEXT), text.try_cast("double")))


def first_present(doc: Column, keys: list[str], reader) -> Column:
    """Read the first key of ``keys`` that holds a usable value (the earlier key wins)."""
    return F.coalesce(*[reader(doc, k) for k in keys])


def kind(value: Column) -> Column:
    """JSON type name of a VARIANT value (``BIGINT``, ``STRING``, ``DECIMAL(3,1)``, ...)."""
    return F.call_function("schema_of_variant", value)


def typed(value: Column, value_kind: Column, wanted: str, text: Column | None = None) -> Column:
    """A VARIANT value of known JSON type read as ``string``, ``integer`` or ``number``."""
    text = _as_string(value) if text is None else text
    if wanted == "string":
        return F.when(value_kind == "STRING", text)
    if wanted == "integer":
        return (F.when(value_kind.isin(*INTEGER_TYPES),
                       F.call_function("try_variant_get", value, F.lit("$"), F.lit("bigint")))
                .when((value_kind == "STRING") & text.rlike(DIGITS), text.try_cast("bigint")))
    if wanted == "number":
        numeric = value_kind.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | value_kind.startswith("DECIMAL")
        return (F.when(numeric, F.call_function("try_variant_get", value, F.lit("$"), F.lit("double")))
                .when((value_kind == "STRING") & text.rlike(NUMERIC_TEXT), text.try_cast("double")))
    raise ValueError(wanted)
