"""Typed access to fields of a parsed weather document (a ``VARIANT``).

A response body is parsed once with ``try_parse_json``; every field is then read
by path.  The helpers separate the three states a field can be in, because
they lead to different results:

* absent (the key, or a parent section, does not exist) - the field's default;
* explicit JSON ``null`` - NULL;
* present with a value - the value, when it can take the field's type.

A value "can take" a numeric type when it is a JSON number or a JSON string that
holds exactly a JSON number; integer types also need a whole number in range.
Text fields take JSON strings only.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text of a JSON number, as the JSON grammar defines it.
JSON_NUMBER_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

#: Text of a number without exponent whose decimals are all zero.
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+(\.0+)?$"

#: Text of a whole number that is surely in range of a type, which spares most values exact arithmetic.
_PLAIN_INT_PATTERNS = {
    "int": r"^-?(0|[1-9][0-9]{0,8})$",
    "bigint": r"^-?(0|[1-9][0-9]{0,17})$",
}

_INT_RANGES = {
    "int": (-(2**31), 2**31 - 1),
    "bigint": (-(2**63), 2**63 - 1),
}

#: Put behind a body before parsing, to see whether the body ends where its document does.
_END_MARK = "end of body"


@dataclass(frozen=True)
class Field:
    """One flattened column: its name, JSON path, Spark type and absent-key default."""

    name: str
    path: str
    type: str
    default: object = None


#: The 31 flattened fields of a current-weather document, in output order:
#: column name, JSON path, type and the value an absent key gets.
FIELDS: list[Field] = [
    Field("longitude", "$.coord.lon", "double"),
    Field("latitude", "$.coord.lat", "double"),
    Field("weather_id", "$.weather[0].id", "int", 0),
    Field("weather_main", "$.weather[0].main", "string", ""),
    Field("weather_description", "$.weather[0].description", "string", ""),
    Field("weather_icon", "$.weather[0].icon", "string", ""),
    Field("base", "$.base", "string", ""),
    Field("temp", "$.main.temp", "double"),
    Field("feels_like", "$.main.feels_like", "double"),
    Field("temp_min", "$.main.temp_min", "double"),
    Field("temp_max", "$.main.temp_max", "double"),
    Field("pressure", "$.main.pressure", "double"),
    Field("humidity", "$.main.humidity", "double"),
    Field("sea_level", "$.main.sea_level", "double"),
    Field("grnd_level", "$.main.grnd_level", "double"),
    Field("visibility", "$.visibility", "double"),
    Field("wind_speed", "$.wind.speed", "double"),
    Field("wind_deg", "$.wind.deg", "double"),
    Field("wind_gust", "$.wind.gust", "double"),
    Field("rain_1h", "$.rain['1h']", "double", 0.0),
    Field("clouds_all", "$.clouds.all", "double"),
    Field("dt", "$.dt", "bigint"),
    Field("sys_type", "$.sys.type", "int"),
    Field("sys_id", "$.sys.id", "bigint"),
    Field("country", "$.sys.country", "string", ""),
    Field("sunrise", "$.sys.sunrise", "bigint"),
    Field("sunset", "$.sys.sunset", "bigint"),
    Field("timezone", "$.timezone", "int"),
    Field("location_id", "$.id", "bigint"),
    Field("city_name", "$.name", "string", ""),
    Field("cod", "$.cod", "int", 0),
]

FIELD_NAMES = [f.name for f in FIELDS]

#: Sections that must be JSON objects for a document to be flattened.
REQUIRED_OBJECTS = ["$.coord", "$.main", "$.wind", "$.clouds", "$.sys"]

#: Every path the flattening knows, as dotted paths with ``[]`` for array elements.
KNOWN_PATHS = [
    "coord", "coord.lon", "coord.lat",
    "weather", "weather[]", "weather[].id", "weather[].main", "weather[].description",
    "weather[].icon",
    "base",
    "main", "main.temp", "main.feels_like", "main.temp_min", "main.temp_max",
    "main.pressure", "main.humidity", "main.sea_level", "main.grnd_level",
    "visibility",
    "wind", "wind.speed", "wind.deg", "wind.gust",
    "rain", "rain.1h",
    "clouds", "clouds.all",
    "dt",
    "sys", "sys.type", "sys.id", "sys.country", "sys.sunrise", "sys.sunset",
    "timezone", "id", "name", "cod",
]


def with_document(rows: DataFrame, name: str) -> DataFrame:
    """Replace ``body`` by its document, a ``VARIANT`` called ``name``.

    It is NULL unless the body is exactly one JSON object, white space around it aside.
    The parser stops after the first value and ignores the rest, so the body is parsed as
    the first of two array elements: text behind the object then breaks the array.

    Repeated keys keep their last occurrence only when the session allows
    duplicate keys (see :func:`wxspark.operators.parse.decode_responses`).
    """
    elements = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(f',"{_END_MARK}"]')))
    starts = F.ltrim(F.col("body"), F.lit(" \t\r\n")).startswith("{")
    more = F.try_variant_get("_elements", "$[2]", "variant").isNotNull()
    single = (F.try_variant_get("_elements", "$[1]", "string") == _END_MARK) & ~more
    others = [c for c in rows.columns if c != "body"]
    parsed = rows.select(*others, F.when(starts, elements).alias("_elements"))
    return parsed.select(*others, F.when(single, F.try_variant_get("_elements", "$[0]", "variant")).alias(name))


def node(doc: Column, path: str) -> Column:
    """The sub-document at ``path``; SQL NULL when the path does not exist."""
    return F.try_variant_get(doc, path, "variant")


def kind_of(n: Column) -> Column:
    """Type name of a sub-document: ``STRING``, ``BIGINT``, ``DECIMAL(p,s)``,
    ``DOUBLE``, ``BOOLEAN``, ``OBJECT<..>``, ``ARRAY<..>``, ``VOID`` for JSON null,
    or SQL NULL when the path is absent."""
    return F.schema_of_variant(n)


def _keys(path: str) -> list[str]:
    """The steps of a field's path: object keys, and ``[0]`` for the first element of an array."""
    return re.findall(r"\[0\]|\w+", path)


def _document_type(fields: list[tuple[list[str], str]]) -> str:
    """Type of a document that holds the given paths, each with a type of its own."""
    if not fields[0][0]:
        return fields[0][1]
    inner: dict[str, list] = {}
    for (first, *rest), leaf in fields:
        inner.setdefault(first, []).append((rest, leaf))
    if "[0]" in inner:
        return f"array<{_document_type(inner['[0]'])}>"
    return "struct<" + ", ".join(f"`{key}`: {_document_type(below)}" for key, below in inner.items()) + ">"


def read_fields(doc: Column, leaf: str, fields: list[Field]) -> Column:
    """All ``fields`` of a document read as type ``leaf`` in one pass, NULL where that fails."""
    return F.try_variant_get(doc, "$", _document_type([(_keys(f.path), leaf) for f in fields]))


def section_in(read: Column, path: str) -> Column:
    """The section at ``path`` in the result of :func:`read_fields`; NULL unless it is a JSON object."""
    for key in _keys(path):
        read = F.get(read, 0) if key == "[0]" else read.getField(key)
    return read


def field_in(read: Column, field: Field) -> Column:
    """One field in the result of :func:`read_fields`."""
    return section_in(read, field.path)


def typed_value(field: Field, found: Column | None, text: Column, number: Column | None) -> tuple[Column, Column]:
    """``(value, bad)`` for one field.

    ``text`` is its sub-document as a string, ``found`` the sub-document itself (for fields with
    a default) and ``number`` the same as a number (for ``double`` fields).  ``value`` applies the absent-key default, NULL for explicit
    nulls and for values that cannot take the type; ``bad`` flags a present, non-null value
    that cannot take the field's type.
    """
    if field.type == "string":
        fits, typed = kind_of(found) == "STRING", text
    elif field.type == "double":
        fits, typed = text.rlike(JSON_NUMBER_PATTERN), number
    else:
        plain, exact = text.rlike(_PLAIN_INT_PATTERNS[field.type]), text.try_cast("decimal(38,18)")
        is_whole = text.rlike(WHOLE_NUMBER_PATTERN) | (exact == F.floor(exact))
        fits = plain | (text.rlike(JSON_NUMBER_PATTERN) & is_whole & exact.between(*_INT_RANGES[field.type]))
        typed = F.when(plain, text.try_cast(field.type)).otherwise(exact.cast(field.type))
    fits = F.coalesce(fits, F.lit(False))
    value = F.when(fits, typed)
    if field.default is not None:
        value = F.when(found.isNull(), F.lit(field.default).cast(field.type)).otherwise(value)
    return value, text.isNotNull() & ~fits
