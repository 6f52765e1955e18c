"""Geolocation answers: JSON decoding, the city-suffix trim and map-position checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpulse.functions.numbers import strict_double

#: Latitude limit of the dashboard's web-mercator map; longitudes span ±180.
MAX_LATITUDE = 85.05112878
MAX_LONGITUDE = 180.0
#: The geolocation service names cities with a 3-byte suffix ('市'); the dashboard
#: shows the name without its last 3 UTF-8 bytes, whatever they are.
CITY_SUFFIX_BYTES = 3

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _typed(doc: Column, path: str, kinds: tuple[str, ...], target: str) -> Column:
    """``doc`` at ``path`` as ``target`` when its JSON type is one of ``kinds``."""
    node = F.try_variant_get(doc, path, "variant")
    return F.when(F.schema_of_variant(node).isin(*kinds),
                  F.try_variant_get(doc, path, target))


def json_document(body: Column) -> Column:
    """The body as a VARIANT when it is a JSON object, else null.

    Escaped (``\\u5357``) and raw Unicode decode alike.
    """
    doc = F.try_parse_json(body)
    return F.when(F.schema_of_variant(doc).startswith("OBJECT"), doc)


def json_string(doc: Column, path: str) -> Column:
    return _typed(doc, path, ("STRING",), "string")


def json_int(doc: Column, path: str) -> Column:
    return _typed(doc, path, _INTEGER_TYPES, "int")


def json_number_text(doc: Column, path: str) -> Column:
    """A coordinate written as text (or as a JSON number), read as a decimal number."""
    node = F.try_variant_get(doc, path, "variant")
    kind = F.schema_of_variant(node)
    return (F.when(kind == "STRING", strict_double(F.try_variant_get(doc, path, "string")))
            .when(kind.isin("DOUBLE", "FLOAT", *_INTEGER_TYPES) | kind.startswith("DECIMAL"),
                  F.try_variant_get(doc, path, "double")))


def trim_city_suffix(city: Column, suffix_bytes: int = CITY_SUFFIX_BYTES) -> Column:
    """Drop the last ``suffix_bytes`` bytes: '北京市' -> '北京', 'Norvale' -> 'Norv'.

    Null when the name is shorter, or when the cut leaves invalid UTF-8.
    """
    raw = city.cast("binary")
    kept = F.octet_length(city) - F.lit(suffix_bytes)
    cut = F.when(kept >= 0, F.substring(raw, F.lit(1), kept))
    return F.try_validate_utf8(cut.cast("string"))


def valid_position(lng: Column, lat: Column) -> Column:
    """True when both coordinates exist and fit the map; false otherwise (never null)."""
    return F.coalesce(
        lng.isNotNull() & lat.isNotNull()
        & lng.between(-MAX_LONGITUDE, MAX_LONGITUDE)
        & lat.between(-MAX_LATITUDE, MAX_LATITUDE),
        F.lit(False))
