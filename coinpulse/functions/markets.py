"""Column expressions over market-list snapshot documents.

A snapshot body is a JSON array with one object per listed market.  Each element
flattens to three names and six flags: ``market_event.warning`` and the five
``market_event.caution`` keys.  An absent or null flag is false.  A snapshot can
be loaded only when its body is a JSON array whose elements are all objects with
``market``, ``korean_name`` and ``english_name`` as JSON strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinpulse.functions import json as J
from coinpulse.schemas import MARKET_CAUTIONS

NAME_FIELDS = ["market", "korean_name", "english_name"]


def elements(body: Column) -> Column:
    """``array<variant>`` of the body's elements; NULL when the body is not a JSON array."""
    doc = J.parse(body)
    return F.when(J.looks_like_array(body), F.try_variant_get(doc, "$", "array<variant>"))


def is_object(element: Column) -> Column:
    return F.coalesce(J.json_type(element).startswith("OBJECT"), F.lit(False))


def string_member(element: Column, path: str) -> Column:
    return F.when(J.is_json_string(J.member(element, path)), F.try_variant_get(element, path, "string"))


def flag_member(element: Column, path: str) -> Column:
    value = J.member(element, path)
    return F.coalesce(F.when(J.json_type(value) == F.lit("BOOLEAN"),
                             F.try_variant_get(element, path, "boolean")), F.lit(False))


def is_loadable_element(element: Column) -> Column:
    ok = is_object(element)
    for name in NAME_FIELDS:
        ok = ok & J.is_json_string(J.member(element, f"$.{name}"))
    return F.coalesce(ok, F.lit(False))


def flatten_element(element: Column) -> Column:
    """``struct`` of the nine market-table columns of one element."""
    flags = [flag_member(element, "$.market_event.warning").alias("market_warning")]
    flags += [flag_member(element, f"$.market_event.caution.{key}").alias(name)
              for key, name in MARKET_CAUTIONS]
    names = [string_member(element, f"$.{name}").alias(name) for name in NAME_FIELDS]
    return F.struct(*names, *flags)
