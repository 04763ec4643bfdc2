"""Column expressions for reading JSON text held in string columns.

Text is parsed once into a VARIANT (``try_parse_json``); malformed or truncated
text becomes NULL instead of failing the job.  The VARIANT keeps each value's
JSON type, which the jobs need: a sell time must be a JSON integer, not the text
``"7"`` or the fraction ``1.5``; a tick code must be a JSON string.  All of it
runs inside the JVM, within whole-stage code generation, with no Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# JSON whitespace, used to anchor checks on the first and last characters of a document.
_WS = "[ \\t\\r\\n]*"
_END = "end of document"


@contextmanager
def last_key_counts(spark: SparkSession) -> Iterator[None]:
    """For DataFrames built inside, JSON objects that repeat a key parse, and its last value
    counts; otherwise such text is malformed.  The session's own setting comes back after."""
    setting = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def parse(text: Column) -> Column:
    """VARIANT of the JSON text, NULL when the text is not one complete JSON value.

    Spark's parser ignores what follows a complete value.  Inside an array that ends
    with a marker, such text breaks the array or moves the marker.
    """
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    complete = ((F.try_variant_get(framed, "$[1]", "string") == F.lit(_END))
                & F.try_variant_get(framed, "$[2]", "variant").isNull())
    return F.when(complete, F.try_variant_get(framed, "$[0]", "variant"))


def member(doc: Column, path: str) -> Column:
    """The VARIANT at ``path`` of ``doc``; NULL when absent (JSON null stays a null VARIANT)."""
    return F.try_variant_get(doc, path, "variant")


def json_type(value: Column) -> Column:
    """Type name of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    VOID (JSON null), OBJECT<...> or ARRAY<...>; NULL when the value is absent."""
    return F.schema_of_variant(value)


def is_json_string(value: Column) -> Column:
    return json_type(value) == F.lit("STRING")


def is_json_integer(value: Column) -> Column:
    """True for JSON numbers written without fraction or exponent that fit 64 bits."""
    return json_type(value) == F.lit("BIGINT")


_JSON_SPACE = " \t\r\n"


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(_JSON_SPACE))


def looks_like_object(text: Column) -> Column:
    """Text that starts with ``{`` and ends with ``}`` (JSON whitespace allowed)."""
    t = _trimmed(text)
    return t.startswith("{") & t.endswith("}")


def looks_like_array(text: Column) -> Column:
    t = _trimmed(text)
    return t.startswith("[") & t.endswith("]")


def raw_number_text(text: Column, key: str, value: Column) -> Column:
    """Spelling of the JSON number under ``key`` exactly as written (``5.1e-07``, ``12.0``).

    ``value`` is the number's text as parsed.  Only a spelling of the same value counts,
    so a nested object with the same key does not stand in for it.
    """
    pattern = f'"{key}"{_WS}:{_WS}(-?[0-9][0-9.eE+-]*)'
    spellings = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    return F.get(F.filter(spellings, lambda s: s.try_cast("double") == value.try_cast("double")), F.lit(0))
