"""Decoding and validating tick messages.

A message is valid when its text is a JSON object in which

* ``code`` is a JSON string (kept exactly: case and spaces matter);
* ``trade_timestamp`` and ``timestamp`` are JSON numbers (a fraction is cut toward
  zero) or text of decimal digits;
* the five prices are JSON numbers or text of a decimal number (exponent form
  allowed), converted to ``decimal(38,18)`` straight from their text, never through
  binary floating point;
* ``change`` is present, as text or null.

Rules are checked in that order; the first one broken names the rejection
reason.  Invalid messages never reach the tick table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinpulse.functions import json as J
from coinpulse.schemas import PRICE_TYPE, TICK_FIELDS, TICK_PRICE_FIELDS, TICK_TIME_FIELDS

DIGITS = r"^[0-9]+\z"
DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
#: 0001-01-01 and 9999-12-31 as days since 1970.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896
REASONS = ["not_json", "bad_code", "bad_time", "bad_price", "bad_change"]


def _field_text(value: Column, doc: Column, field: str, kind: Column, as_written: bool) -> Column:
    """Text of a field: string content without quotes, or a number.

    Numbers are searched in the message only where parsing may have changed them: their
    spelling in all but whole numbers, their value in those kept as binary floating point."""
    as_text = F.try_variant_get(doc, f"$.{field}", "string")
    changed = (_is_number(kind) & ((kind != "BIGINT") | (as_text == "0"))) if as_written else kind.isin("DOUBLE", "FLOAT")
    return F.when(changed, F.coalesce(J.raw_number_text(value, field, as_text), as_text)).otherwise(as_text)


def decode(messages: DataFrame, fields: list[str] = TICK_FIELDS, as_written: bool = True) -> DataFrame:
    """Add ``parsed`` and, per field ``f``, its text ``f`` and JSON type ``f__type``.

    Fields are NULL when the message is not a JSON object, when the key is absent or when its
    value is null; if a message repeats a key, the last one counts.  Numbers have their
    spelling in the message, or any of the same value without ``as_written``.
    """
    value = F.col("value")
    with J.last_key_counts(messages.sparkSession):
        with_doc = messages.withColumn("__doc", J.parse(value))
    with_doc = with_doc.withColumn("parsed", F.col("__doc").isNotNull() & J.looks_like_object(value))
    cols = {}
    for field in fields:
        member = J.member(F.col("__doc"), f"$.{field}")
        kind = F.when(F.col("parsed"), J.json_type(member))
        cols[f"{field}__type"] = kind
    typed = with_doc.withColumns(cols)
    texts = {}
    for field in fields:
        kind = F.col(f"{field}__type")
        texts[field] = F.when(F.col("parsed") & (kind != F.lit("VOID")),
                              _field_text(value, F.col("__doc"), field, kind, as_written))
    return typed.withColumns(texts).drop("__doc")


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def _time_value(field: str) -> Column:
    text, kind = F.col(field), F.col(f"{field}__type")
    from_number = text.try_cast("decimal(38,18)").try_cast("long")
    from_text = F.when(text.rlike(DIGITS), text.try_cast("long"))
    return F.when(_is_number(kind), from_number).when(kind == F.lit("STRING"), from_text)


def _price_value(field: str, as_type=PRICE_TYPE) -> Column:
    text, kind = F.col(field), F.col(f"{field}__type")
    usable = _is_number(kind) | ((kind == F.lit("STRING")) & text.rlike(DECIMAL_TEXT))
    return F.when(usable, text.try_cast(as_type))


def validate(messages: DataFrame, more_numbers: tuple[str, ...] = ()) -> DataFrame:
    """Decode and type every message.

    Adds the nine typed fields (``code`` ... ``change_rate``), ``reject_reason``
    (NULL for a valid message) and ``is_valid``; keeps the input columns.  Fields named in
    ``more_numbers`` are read like prices, as double, but a message stays valid without them.
    """
    decoded = decode(messages, [*TICK_FIELDS, *more_numbers], as_written=False)
    typed = decoded.withColumns({
        "__code": F.when(F.col("code__type") == F.lit("STRING"), F.col("code")),
        **{f"__{f}": _time_value(f) for f in TICK_TIME_FIELDS},
        **{f"__{f}": _price_value(f) for f in TICK_PRICE_FIELDS},
        **{f"__{f}": _price_value(f, "double") for f in more_numbers},
        "__change_ok": F.coalesce(F.col("change__type").isin("VOID", "STRING"), F.lit(False)),
    })
    times_ok = F.col("__trade_timestamp").isNotNull() & F.col("__timestamp").isNotNull()
    prices_ok = F.lit(True)
    for f in TICK_PRICE_FIELDS:
        prices_ok = prices_ok & F.col(f"__{f}").isNotNull()
    reason = (F.when(~F.col("parsed"), F.lit("not_json"))
              .when(F.col("__code").isNull(), F.lit("bad_code"))
              .when(~times_ok, F.lit("bad_time"))
              .when(~prices_ok, F.lit("bad_price"))
              .when(~F.col("__change_ok"), F.lit("bad_change")))
    out = typed.withColumn("reject_reason", reason)
    out = out.withColumn("is_valid", F.col("reject_reason").isNull())
    fields = {
        "code": F.col("__code"),
        "trade_timestamp": F.col("__trade_timestamp"),
        "timestamp": F.col("__timestamp"),
        **{f: F.col(f"__{f}") for f in (*TICK_PRICE_FIELDS, *more_numbers)},
        "change": F.when(F.col("__change_ok"), F.col("change")),
    }
    helper = [c for c in out.columns if c.startswith("__") or c.endswith("__type")]
    checked = out.withColumns(fields).drop(*helper)
    # Per-run validation counters.  The metrics node also stops later filters on
    # ``is_valid`` from being pushed below the decoding, where they would repeat
    # the JSON parsing once per use of a field instead of once per message.
    return checked.observe(f"tick_validation_{uuid.uuid4().hex[:8]}",
                           F.count(F.lit(1)).alias("messages"),
                           F.sum(F.col("is_valid").cast("long")).alias("valid"))


def arrival() -> Column:
    """Arrival order of a message on the topic: broker time, then partition, then offset."""
    return F.struct(F.col("broker_time").alias("time"), F.col("kafka_partition").alias("partition"),
                    F.col("kafka_offset").alias("offset"))


def trade_date(trade_timestamp: Column) -> Column:
    """UTC calendar date of an epoch-millisecond timestamp, independent of session time zone.
    A time beyond the years 1 to 9999, say in microseconds, counts to the nearest day of them."""
    day = F.floor(trade_timestamp / F.lit(86_400_000))
    return F.date_from_unix_date(F.greatest(F.least(day, F.lit(LAST_DAY)), F.lit(FIRST_DAY)).cast("int"))


def minute_start_ms(epoch_ms: Column) -> Column:
    """Epoch-millisecond time floored to its minute, as a timestamp."""
    return F.timestamp_millis(epoch_ms - F.pmod(epoch_ms, F.lit(60_000)))


def minute_of(ts: Column) -> Column:
    """Timestamp floored to its minute (UTC arithmetic on microseconds)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(60_000_000)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))
