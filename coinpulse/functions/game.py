"""Column expressions over game records: coin picks and sell slots.

* ``coins`` holds a JSON array of market codes.  NULL, malformed or non-array
  text yields no picks; a JSON null element is a pick with a NULL coin; other
  elements keep their exact text (case and spaces matter).
* ``userSellTime_k`` holds a JSON object ``{"coin": code, "time": n}``.  coin is
  the string under the exact key ``coin``; time is the value under ``time`` only
  when it is a JSON integer within the 32-bit range.  Malformed or NULL text
  gives NULL for both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinpulse.functions import json as J

SELL_SLOTS = [(1, "userSellTime_1"), (2, "userSellTime_2"), (3, "userSellTime_3")]

_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def coin_picks(coins: Column) -> Column:
    """``array<string>`` of the picks, NULL when ``coins`` is not a JSON array."""
    doc = J.parse(coins)
    return F.when(J.looks_like_array(coins), F.try_variant_get(doc, "$", "array<string>"))


def sell_slot(slot: Column, doc: Column) -> Column:
    """``struct<slot:int, coin:string, time:int>`` for the parsed text of one sell slot."""
    coin, time = J.member(doc, "$.coin"), J.member(doc, "$.time")
    return F.struct(slot.alias("slot"),
                    F.when(J.is_json_string(coin), F.try_variant_get(doc, "$.coin", "string")).alias("coin"),
                    F.when(J.is_json_integer(time), F.try_variant_get(doc, "$.time", "int")).alias("time"))


def sell_slots() -> Column:
    """Array of the three parsed sell slots of a record, slot numbers 1 to 3."""
    # A lambda parses the text of each slot once for both of its fields.
    docs = F.array(*[F.struct(F.lit(k).alias("slot"), J.parse(F.col(name)).alias("doc")) for k, name in SELL_SLOTS])
    return F.transform(docs, lambda d: sell_slot(d["slot"], d["doc"]))


def is_valid_coins(coins: Column) -> Column:
    """A JSON array whose elements are all strings or nulls."""
    t = J.json_type(J.parse(coins))
    return F.coalesce(J.looks_like_array(coins) & t.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.lit(False))


def is_valid_sell_slot(slot_text: Column) -> Column:
    """A JSON object with a string ``coin`` and a 32-bit integer ``time``."""
    doc = J.parse(slot_text)
    time = J.member(doc, "$.time")
    valid = (J.looks_like_object(slot_text) & J.is_json_string(J.member(doc, "$.coin"))
             & J.is_json_integer(time)
             & F.try_variant_get(doc, "$.time", "bigint").between(_INT_MIN, _INT_MAX))
    return F.coalesce(valid, F.lit(False))


def outside_int_range(value: Column) -> Column:
    return value.isNotNull() & ~value.between(_INT_MIN, _INT_MAX)


def is_usable_balance(balance: Column) -> Column:
    """Balances that take part in ranking: neither NULL nor NaN."""
    return balance.isNotNull() & ~F.isnan(balance)


def in_cohort(balance: Column, threshold) -> Column:
    """Cohort membership for a literal threshold.  NaN ranks above every number and
    qualifies; NULL never does.  The explicit NaN test also keeps this filter out of
    Parquet row-group pruning, whose statistics leave NaN out."""
    if threshold is None:
        return F.lit(False)
    return (balance >= F.lit(float(threshold))) | F.isnan(balance)
