"""The same queries written independently in DuckDB SQL, used to check the Spark jobs.

Each constant is one query over views named after the tables (``game_records``,
``ticker_messages``, ``market_snapshots``).  They are plain single-node
statements: correct on small tables, with no concern for scale.  DuckDB raises
on malformed JSON, so every extraction is guarded by ``json_valid``.
"""

from __future__ import annotations

# -- game records ---------------------------------------------------------------------------

_SLOT = """
  CASE WHEN json_type({c}) = 'OBJECT' AND json_type({c}, '$.coin') = 'VARCHAR'
       THEN json_extract_string({c}, '$.coin') END AS coin_{k},
  CASE WHEN json_type({c}) = 'OBJECT'
        AND json_type({c}, '$.time') IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST(json_extract_string({c}, '$.time') AS BIGINT) BETWEEN -2147483648 AND 2147483647
       THEN CAST(json_extract_string({c}, '$.time') AS INTEGER) END AS time_{k}"""

GAME_BASE = """
WITH src AS (
  SELECT *, CASE WHEN json_valid(coins) THEN coins END AS j_coins,
    CASE WHEN json_valid(userSellTime_1) THEN userSellTime_1 END AS j_s1,
    CASE WHEN json_valid(userSellTime_2) THEN userSellTime_2 END AS j_s2,
    CASE WHEN json_valid(userSellTime_3) THEN userSellTime_3 END AS j_s3
  FROM game_records),
g AS (
  SELECT record_id, landed_at, userName, coins, leverage, aiRecommend_1, aiRecommend_2, balance,
    TRY_CAST(remainingTime_1 AS INTEGER) AS rt1, TRY_CAST(remainingTime_2 AS INTEGER) AS rt2,
    remainingTime_3 AS rt3,
    CASE WHEN json_type(j_coins) = 'ARRAY'
         THEN from_json(j_coins, '["VARCHAR"]') END AS picks,""" + ",".join(
    _SLOT.format(c=f"j_s{k}", k=k) for k in (1, 2, 3)) + """
  FROM src),
thr AS (SELECT quantile_disc(balance, 0.9) AS t FROM g WHERE balance IS NOT NULL AND NOT isnan(balance)),
top AS (SELECT g.* FROM g, thr WHERE g.balance >= thr.t OR isnan(g.balance)),
"""


def _picks(src: str) -> str:
    return f"SELECT record_id, balance, unnest(picks) AS coin FROM {src} WHERE picks IS NOT NULL"


def _slots(src: str) -> str:
    return " UNION ALL ".join(
        f"SELECT record_id, balance, {k} AS slot, coin_{k} AS coin, time_{k} AS time FROM {src} "
        f"WHERE coin_{k} IS NOT NULL" for k in (1, 2, 3))


def _share(src: str, key: str, rounded: bool = False) -> str:
    ratio = "CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () * 100"
    if rounded:
        ratio = f"CAST(round(CAST(CAST({ratio} AS VARCHAR) AS DECIMAL(38,17)), 2) AS DOUBLE)"
    return f"SELECT {key}, count(*) AS count, {ratio} AS ratio FROM {src} GROUP BY {key}"


def _mean_balance(src: str, key: str) -> str:
    return f"SELECT {key}, avg(balance) AS avg_balance FROM {src} GROUP BY {key}"


def _sell_time_avg(src: str) -> str:
    return (f"SELECT avg(time_1) AS avg_sell_time_1, avg(time_2) AS avg_sell_time_2, "
            f"avg(time_3) AS avg_sell_time_3 FROM {src}")


def _coin_avg_sell_time(src: str) -> str:
    return f"SELECT coin, avg(time) AS avg_sell_time FROM ({_slots(src)}) GROUP BY coin"


COIN_RATIO = GAME_BASE + f"p AS ({_picks('g')}) " + _share("p", "coin")
PAGE_TIME_AVG = GAME_BASE + "x AS (SELECT 1) SELECT avg(rt1) AS avg_time_1, avg(rt2) AS avg_time_2, avg(rt3) AS avg_time_3 FROM g"
SELL_TIME_AVG = GAME_BASE + "x AS (SELECT 1) " + _sell_time_avg("g")
COIN_AVG_SELL_TIME = GAME_BASE + "x AS (SELECT 1) " + _coin_avg_sell_time("g")
COIN_SLOT_AVG_SELL_TIME = GAME_BASE + f"s AS ({_slots('g')}) " + (
    "SELECT slot, coin, count(*) AS sells, avg(time) AS avg_sell_time FROM s GROUP BY slot, coin")
LEVERAGE_RATIO = GAME_BASE + "x AS (SELECT 1) " + _share("g", "leverage")
LEVERAGE_AVG_BALANCE = GAME_BASE + "x AS (SELECT 1) " + _mean_balance("g", "leverage")
AI_RECOMMEND_1_RATIO = GAME_BASE + "x AS (SELECT 1) " + _share("g", "aiRecommend_1")
AI_RECOMMEND_2_RATIO = GAME_BASE + "x AS (SELECT 1) " + _share("g", "aiRecommend_2")
AI_RECOMMEND_1_AVG_BALANCE = GAME_BASE + "x AS (SELECT 1) " + _mean_balance("g", "aiRecommend_1")
AI_RECOMMEND_2_AVG_BALANCE = GAME_BASE + "x AS (SELECT 1) " + _mean_balance("g", "aiRecommend_2")
AI_RECOMMEND_COMBO_AVG_BALANCE = GAME_BASE + "x AS (SELECT 1) " + (
    "SELECT aiRecommend_1, aiRecommend_2, count(*) AS count, avg(balance) AS avg_balance "
    "FROM g GROUP BY aiRecommend_1, aiRecommend_2")
AVG_BALANCE = GAME_BASE + "x AS (SELECT 1) SELECT avg(balance) AS avg_balance FROM g"
BALANCE_THRESHOLD = GAME_BASE + "x AS (SELECT 1) SELECT t AS threshold FROM thr"
TOP_10_PERCENT_COIN_RATIO = GAME_BASE + f"p AS ({_picks('top')}) " + _share("p", "coin", rounded=True)
TOP_10_PERCENT_AVG_SELL_TIME_BY_CATEGORY = GAME_BASE + "x AS (SELECT 1) " + _sell_time_avg("top")
TOP_10_PERCENT_COIN_AVG_SELL_TIME = GAME_BASE + "x AS (SELECT 1) " + _coin_avg_sell_time("top")
TOP_10_PERCENT_LEVERAGE_RATIO = GAME_BASE + "x AS (SELECT 1) " + _share("top", "leverage")
TOP_10_PERCENT_LEVERAGE_AVG_BALANCE = GAME_BASE + "x AS (SELECT 1) " + _mean_balance("top", "leverage")
TOP_10_PERCENT_AI_RECOMMEND_1_RATIO = GAME_BASE + "x AS (SELECT 1) " + _share("top", "aiRecommend_1")
TOP_10_PERCENT_AI_RECOMMEND_2_RATIO = GAME_BASE + "x AS (SELECT 1) " + _share("top", "aiRecommend_2")
TOP_10_PERCENT_AI_RECOMMEND_1_AVG_BALANCE = GAME_BASE + "x AS (SELECT 1) " + _mean_balance("top", "aiRecommend_1")
TOP_10_PERCENT_AI_RECOMMEND_2_AVG_BALANCE = GAME_BASE + "x AS (SELECT 1) " + _mean_balance("top", "aiRecommend_2")

CLICKSTREAM_SCAN = """
SELECT userName, coins, TRY_CAST(remainingTime_1 AS INTEGER) AS remainingTime_1,
  TRY_CAST(remainingTime_2 AS INTEGER) AS remainingTime_2, remainingTime_3,
  userSellTime_1, userSellTime_2, userSellTime_3, leverage, aiRecommend_1, aiRecommend_2, balance
FROM game_records"""
COIN_PICKS = GAME_BASE + """x AS (SELECT 1)
SELECT record_id, CAST(generate_subscripts(picks, 1) - 1 AS INTEGER) AS position, unnest(picks) AS coin
FROM g WHERE picks IS NOT NULL"""
SELL_SLOTS = GAME_BASE + "x AS (SELECT 1) SELECT record_id, slot, coin, time FROM (" + _slots("g") + ")"
CLICKSTREAM_DEDUP = """
SELECT record_id, any_value(landed_at) AS landed_at, any_value(userName) AS userName,
  any_value(coins) AS coins, any_value(leverage) AS leverage, any_value(balance) AS balance
FROM game_records GROUP BY record_id"""
BALANCE_HISTOGRAM = """
SELECT CAST(floor(balance / 100000) * 100000 AS DOUBLE) AS bucket_start, count(*) AS count,
  avg(leverage) AS avg_leverage
FROM game_records WHERE balance IS NOT NULL AND NOT isnan(balance) GROUP BY 1"""
PLAYER_SUMMARY = """
SELECT userName, count(*) AS games, avg(balance) AS avg_balance, max(leverage) AS max_leverage,
  avg(CAST(aiRecommend_1 AS DOUBLE)) AS ai_share
FROM game_records WHERE userName IS NOT NULL GROUP BY userName"""
PLAYER_LEADERBOARD = """
WITH p AS (SELECT userName, max(balance) AS best_balance, count(*) AS games FROM game_records
           WHERE userName IS NOT NULL AND balance IS NOT NULL AND NOT isnan(balance) GROUP BY userName),
r AS (SELECT *, CAST(rank() OVER (ORDER BY best_balance DESC) AS INTEGER) AS rank FROM p)
SELECT userName, best_balance, games, rank FROM r WHERE rank <= 100"""
COIN_PICK_PAIRS = GAME_BASE + """s AS (
  SELECT DISTINCT record_id, rid, coin FROM (
    SELECT record_id, row_number() OVER () AS rid, unnest(picks) AS coin FROM g WHERE picks IS NOT NULL)
  WHERE coin IS NOT NULL)
SELECT a.coin AS coin_a, b.coin AS coin_b, count(*) AS records
FROM s a JOIN s b ON a.rid = b.rid AND a.coin < b.coin GROUP BY 1, 2"""
COHORT_COIN_LIFT = GAME_BASE + f"""pa AS ({_picks('g')}), pt AS ({_picks('top')}),
a AS (SELECT coin, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS all_share
      FROM pa WHERE coin IS NOT NULL GROUP BY coin),
t AS (SELECT coin, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS top_share
      FROM pt WHERE coin IS NOT NULL GROUP BY coin),
n AS (SELECT count(*) AS k FROM t)
SELECT a.coin, a.all_share,
  CASE WHEN n.k = 0 THEN NULL ELSE coalesce(t.top_share, 0.0) END AS top_share,
  CASE WHEN n.k = 0 THEN NULL ELSE coalesce(t.top_share, 0.0) END / a.all_share AS lift
FROM a CROSS JOIN n LEFT JOIN t ON a.coin = t.coin"""
TOP_DECILE_COHORT = GAME_BASE + """x AS (SELECT 1)
SELECT record_id, userName, coins, leverage, aiRecommend_1, aiRecommend_2, balance FROM top"""

# -- tick messages --------------------------------------------------------------------------

_NUM = "('UBIGINT', 'BIGINT', 'DOUBLE')"
_DEC = r"'-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _text(field: str) -> str:
    return (f"CASE WHEN parsed THEN json_type(j, '$.{field}') END AS {field}_t, "
            f"CASE WHEN parsed THEN json_extract_string(j, '$.{field}') END AS {field}_s")


def _time(field: str) -> str:
    return (f"CASE WHEN {field}_t IN {_NUM} THEN TRY_CAST(trunc(TRY_CAST({field}_s AS DECIMAL(38,18))) AS BIGINT) "
            f"WHEN {field}_t = 'VARCHAR' AND regexp_full_match({field}_s, '[0-9]+') "
            f"THEN TRY_CAST({field}_s AS BIGINT) END AS {field}")


def _price(field: str) -> str:
    return (f"CASE WHEN {field}_t IN {_NUM} OR ({field}_t = 'VARCHAR' AND regexp_full_match({field}_s, {_DEC})) "
            f"THEN TRY_CAST({field}_s AS DECIMAL(38,18)) END AS {field}")


_PRICES = ["high_price", "low_price", "trade_price", "change_price", "change_rate"]
_FIELDS = ["code", "trade_timestamp", "timestamp"] + _PRICES[:3] + ["change"] + _PRICES[3:]

TICK_BASE = """
WITH m0 AS (SELECT kafka_partition, kafka_offset, broker_time, value,
             CASE WHEN json_valid(value) THEN value END AS j FROM ticker_messages),
m AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS parsed FROM m0),
f AS (SELECT *, """ + ", ".join(_text(x) for x in _FIELDS) + """ FROM m),
v AS (SELECT kafka_partition, kafka_offset, broker_time, value, parsed,
        CASE WHEN code_t = 'VARCHAR' THEN code_s END AS code, """ + ", ".join(
    [_time("trade_timestamp"), _time("timestamp")] + [_price(p) for p in _PRICES]) + """,
        CASE WHEN change_t = 'VARCHAR' THEN change_s END AS change,
        (change_t IS NULL OR change_t IN ('NULL', 'VARCHAR')) AS change_ok
      FROM f),
r AS (SELECT *, CASE WHEN NOT parsed THEN 'not_json' WHEN code IS NULL THEN 'bad_code'
                     WHEN trade_timestamp IS NULL OR timestamp IS NULL THEN 'bad_time'
                     WHEN high_price IS NULL OR low_price IS NULL OR trade_price IS NULL
                       OR change_price IS NULL OR change_rate IS NULL THEN 'bad_price'
                     WHEN NOT change_ok THEN 'bad_change' END AS reason FROM v),
ok AS (SELECT * FROM r WHERE reason IS NULL),
fw AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY code, trade_timestamp
         ORDER BY broker_time, kafka_partition, kafka_offset) = 1),
"""
_NINE = ", ".join(_FIELDS)
_ALLOW = ("('KRW-BTC', 'KRW-ETH', 'KRW-DOGE', 'KRW-BIGTIME', 'KRW-SUI', 'KRW-UXLINK', "
          "'KRW-SOL', 'KRW-XRP', 'KRW-SXP')")

TICK_VALIDATE = TICK_BASE + f"x AS (SELECT 1) SELECT kafka_partition, kafka_offset, {_NINE} FROM ok"
TICK_ALLOWLIST_FILTER = TICK_BASE + f"x AS (SELECT 1) SELECT kafka_partition, kafka_offset, {_NINE} FROM ok WHERE code IN {_ALLOW}"
TICK_QUARANTINE = TICK_BASE + "x AS (SELECT 1) SELECT kafka_partition, kafka_offset, broker_time, value FROM r WHERE reason IS NOT NULL"
TICK_REJECT_REASONS = TICK_BASE + "x AS (SELECT 1) SELECT reason, count(*) AS messages FROM r WHERE reason IS NOT NULL GROUP BY reason"
TICK_PARTITION_COUNTS = TICK_BASE + """x AS (SELECT 1)
SELECT kafka_partition, count(*) AS messages, count(*) FILTER (WHERE reason IS NULL) AS valid,
  count(*) FILTER (WHERE reason IS NOT NULL) AS rejected, min(kafka_offset) AS first_offset,
  max(kafka_offset) AS last_offset FROM r GROUP BY kafka_partition"""
TICK_LATE_ARRIVALS = TICK_BASE + """x AS (SELECT 1)
SELECT kafka_partition, kafka_offset, code, trade_timestamp,
  CAST(epoch_us(broker_time) // 1000 - trade_timestamp AS BIGINT) AS lateness_ms
FROM ok WHERE epoch_us(broker_time) // 1000 - trade_timestamp > 60000"""
TICK_INGEST_FIRST_WRITE = TICK_BASE + f"x AS (SELECT 1) SELECT {_NINE} FROM fw"
TICK_INGEST_ALLOWLIST_UPSERT = TICK_BASE + f"""x AS (SELECT 1)
SELECT {_NINE} FROM ok WHERE code IN {_ALLOW}
QUALIFY row_number() OVER (PARTITION BY code, trade_timestamp
                           ORDER BY broker_time DESC, kafka_partition DESC, kafka_offset DESC) = 1"""
TICK_LATEST_PER_CODE = TICK_BASE + """x AS (SELECT 1)
SELECT code, trade_timestamp, trade_price, change, change_rate, timestamp FROM fw
QUALIFY row_number() OVER (PARTITION BY code ORDER BY trade_timestamp DESC) = 1"""
TICK_CANDLES_1M = TICK_BASE + """x AS (SELECT 1)
SELECT code, make_timestamp((trade_timestamp - trade_timestamp % 60000) * 1000) AS minute_start,
  arg_min(trade_price, trade_timestamp) AS open, max(trade_price) AS high, min(trade_price) AS low,
  arg_max(trade_price, trade_timestamp) AS close, count(*) AS ticks
FROM fw GROUP BY 1, 2"""
TICK_DAILY_STATS = TICK_BASE + """x AS (SELECT 1)
SELECT code, CAST(make_timestamp(trade_timestamp * 1000) AS DATE) AS trade_date,
  arg_min(trade_price, trade_timestamp) AS first_price, arg_max(trade_price, trade_timestamp) AS last_price,
  max(trade_price) AS high, min(trade_price) AS low, count(*) AS ticks
FROM fw GROUP BY 1, 2"""
TICK_DUPLICATE_STATS = TICK_BASE + """x AS (SELECT 1)
SELECT code, count(*) AS messages, count(DISTINCT trade_timestamp) AS keys,
  count(*) - count(DISTINCT value) AS exact_repeats,
  count(DISTINCT value) - count(DISTINCT trade_timestamp) AS resends
FROM ok GROUP BY code"""
DEDUP_POLICY_DIFF = TICK_BASE + f"""a AS (SELECT * FROM ok WHERE code IN {_ALLOW}),
fa AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY code, trade_timestamp
         ORDER BY broker_time, kafka_partition, kafka_offset) = 1),
la AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY code, trade_timestamp
         ORDER BY broker_time DESC, kafka_partition DESC, kafka_offset DESC) = 1)
SELECT fa.code, fa.trade_timestamp, fa.timestamp AS first_timestamp, la.timestamp AS last_timestamp,
  fa.trade_price AS first_trade_price, la.trade_price AS last_trade_price
FROM fa JOIN la USING (code, trade_timestamp)
WHERE fa.timestamp IS DISTINCT FROM la.timestamp OR fa.high_price IS DISTINCT FROM la.high_price
   OR fa.low_price IS DISTINCT FROM la.low_price OR fa.trade_price IS DISTINCT FROM la.trade_price
   OR fa.change IS DISTINCT FROM la.change OR fa.change_price IS DISTINCT FROM la.change_price
   OR fa.change_rate IS DISTINCT FROM la.change_rate"""
TICK_TOPIC_PUBLISH = "SELECT value FROM ticker_messages"

# -- market snapshots -----------------------------------------------------------------------

_CAUTIONS = [("PRICE_FLUCTUATIONS", "price_fluctuations"), ("TRADING_VOLUME_SOARING", "trading_volume_soaring"),
             ("DEPOSIT_AMOUNT_SOARING", "deposit_amount_soaring"),
             ("GLOBAL_PRICE_DIFFERENCES", "global_price_differences"),
             ("CONCENTRATION_OF_SMALL_ACCOUNTS", "concentration_of_small_accounts")]


def _flag(path: str, name: str) -> str:
    return (f"coalesce(CASE WHEN json_type(el, '{path}') = 'BOOLEAN' "
            f"THEN CAST(json_extract_string(el, '{path}') AS BOOLEAN) END, false) AS {name}")


def _name(field: str) -> str:
    return f"CASE WHEN json_type(el, '$.{field}') = 'VARCHAR' THEN json_extract_string(el, '$.{field}') END AS {field}"


MARKET_BASE = """
WITH s0 AS (SELECT snapshot_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS body
            FROM market_snapshots),
s AS (SELECT snapshot_id, fetched_at, body, coalesce(json_type(body) = 'ARRAY', false) AS is_array FROM s0),
raw AS (SELECT snapshot_id, fetched_at, unnest(from_json(b, '["JSON"]')) AS el,
          CAST(generate_subscripts(from_json(b, '["JSON"]'), 1) - 1 AS INTEGER) AS position
        FROM (SELECT snapshot_id, fetched_at, CASE WHEN is_array THEN body END AS b FROM s) WHERE b IS NOT NULL),
e AS (SELECT snapshot_id, fetched_at, position, json_type(el) = 'OBJECT' AS is_obj, """ + ", ".join(
    [_name("market"), _name("korean_name"), _name("english_name"),
     _flag("$.market_event.warning", "market_warning")]
    + [_flag(f"$.market_event.caution.{k}", n) for k, n in _CAUTIONS]) + """ FROM raw),
chk AS (SELECT s.snapshot_id, s.fetched_at, s.is_array,
          CASE WHEN s.is_array THEN CAST(json_array_length(s.body) AS INTEGER) END AS elements,
          s.is_array AND coalesce(bool_and(e.is_obj AND e.market IS NOT NULL AND e.korean_name IS NOT NULL
                                           AND e.english_name IS NOT NULL), true) AS accepted,
          count(DISTINCT e.market) AS dm
        FROM s LEFT JOIN e USING (snapshot_id) GROUP BY s.snapshot_id, s.fetched_at, s.is_array, s.body),
acc AS (SELECT e.* FROM e JOIN chk USING (snapshot_id) WHERE chk.accepted),
mt AS (SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY market
         ORDER BY fetched_at DESC, snapshot_id DESC, position DESC) = 1),
"""
_MCOLS = ("market, korean_name, english_name, market_warning, price_fluctuations, trading_volume_soaring, "
          "deposit_amount_soaring, global_price_differences, concentration_of_small_accounts")

MARKET_SNAPSHOT_CHECK = MARKET_BASE + """x AS (SELECT 1)
SELECT snapshot_id, fetched_at, accepted, elements,
  CASE WHEN accepted THEN CAST(dm AS INTEGER) END AS distinct_markets,
  CASE WHEN accepted THEN CAST(elements - dm AS INTEGER) END AS repeated FROM chk"""
MARKET_FLATTEN = MARKET_BASE + f"x AS (SELECT 1) SELECT snapshot_id, position, {_MCOLS} FROM e WHERE is_obj"
MARKET_TABLE_LOAD = MARKET_BASE + f"x AS (SELECT 1) SELECT {_MCOLS} FROM mt"
FLAGGED_MARKETS = MARKET_BASE + """x AS (SELECT 1)
SELECT market, english_name, market_warning,
  CAST(price_fluctuations AS INTEGER) + CAST(trading_volume_soaring AS INTEGER)
  + CAST(deposit_amount_soaring AS INTEGER) + CAST(global_price_differences AS INTEGER)
  + CAST(concentration_of_small_accounts AS INTEGER) AS cautions
FROM mt WHERE market_warning OR price_fluctuations OR trading_volume_soaring OR deposit_amount_soaring
  OR global_price_differences OR concentration_of_small_accounts"""
MARKET_CAUTION_SUMMARY = MARKET_BASE + """x AS (SELECT 1)
SELECT split_part(market, '-', 1) AS quote, count(*) AS markets,
  CAST(sum(CAST(market_warning AS INTEGER)) AS BIGINT) AS market_warning,
  CAST(sum(CAST(price_fluctuations AS INTEGER)) AS BIGINT) AS price_fluctuations,
  CAST(sum(CAST(trading_volume_soaring AS INTEGER)) AS BIGINT) AS trading_volume_soaring,
  CAST(sum(CAST(deposit_amount_soaring AS INTEGER)) AS BIGINT) AS deposit_amount_soaring,
  CAST(sum(CAST(global_price_differences AS INTEGER)) AS BIGINT) AS global_price_differences,
  CAST(sum(CAST(concentration_of_small_accounts AS INTEGER)) AS BIGINT) AS concentration_of_small_accounts
FROM mt GROUP BY 1"""
MARKET_LISTING_CHANGES = MARKET_BASE + """ids AS (
  SELECT snapshot_id, fetched_at, lag(snapshot_id) OVER (ORDER BY fetched_at, snapshot_id) AS prev_id
  FROM chk WHERE accepted),
pres AS (SELECT DISTINCT snapshot_id, market FROM acc)
SELECT i.snapshot_id, i.fetched_at, p.market, 'listed' AS change FROM ids i JOIN pres p USING (snapshot_id)
WHERE i.prev_id IS NOT NULL AND p.market NOT IN (SELECT market FROM pres q WHERE q.snapshot_id = i.prev_id)
UNION ALL
SELECT i.snapshot_id, i.fetched_at, p.market, 'delisted' AS change FROM ids i JOIN pres p ON p.snapshot_id = i.prev_id
WHERE p.market NOT IN (SELECT market FROM pres q WHERE q.snapshot_id = i.snapshot_id)"""
TICK_MARKET_ENRICH = TICK_BASE.rstrip().rstrip(",") + ",\nlp AS (" + """
  SELECT code, trade_timestamp, trade_price FROM fw
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY trade_timestamp DESC) = 1),
""" + MARKET_BASE.replace("WITH s0 AS", "s0 AS", 1) + """x AS (SELECT 1)
SELECT lp.code, lp.trade_timestamp, lp.trade_price, mt.english_name, mt.korean_name, mt.market_warning,
  mt.price_fluctuations OR mt.trading_volume_soaring OR mt.deposit_amount_soaring
  OR mt.global_price_differences OR mt.concentration_of_small_accounts AS any_caution
FROM lp LEFT JOIN mt ON lp.code = mt.market"""

# -- players ----------------------------------------------------------------------------------

COIN_RECOMMENDATIONS = GAME_BASE + """p AS (
  SELECT rid, userName, unnest(list_distinct(picks)) AS coin
  FROM (SELECT row_number() OVER () AS rid, * FROM g) WHERE picks IS NOT NULL),
s AS (SELECT * FROM p WHERE coin IS NOT NULL),
w AS (SELECT coin, count(*) AS n FROM s GROUP BY coin),
l AS (SELECT a.coin AS a, b.coin AS c, count(*) AS both FROM s a JOIN s b ON a.rid = b.rid AND a.coin <> b.coin
      GROUP BY 1, 2 HAVING count(*) * 1000 >= (SELECT count(*) FROM game_records)),
h AS (SELECT DISTINCT userName, coin FROM s WHERE userName IS NOT NULL),
k AS (SELECT h.userName, l.c AS coin, max(CAST(l.both AS DOUBLE) / w.n) AS score
      FROM h JOIN l ON h.coin = l.a JOIN w ON w.coin = l.a GROUP BY 1, 2)
SELECT userName, CAST(row_number() OVER (PARTITION BY userName ORDER BY score DESC, coin) AS INTEGER) AS rank, coin, score
FROM k ANTI JOIN h USING (userName, coin)
QUALIFY row_number() OVER (PARTITION BY userName ORDER BY score DESC, coin) <= 5"""

PLAYER_RETENTION = """
WITH a AS (SELECT DISTINCT userName, CAST(landed_at AS DATE) AS day FROM game_records WHERE userName IS NOT NULL),
f AS (SELECT userName, min(day) AS first_date FROM a GROUP BY userName),
n AS (SELECT first_date, count(*) AS everyone FROM f GROUP BY first_date)
SELECT first_date, CAST(day - first_date AS INTEGER) AS day_number, count(*) AS players,
  CAST(count(*) AS DOUBLE) / any_value(everyone) AS share
FROM a JOIN f USING (userName) JOIN n USING (first_date) GROUP BY 1, 2"""

PLAYER_COHORT_SHARE = GAME_BASE + """x AS (SELECT 1)
SELECT userName, count(*) AS games, count(*) FILTER (WHERE balance >= t OR isnan(balance)) AS cohort_games,
  CAST(count(*) FILTER (WHERE balance >= t OR isnan(balance)) AS DOUBLE) / count(*) AS share
FROM g, thr WHERE userName IS NOT NULL GROUP BY userName"""

# -- feed monitoring, market pages ------------------------------------------------------------

TICK_GAP_REPORT = TICK_BASE + """n AS (SELECT max(broker_time) AS latest FROM ticker_messages),
o AS (SELECT code, broker_time AS gap_start,
        lead(broker_time) OVER (PARTITION BY code ORDER BY broker_time) AS gap_end FROM ok),
d AS (SELECT code, gap_start, gap_end, epoch_us(coalesce(gap_end, latest)) - epoch_us(gap_start) AS us FROM o, n)
SELECT code, gap_start, gap_end, us // 1000000 AS gap_seconds FROM d WHERE us > 3600000000"""

TICK_FIELD_PROFILE = """
WITH j AS (SELECT broker_time, CASE WHEN json_valid(value) THEN value END AS v FROM ticker_messages),
k AS (SELECT broker_time, v, unnest(json_keys(v)) AS field FROM j WHERE json_type(v) = 'OBJECT'),
t AS (SELECT broker_time, field, json_type(json_extract(v, '$."' || field || '"')) AS kind FROM k)
SELECT field, CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'UHUGEINT', 'DOUBLE') THEN 'number'
                   ELSE lower(kind) END AS json_type,
  count(*) AS messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen FROM t GROUP BY 1, 2"""

TICK_VWAP_1M = TICK_BASE + """q AS (
  SELECT *, CASE WHEN json_type(value, '$.trade_volume') IN """ + _NUM + """
                   OR regexp_full_match(json_extract_string(value, '$.trade_volume'), """ + _DEC + """)
                 THEN TRY_CAST(json_extract_string(value, '$.trade_volume') AS DOUBLE) END AS volume FROM fw),
u AS (SELECT *, CASE WHEN volume > 0 THEN volume END AS v FROM q)
SELECT code, make_timestamp((trade_timestamp - trade_timestamp % 60000) * 1000) AS minute_start,
  sum(CAST(trade_price AS DOUBLE) * v) / sum(v) AS vwap, coalesce(sum(v), 0.0) AS volume, count(*) AS ticks
FROM u GROUP BY 1, 2"""

MARKET_WARNING_EPISODES = MARKET_BASE + """w AS (
  SELECT market, fetched_at, market_warning FROM acc
  QUALIFY row_number() OVER (PARTITION BY market, fetched_at ORDER BY snapshot_id DESC, position DESC) = 1),
c AS (SELECT *, coalesce(lag(market_warning) OVER (PARTITION BY market ORDER BY fetched_at), false) AS before FROM w),
e2 AS (SELECT market, fetched_at AS started_at, market_warning,
         lead(fetched_at) OVER (PARTITION BY market ORDER BY fetched_at) AS ended_at FROM c WHERE market_warning <> before)
SELECT market, started_at, ended_at FROM e2 WHERE market_warning"""

_ALL_BASES = (TICK_BASE + GAME_BASE.strip().replace("WITH src AS", "src AS", 1)
              + MARKET_BASE.strip().replace("WITH s0 AS", "s0 AS", 1))

MARKET_DAILY_REPORT = _ALL_BASES + f"""
ds AS (SELECT code, CAST(make_timestamp(trade_timestamp * 1000) AS DATE) AS report_date,
         arg_min(trade_price, trade_timestamp) AS first_price, arg_max(trade_price, trade_timestamp) AS last_price,
         count(*) AS ticks FROM fw GROUP BY 1, 2),
pk AS (SELECT coin AS code, CAST(landed_at AS DATE) AS report_date, count(*) AS picks
       FROM (SELECT landed_at, unnest(picks) AS coin FROM g WHERE picks IS NOT NULL) WHERE coin IS NOT NULL GROUP BY 1, 2),
d AS (SELECT * FROM ds FULL JOIN pk USING (code, report_date))
SELECT d.code, report_date, korean_name, english_name, first_price, last_price,
  CASE WHEN first_price <> 0 THEN (CAST(last_price AS DOUBLE) - CAST(first_price AS DOUBLE)) / CAST(first_price AS DOUBLE) END AS price_change,
  coalesce(ticks, 0) AS ticks, coalesce(picks, 0) AS picks,
  (SELECT arg_max(a.market_warning, (a.fetched_at, a.snapshot_id, a.position)) FROM acc a
   WHERE a.market = d.code AND CAST(a.fetched_at AS DATE) <= d.report_date) AS market_warning
FROM d LEFT JOIN mt ON mt.market = d.code"""

MARKET_CODE_RECONCILE = _ALL_BASES + f"""
i AS (
  SELECT market AS code, 1 AS t, 0 AS l, 0 AS m, 0 AS p, 0 AS s FROM mt
  UNION ALL SELECT market, 0, 1, 0, 0, 0 FROM acc WHERE snapshot_id =
    (SELECT snapshot_id FROM chk WHERE accepted ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1)
  UNION ALL SELECT code, 0, 0, 1, 0, 0 FROM ok
  UNION ALL SELECT coin, 0, 0, 0, 1, 0 FROM ({_picks('g')}) WHERE coin IS NOT NULL
  UNION ALL SELECT coin, 0, 0, 0, 0, 1 FROM ({_slots('g')}))
SELECT code, max(t) > 0 AS in_market_table, max(l) > 0 AS listed, CAST(sum(m) AS BIGINT) AS messages,
  CAST(sum(p) AS BIGINT) AS picks, CAST(sum(s) AS BIGINT) AS sells FROM i GROUP BY code"""

CHECK_SQL = {
    "coin_recommendations": COIN_RECOMMENDATIONS,
    "player_retention": PLAYER_RETENTION,
    "player_cohort_share": PLAYER_COHORT_SHARE,
    "tick_gap_report": TICK_GAP_REPORT,
    "tick_field_profile": TICK_FIELD_PROFILE,
    "tick_vwap_1m": TICK_VWAP_1M,
    "market_warning_episodes": MARKET_WARNING_EPISODES,
    "market_daily_report": MARKET_DAILY_REPORT,
    "market_code_reconcile": MARKET_CODE_RECONCILE,
    "coin_ratio": COIN_RATIO,
    "page_time_avg": PAGE_TIME_AVG,
    "sell_time_avg": SELL_TIME_AVG,
    "coin_avg_sell_time": COIN_AVG_SELL_TIME,
    "coin_slot_avg_sell_time": COIN_SLOT_AVG_SELL_TIME,
    "leverage_ratio": LEVERAGE_RATIO,
    "leverage_avg_balance": LEVERAGE_AVG_BALANCE,
    "ai_recommend_1_ratio": AI_RECOMMEND_1_RATIO,
    "ai_recommend_2_ratio": AI_RECOMMEND_2_RATIO,
    "ai_recommend_1_avg_balance": AI_RECOMMEND_1_AVG_BALANCE,
    "ai_recommend_2_avg_balance": AI_RECOMMEND_2_AVG_BALANCE,
    "ai_recommend_combo_avg_balance": AI_RECOMMEND_COMBO_AVG_BALANCE,
    "avg_balance": AVG_BALANCE,
    "balance_threshold": BALANCE_THRESHOLD,
    "top_10_percent_coin_ratio": TOP_10_PERCENT_COIN_RATIO,
    "top_10_percent_avg_sell_time_by_category": TOP_10_PERCENT_AVG_SELL_TIME_BY_CATEGORY,
    "top_10_percent_coin_avg_sell_time": TOP_10_PERCENT_COIN_AVG_SELL_TIME,
    "top_10_percent_leverage_ratio": TOP_10_PERCENT_LEVERAGE_RATIO,
    "top_10_percent_leverage_avg_balance": TOP_10_PERCENT_LEVERAGE_AVG_BALANCE,
    "top_10_percent_ai_recommend_1_ratio": TOP_10_PERCENT_AI_RECOMMEND_1_RATIO,
    "top_10_percent_ai_recommend_2_ratio": TOP_10_PERCENT_AI_RECOMMEND_2_RATIO,
    "top_10_percent_ai_recommend_1_avg_balance": TOP_10_PERCENT_AI_RECOMMEND_1_AVG_BALANCE,
    "top_10_percent_ai_recommend_2_avg_balance": TOP_10_PERCENT_AI_RECOMMEND_2_AVG_BALANCE,
    "clickstream_scan": CLICKSTREAM_SCAN,
    "coin_picks": COIN_PICKS,
    "sell_slots": SELL_SLOTS,
    "clickstream_dedup": CLICKSTREAM_DEDUP,
    "balance_histogram": BALANCE_HISTOGRAM,
    "player_summary": PLAYER_SUMMARY,
    "player_leaderboard": PLAYER_LEADERBOARD,
    "coin_pick_pairs": COIN_PICK_PAIRS,
    "cohort_coin_lift": COHORT_COIN_LIFT,
    "top_decile_cohort": TOP_DECILE_COHORT,
    "tick_validate": TICK_VALIDATE,
    "tick_allowlist_filter": TICK_ALLOWLIST_FILTER,
    "tick_quarantine": TICK_QUARANTINE,
    "tick_reject_reasons": TICK_REJECT_REASONS,
    "tick_partition_counts": TICK_PARTITION_COUNTS,
    "tick_late_arrivals": TICK_LATE_ARRIVALS,
    "tick_ingest_first_write": TICK_INGEST_FIRST_WRITE,
    "tick_ingest_allowlist_upsert": TICK_INGEST_ALLOWLIST_UPSERT,
    "tick_latest_per_code": TICK_LATEST_PER_CODE,
    "tick_latest_stream": TICK_LATEST_PER_CODE,
    "tick_candles_1m": TICK_CANDLES_1M,
    "tick_candles_stream": TICK_CANDLES_1M,
    "tick_daily_stats": TICK_DAILY_STATS,
    "tick_duplicate_stats": TICK_DUPLICATE_STATS,
    "dedup_policy_diff": DEDUP_POLICY_DIFF,
    "tick_topic_publish": TICK_TOPIC_PUBLISH,
    "market_snapshot_check": MARKET_SNAPSHOT_CHECK,
    "market_flatten": MARKET_FLATTEN,
    "market_table_load": MARKET_TABLE_LOAD,
    "flagged_markets": FLAGGED_MARKETS,
    "market_caution_summary": MARKET_CAUTION_SUMMARY,
    "market_listing_changes": MARKET_LISTING_CHANGES,
    "tick_market_enrich": TICK_MARKET_ENRICH,
}
