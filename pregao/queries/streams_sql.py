"""DuckDB SQL stating what the streaming queries return once their input is drained."""

from pregao.queries.layers_sql import LAYER_ROW_COUNTS_SQL
from pregao.queries.quotes_sql import VALID_CTE
from pregao.queries.reports_sql import DECIMAL_TEXT, INGESTED_ROWS_SQL

_BTC = """'$."bitcoin"."usd"'"""
BTC_PRICE = f"""CASE WHEN json_valid(body) THEN
    CASE json_type(json_extract(body, {_BTC}))
        WHEN 'UBIGINT' THEN CAST(json_extract(body, {_BTC}) AS DOUBLE)
        WHEN 'BIGINT' THEN CAST(json_extract(body, {_BTC}) AS DOUBLE)
        WHEN 'DOUBLE' THEN CAST(json_extract(body, {_BTC}) AS DOUBLE)
        WHEN 'HUGEINT' THEN CAST(json_extract(body, {_BTC}) AS DOUBLE)
        WHEN 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(body, {_BTC}), '{DECIMAL_TEXT}')
                                 THEN TRY_CAST(json_extract_string(body, {_BTC}) AS DOUBLE) END
    END END"""

PRICE_TICKS_SQL = f"""
WITH t AS (
    SELECT DISTINCT response_id, strftime(timezone('UTC', captured_at), '%Y-%m-%d') AS date,
           strftime(timezone('UTC', captured_at), '%H:%M:%S') AS time,
           printf('%.2f', {BTC_PRICE}) AS btc_price_usd
    FROM quote_responses WHERE status_code = 200 AND {BTC_PRICE} IS NOT NULL)
SELECT response_id, date, time, btc_price_usd,
       '{{"date":"' || date || '","time":"' || time || '","btc_price_usd":"' || btc_price_usd || '"}}'
       AS tick_json
FROM t"""

STREAMED_INGEST_SQL = INGESTED_ROWS_SQL

LATEST_PRICES_SQL = "WITH " + VALID_CTE + """
SELECT asset, vs_currency, arg_max(response_id, (captured_at, response_id)) AS response_id,
       max(captured_at) AS captured_at, arg_max(preco, (captured_at, response_id)) AS preco
FROM valid GROUP BY asset, vs_currency"""

STREAMED_LAYER_COUNTS_SQL = LAYER_ROW_COUNTS_SQL
