"""DuckDB SQL stating what the price-capture queries return, over views named after the tables."""

from pregao.queries.reports_sql import DECIMAL_TEXT

_PATH = """'$."' || asset || '"."' || vs_currency || '"'"""

# Price at body[asset][vs_currency]: a JSON number, or a string holding a decimal number.
PRICE_EXPR = f"""CASE WHEN json_valid(body) THEN
    CASE json_type(json_extract(body, {_PATH}))
        WHEN 'UBIGINT' THEN CAST(json_extract(body, {_PATH}) AS DOUBLE)
        WHEN 'BIGINT' THEN CAST(json_extract(body, {_PATH}) AS DOUBLE)
        WHEN 'DOUBLE' THEN CAST(json_extract(body, {_PATH}) AS DOUBLE)
        WHEN 'HUGEINT' THEN CAST(json_extract(body, {_PATH}) AS DOUBLE)
        WHEN 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(body, {_PATH}), '{DECIMAL_TEXT}')
                                 THEN TRY_CAST(json_extract_string(body, {_PATH}) AS DOUBLE) END
    END END"""

VALID_CTE = f"""
priced AS (SELECT *, {PRICE_EXPR} AS preco FROM quote_responses),
valid AS (SELECT DISTINCT response_id, asset, vs_currency, captured_at, preco FROM priced
          WHERE status_code = 200 AND preco IS NOT NULL)"""

UTC = "timezone('UTC', captured_at)"
HOUR = f"timezone('UTC', date_trunc('hour', {UTC}))"

EXTRACT_PRICE_SQL = "WITH " + VALID_CTE + """
SELECT response_id, asset, vs_currency, captured_at, status_code, preco FROM priced"""

VALID_QUOTES_SQL = "WITH " + VALID_CTE + "\nSELECT * FROM valid"

SPLIT_TIME_SQL = f"""
SELECT DISTINCT response_id, strftime({UTC}, '%Y-%m-%d') AS date, strftime({UTC}, '%H:%M:%S') AS time
FROM quote_responses"""

FORMAT_PRICE_SQL = "WITH " + VALID_CTE + """
SELECT response_id, preco, printf('%.2f', preco) AS texto FROM valid"""

TICK_JSON_SQL = "WITH " + VALID_CTE + f"""
SELECT response_id, '{{"date":"' || strftime({UTC}, '%Y-%m-%d') || '","time":"' || strftime({UTC}, '%H:%M:%S')
       || '","btc_price_usd":"' || printf('%.2f', preco) || '"}}' AS registro
FROM valid WHERE asset = 'bitcoin' AND vs_currency = 'usd'"""

DEDUPE_CAPTURES_SQL = """
SELECT response_id, asset, vs_currency, captured_at, status_code, body, count(*) AS copias
FROM quote_responses GROUP BY ALL"""

STATUS_WINDOWS_SQL = "WITH " + VALID_CTE + f""",
caps AS (SELECT DISTINCT response_id, asset, captured_at, status_code,
                status_code = 200 AND preco IS NOT NULL AS valida FROM priced)
SELECT asset, {HOUR} AS hora, count(*) AS total,
       count(*) FILTER (WHERE valida) AS validas,
       count(*) FILTER (WHERE status_code = 429) AS limitadas,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS falhas_servidor,
       count(*) FILTER (WHERE status_code = 200 AND NOT valida) AS sem_preco
FROM caps GROUP BY asset, hora"""

OHLC_SQL = "WITH " + VALID_CTE + f"""
SELECT asset, vs_currency, {HOUR} AS hora,
       arg_min(preco, (captured_at, response_id)) AS abertura, max(preco) AS maxima,
       min(preco) AS minima, arg_max(preco, (captured_at, response_id)) AS fechamento,
       count(*) AS n
FROM valid GROUP BY asset, vs_currency, hora"""

MOVING_AVERAGE_SQL = "WITH " + VALID_CTE + """
SELECT response_id, asset, vs_currency, captured_at,
       avg(preco) OVER w AS media_1h, count(preco) OVER w AS n_1h
FROM valid
WINDOW w AS (PARTITION BY asset, vs_currency ORDER BY captured_at
             RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND CURRENT ROW)"""

JUMP_ALERTS_SQL = "WITH " + VALID_CTE + """,
lagged AS (SELECT *, lag(preco) OVER (PARTITION BY asset, vs_currency
                                      ORDER BY captured_at, response_id) AS preco_anterior
           FROM valid)
SELECT response_id, asset, vs_currency, captured_at, preco, preco_anterior,
       preco / preco_anterior - 1 AS variacao
FROM lagged WHERE preco_anterior IS NOT NULL AND preco_anterior <> 0
  AND abs(preco / preco_anterior - 1) > 0.05"""

OUTAGE_SESSIONS_SQL = "WITH " + VALID_CTE + """,
caps AS (SELECT DISTINCT response_id, asset, captured_at, status_code,
                status_code = 200 AND preco IS NOT NULL AS valida FROM priced),
failed AS (SELECT * FROM caps WHERE NOT valida),
flagged AS (SELECT *, CASE WHEN lag(captured_at) OVER w IS NULL
                             OR captured_at - lag(captured_at) OVER w > INTERVAL 10 MINUTES
                           THEN 1 ELSE 0 END AS novo
            FROM failed WINDOW w AS (PARTITION BY asset ORDER BY captured_at, response_id)),
numbered AS (SELECT *, sum(novo) OVER (PARTITION BY asset ORDER BY captured_at, response_id
                                       ROWS UNBOUNDED PRECEDING) AS sessao FROM flagged)
SELECT asset, min(captured_at) AS inicio, max(captured_at) AS fim, count(*) AS falhas,
       count(*) FILTER (WHERE status_code = 429) AS limitadas
FROM numbered GROUP BY asset, sessao"""

# Exact percentiles (rank ceil(q * n)); the query's estimates must lie within its tolerance.
DAILY_PERCENTILES_EXACT_SQL = "WITH " + VALID_CTE + f""",
r AS (SELECT asset, vs_currency, CAST({UTC} AS DATE) AS dia, preco,
             row_number() OVER (PARTITION BY asset, vs_currency, CAST({UTC} AS DATE) ORDER BY preco) AS k,
             count(*) OVER (PARTITION BY asset, vs_currency, CAST({UTC} AS DATE)) AS n
      FROM valid)
SELECT asset, vs_currency, dia, any_value(n) AS n,
       max(preco) FILTER (WHERE k = ceil(0.5 * n)) AS p50,
       max(preco) FILTER (WHERE k = ceil(0.9 * n)) AS p90,
       max(preco) FILTER (WHERE k = ceil(0.99 * n)) AS p99
FROM r GROUP BY asset, vs_currency, dia"""

DISTINCT_ASSETS_EXACT_SQL = "WITH " + VALID_CTE + f"""
SELECT {HOUR} AS hora, count(DISTINCT asset) AS ativos,
       count(DISTINCT asset) FILTER (WHERE status_code = 200 AND preco IS NOT NULL) AS ativos_validos
FROM priced GROUP BY hora"""

COMOVEMENT_SQL = "WITH " + VALID_CTE + f""",
closes AS (
    SELECT asset, CAST({UTC} AS DATE) AS dia, arg_max(preco, (captured_at, response_id)) AS fechamento
    FROM valid WHERE vs_currency = 'usd' AND preco > 0 GROUP BY ALL),
returns AS (
    SELECT a.asset, a.dia, ln(a.fechamento / b.fechamento) AS r
    FROM closes a JOIN closes b ON b.asset = a.asset AND b.dia = a.dia - 1),
paired AS (
    SELECT a.asset, a.r AS y, b.r AS x FROM returns a JOIN returns b ON b.dia = a.dia AND b.asset = 'bitcoin'),
fitted AS (
    SELECT asset, count(*) AS dias, count(*) >= 3 AND min(x) < max(x) AS moveu, min(y) < max(y) AS variou,
           avg(x * y) - avg(x) * avg(y) AS xy, avg(x * x) - avg(x) * avg(x) AS xx, avg(y * y) - avg(y) * avg(y) AS yy
    FROM paired GROUP BY asset)
SELECT c.asset, coalesce(f.dias, 0) AS dias, CASE WHEN moveu AND variou THEN xy / sqrt(xx * yy) END AS correlacao,
       CASE WHEN moveu THEN xy / xx END AS beta
FROM (SELECT DISTINCT asset FROM closes WHERE asset <> 'bitcoin') c LEFT JOIN fitted f USING (asset)"""
