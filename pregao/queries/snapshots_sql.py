"""DuckDB SQL stating what the snapshot queries return, over views named after the tables.

The CTE blocks chain: newest landing delivery -> refined rows -> merged set ``m`` ->
calendar ``cal`` -> ``silver`` -> ``gold`` / daily series.
"""

# Newest delivery of each (indice, data) and its raw rows.
NEWEST_DELIVERY_CTE = """
deliveries AS (
    SELECT indice, data, lote_id, max(recebido_em) AS recebido_em,
           row_number() OVER (PARTITION BY indice, data
                              ORDER BY max(recebido_em) DESC, lote_id DESC) AS ordem,
           count(*) OVER (PARTITION BY indice, data) AS entregas
    FROM landing_rows GROUP BY indice, data, lote_id),
newest_rows AS (
    SELECT l.* FROM landing_rows l
    JOIN deliveries d ON d.indice = l.indice AND d.data = l.data AND d.lote_id = l.lote_id
    WHERE d.ordem = 1)"""

# Spark rounds a double to decimal from its shortest decimal text, half up.
REFINE_SELECT = """
    SELECT acao, regexp_replace(tipo, '\\s+', '_', 'g') AS tipo,
           TRY_CAST(trunc(qtde_teorica) AS BIGINT) AS qtd_teorica,
           TRY_CAST(CAST(part_pct AS VARCHAR) AS DECIMAL(5,3)) AS participacao,
           data, codigo, indice, lote_id"""

REFINED_CTE = NEWEST_DELIVERY_CTE + """,
refined AS (""" + REFINE_SELECT + """
    FROM (SELECT DISTINCT * FROM newest_rows))"""

MERGED_CTE = REFINED_CTE + """,
landed AS (SELECT DISTINCT indice, data FROM refined),
unioned AS (
    SELECT acao, tipo, qtd_teorica, participacao, data, codigo, indice, 'history' AS origem
    FROM snapshot_history h
    WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.indice = h.indice AND l.data = h.data)
    UNION ALL
    SELECT acao, tipo, qtd_teorica, participacao, data, codigo, indice, 'landing' FROM refined),
m AS (
    SELECT acao, tipo, qtd_teorica, participacao, data, codigo, indice, origem FROM (
        SELECT *, row_number() OVER (
            PARTITION BY indice, data, codigo
            ORDER BY qtd_teorica DESC NULLS LAST, participacao DESC NULLS LAST,
                     acao DESC NULLS LAST, tipo DESC NULLS LAST) AS rn
        FROM unioned) WHERE rn = 1)"""

SILVER_CTE = MERGED_CTE + """,
cal AS (
    SELECT indice, data, lag(data) OVER (PARTITION BY indice ORDER BY data) AS prev
    FROM (SELECT DISTINCT indice, data FROM m)),
silver AS (
    SELECT c.acao, c.tipo, c.qtd_teorica, c.participacao,
           CAST(coalesce(c.participacao - p.participacao, 0) AS DECIMAL(15,3)) AS variacao_participacao,
           coalesce(c.qtd_teorica - p.qtd_teorica, 0) AS variacao_qtd_teorica,
           p.data AS "data_d-1", c.data, c.codigo, c.indice,
           p.tipo AS tipo_anterior
    FROM m c
    JOIN cal k ON k.indice = c.indice AND k.data = c.data AND k.prev IS NOT NULL
    LEFT JOIN m p ON p.indice = c.indice AND p.data = k.prev AND p.codigo = c.codigo)"""

GOLD_CTE = SILVER_CTE + """,
gold AS (
    SELECT CAST(sum(qtd_teorica) AS BIGINT) AS soma_qtd_teorica,
           CAST(sum(participacao) AS DECIMAL(15,3)) AS soma_participacao,
           CAST(sum(variacao_participacao) AS DECIMAL(15,3)) AS soma_variacao_participacao,
           CAST(sum(variacao_qtd_teorica) AS BIGINT) AS soma_variacao_qtd_teorica,
           data, tipo, indice
    FROM silver GROUP BY indice, data, tipo)"""

DAILY_CTE = SILVER_CTE + """,
daily AS (
    SELECT indice, data, CAST(sum(variacao_qtd_teorica) AS BIGINT) AS somatoria_variacao
    FROM silver GROUP BY indice, data)"""

REFINED_LANDING_ROWS_SQL = "WITH " + REFINED_CTE + "\nSELECT * FROM refined"

MERGED_SNAPSHOTS_SQL = "WITH " + MERGED_CTE + "\nSELECT * FROM m"

SILVER_DELTAS_SQL = "WITH " + SILVER_CTE + "\nSELECT * EXCLUDE (tipo_anterior) FROM silver"

GOLD_CLASS_TOTALS_SQL = "WITH " + GOLD_CTE + "\nSELECT * FROM gold"

DAILY_QUANTITY_CHANGE_SQL = "WITH " + DAILY_CTE + "\nSELECT * FROM daily ORDER BY indice, data"

DAILY_SERIES_AS_DATES_SQL = ("WITH " + DAILY_CTE +
                             "\nSELECT indice, CAST(data AS DATE) AS data, somatoria_variacao"
                             " FROM daily ORDER BY indice, data")

DAILY_WEIGHT_CHANGE_SQL = "WITH " + SILVER_CTE + """
SELECT indice, data,
       CAST(sum(variacao_participacao) AS DECIMAL(15,3)) AS soma_variacao_participacao,
       count(*) FILTER (WHERE "data_d-1" IS NULL) AS novos, count(*) AS linhas
FROM silver GROUP BY indice, data"""

CUMULATIVE_QUANTITY_CHANGE_SQL = "WITH " + DAILY_CTE + """
SELECT indice, data, somatoria_variacao,
       CAST(sum(somatoria_variacao) OVER (PARTITION BY indice ORDER BY data) AS BIGINT) AS acumulado
FROM daily"""

NEWEST_DELIVERIES_SQL = "WITH " + NEWEST_DELIVERY_CTE + """
SELECT d.indice, d.data, d.lote_id, d.recebido_em, d.entregas,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM newest_rows n
                              WHERE n.indice = d.indice AND n.data = d.data)) AS linhas
FROM deliveries d WHERE d.ordem = 1"""

RENAMED_LANDING_SQL = """
SELECT lote_id, indice, recebido_em, codigo, acao, tipo,
       qtde_teorica AS qtd_teorica, part_pct AS participacao, data
FROM landing_rows"""

CAST_MEASURES_SQL = """
SELECT lote_id, indice, codigo, data,
       TRY_CAST(trunc(qtde_teorica) AS BIGINT) AS qtd_teorica,
       TRY_CAST(CAST(part_pct AS VARCHAR) AS DECIMAL(5,3)) AS participacao
FROM landing_rows"""

CLASS_LABELS_SQL = """
SELECT tipo_bruto, regexp_replace(tipo_bruto, '\\s+', '_', 'g') AS tipo, linhas
FROM (SELECT tipo AS tipo_bruto, count(*) AS linhas FROM landing_rows GROUP BY tipo)"""

# Every index and date: what entered, left or changed its quantity since the previous date.
COMPOSITION_CHANGES_SQL = "WITH " + SILVER_CTE + """,
pairs AS (
    SELECT k.indice, k.data, k.prev, h.codigo, h.data = k.data AS atual, h.qtd_teorica
    FROM cal k JOIN m h ON h.indice = k.indice AND h.data IN (k.data, k.prev)
    WHERE k.prev IS NOT NULL AND h.codigo IS NOT NULL),
compared AS (
    SELECT indice, data, codigo, prev AS data_anterior, bool_or(atual) AS agora, bool_or(NOT atual) AS antes,
           max(qtd_teorica) FILTER (WHERE NOT atual) AS qtd_anterior, max(qtd_teorica) FILTER (WHERE atual) AS qtd_atual
    FROM pairs GROUP BY ALL)
SELECT indice, data, codigo, data_anterior,
       CASE WHEN NOT antes THEN 'inclusao' WHEN NOT agora THEN 'exclusao' ELSE 'rebalanceamento' END AS evento,
       qtd_anterior, qtd_atual,
       coalesce(CASE WHEN NOT antes THEN qtd_atual WHEN NOT agora THEN -qtd_anterior ELSE qtd_atual - qtd_anterior END, 0) AS variacao
FROM compared WHERE NOT (antes AND agora) OR qtd_anterior IS DISTINCT FROM qtd_atual"""

# Each figure is valued twice, over the landing rows up to its publication and over all of them.
DAILY_REVISIONS_SQL = """
WITH figures AS (SELECT indice, data, min(recebido_em) AS publicado_em FROM landing_rows GROUP BY indice, data),
views AS (
    SELECT *, publicado_em AS ate, 0 AS versao FROM figures
    UNION ALL SELECT *, (SELECT max(recebido_em) FROM landing_rows), 1 FROM figures),
seen AS (
    SELECT v.indice, v.data AS figura, v.versao, l.data, l.lote_id, max(l.recebido_em) AS em
    FROM views v JOIN landing_rows l ON l.indice = v.indice AND l.data <= v.data AND l.recebido_em <= v.ate
    GROUP BY ALL),
newest AS (
    SELECT indice, figura, versao, data, arg_max(lote_id, (em, lote_id)) AS lote_id FROM seen GROUP BY ALL),
dates AS (
    SELECT indice, figura, versao, data FROM newest
    UNION SELECT v.indice, v.data, v.versao, h.data FROM views v JOIN snapshot_history h ON h.indice = v.indice AND h.data < v.data),
compared AS (
    SELECT indice, figura, versao, max(data) FILTER (WHERE data < figura) AS anterior FROM dates GROUP BY ALL),
quantities AS (
    SELECT c.indice, c.figura, c.versao, l.codigo, l.data = c.figura AS atual, TRY_CAST(trunc(l.qtde_teorica) AS BIGINT) AS qtd
    FROM compared c JOIN views v ON v.indice = c.indice AND v.data = c.figura AND v.versao = c.versao
    JOIN newest n ON n.indice = c.indice AND n.figura = c.figura AND n.versao = c.versao AND n.data IN (c.figura, c.anterior)
    JOIN landing_rows l ON l.indice = n.indice AND l.data = n.data AND l.lote_id = n.lote_id AND l.recebido_em <= v.ate
    WHERE c.anterior IS NOT NULL
    UNION ALL
    SELECT c.indice, c.figura, c.versao, h.codigo, false, h.qtd_teorica
    FROM compared c JOIN snapshot_history h ON h.indice = c.indice AND h.data = c.anterior
    WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.indice = c.indice AND n.figura = c.figura
                                               AND n.versao = c.versao AND n.data = c.anterior)),
per_ticker AS (
    SELECT indice, figura, versao, codigo,
           max(qtd) FILTER (WHERE atual) - max(qtd) FILTER (WHERE NOT atual AND codigo IS NOT NULL) AS dif
    FROM quantities GROUP BY indice, figura, versao, codigo),
valued AS (
    SELECT indice, figura, versao, CAST(sum(coalesce(dif, 0)) AS BIGINT) AS valor FROM per_ticker GROUP BY ALL)
SELECT f.indice, f.data, f.publicado_em, a.valor AS valor_inicial, b.valor AS valor_final, b.valor - a.valor AS revisao
FROM figures f LEFT JOIN valued a ON a.indice = f.indice AND a.figura = f.data AND a.versao = 0
LEFT JOIN valued b ON b.indice = f.indice AND b.figura = f.data AND b.versao = 1"""
