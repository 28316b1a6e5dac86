"""DuckDB SQL stating what the layer jobs return."""

from pregao.queries.reports_sql import FILES_CTE, INGESTED_ROWS_SQL
from pregao.queries.snapshots_sql import GOLD_CTE, MERGED_CTE, REFINE_SELECT

LAYER_ROW_COUNTS_SQL = "WITH " + GOLD_CTE + """
SELECT 'refined' AS camada, indice, data, count(*) AS linhas FROM m GROUP BY indice, data
UNION ALL SELECT 'silver', indice, data, count(*) FROM silver GROUP BY indice, data
UNION ALL SELECT 'gold', indice, data, count(*) FROM gold GROUP BY indice, data"""

HISTORY_SQL = "SELECT * FROM snapshot_history"

HISTORY_COPIES_SQL = """
SELECT acao, tipo, qtd_teorica, participacao, data, codigo, indice, count(*) AS copias
FROM snapshot_history GROUP BY ALL"""

WRITTEN_DELIVERIES_SQL = INGESTED_ROWS_SQL

HISTORY_PARTITIONS_SQL = """
SELECT indice, data, count(*) AS linhas FROM (SELECT DISTINCT * FROM snapshot_history) GROUP BY indice, data"""

# Report files become deliveries; on equal times a landing batch wins over a file.
REBUILD_CTE = FILES_CTE + """,
all_rows AS (
    SELECT *, 0 AS fonte FROM ingested
    UNION ALL SELECT lote_id, indice, recebido_em, codigo, acao, tipo, qtde_teorica, part_pct, data, 1
    FROM landing_rows),
deliveries AS (
    SELECT indice, data, lote_id, fonte,
           row_number() OVER (PARTITION BY indice, data
                              ORDER BY max(recebido_em) DESC, fonte DESC, lote_id DESC) AS ordem
    FROM all_rows GROUP BY indice, data, lote_id, fonte),
newest AS (
    SELECT r.* FROM all_rows r JOIN deliveries d
      ON d.indice = r.indice AND d.data = r.data AND d.lote_id = r.lote_id AND d.fonte = r.fonte
    WHERE d.ordem = 1),
refined AS (""" + REFINE_SELECT + """ FROM newest),
landed AS (SELECT DISTINCT indice, data FROM refined),
unioned AS (
    SELECT acao, tipo, qtd_teorica, participacao, data, codigo, indice FROM snapshot_history h
    WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.indice = h.indice AND l.data = h.data)
    UNION ALL SELECT acao, tipo, qtd_teorica, participacao, data, codigo, indice FROM refined),
m AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY indice, data, codigo
            ORDER BY qtd_teorica DESC NULLS LAST, participacao DESC NULLS LAST,
                     acao DESC NULLS LAST, tipo DESC NULLS LAST) AS rn
        FROM unioned) WHERE rn = 1),
cal AS (
    SELECT indice, data, lag(data) OVER (PARTITION BY indice ORDER BY data) AS prev
    FROM (SELECT DISTINCT indice, data FROM m)),
silver AS (
    SELECT c.indice, c.data, coalesce(c.qtd_teorica - p.qtd_teorica, 0) AS variacao_qtd_teorica
    FROM m c
    JOIN cal k ON k.indice = c.indice AND k.data = c.data AND k.prev IS NOT NULL
    LEFT JOIN m p ON p.indice = c.indice AND p.data = k.prev AND p.codigo = c.codigo),
daily AS (
    SELECT indice, data, CAST(sum(variacao_qtd_teorica) AS BIGINT) AS somatoria_variacao
    FROM silver GROUP BY indice, data)"""

REBUILD_DAILY_SQL = "WITH " + REBUILD_CTE + "\nSELECT * FROM daily ORDER BY indice, data"

SNAPSHOT_LINEAGE_SQL = "WITH " + REBUILD_CTE + """,
received AS (SELECT indice, data, lote_id, fonte, max(recebido_em) AS recebido_em FROM all_rows GROUP BY ALL),
supplied AS (
    SELECT r.*, d.ordem, count(*) OVER (PARTITION BY r.indice, r.data) - 1 AS preteridas
    FROM received r JOIN deliveries d USING (indice, data, lote_id, fonte)),
traced AS (
    SELECT k.indice, k.data, k.prev AS data_anterior,
           CASE s.fonte WHEN 0 THEN 'relatorio' WHEN 1 THEN 'landing' ELSE 'history' END AS origem,
           s.lote_id AS entrega_id, s.recebido_em, CASE WHEN s.fonte = 0 THEN f.path END AS arquivo,
           coalesce(s.preteridas, 0) AS preteridas
    FROM cal k LEFT JOIN supplied s ON s.indice = k.indice AND s.data = k.data AND s.ordem = 1
    LEFT JOIN files f ON f.file_id = s.lote_id)
SELECT t.indice, t.data, t.origem, t.entrega_id, t.recebido_em, t.arquivo, t.preteridas, t.data_anterior,
       p.origem AS origem_anterior, p.entrega_id AS entrega_anterior, d.somatoria_variacao
FROM traced t LEFT JOIN traced p ON p.indice = t.indice AND p.data = t.data_anterior
LEFT JOIN daily d ON d.indice = t.indice AND d.data = t.data"""

SNAPSHOT_OVERVIEW_SQL = "WITH " + GOLD_CTE + """,
members AS (SELECT indice, data, count(*) AS membros FROM m GROUP BY indice, data),
changes AS (
    SELECT indice, data, count(*) FILTER (WHERE "data_d-1" IS NULL) AS novos,
           CAST(sum(variacao_qtd_teorica) AS BIGINT) AS somatoria_variacao
    FROM silver GROUP BY indice, data),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY indice, data) AS classes,
           row_number() OVER (PARTITION BY indice, data ORDER BY soma_participacao DESC NULLS LAST, tipo NULLS LAST) AS ordem
    FROM gold)
SELECT b.indice, b.data, b.membros, c.novos, c.somatoria_variacao, r.classes, r.tipo AS classe_principal,
       r.soma_participacao AS peso_principal
FROM members b LEFT JOIN changes c USING (indice, data)
LEFT JOIN (SELECT * FROM ranked WHERE ordem = 1) r USING (indice, data)"""
