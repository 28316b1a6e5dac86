"""DuckDB SQL stating what the analytics queries return (chained on the snapshot CTEs)."""

from pregao.queries.snapshots_sql import DAILY_CTE, GOLD_CTE, MERGED_CTE, SILVER_CTE

_HOLDING = "codigo, acao, tipo, qtd_teorica, participacao"

LATEST_SNAPSHOT_SQL = "WITH " + MERGED_CTE + f"""
SELECT m.indice, x.max_data, {_HOLDING}
FROM m JOIN (SELECT indice, max(data) AS max_data FROM m GROUP BY indice) x
  ON x.indice = m.indice AND m.data = x.max_data"""

SNAPSHOT_AS_OF_SQL = "WITH " + MERGED_CTE + f"""
SELECT m.indice, x.data_vigente, {_HOLDING}
FROM m JOIN (SELECT indice, max(data) AS data_vigente FROM m WHERE data <= '2031-03-03'
             GROUP BY indice) x
  ON x.indice = m.indice AND m.data = x.data_vigente"""

MEMBERSHIP_SPELLS_SQL = "WITH " + MERGED_CTE + """,
pos AS (SELECT indice, data, row_number() OVER (PARTITION BY indice ORDER BY data) AS p
        FROM (SELECT DISTINCT indice, data FROM m)),
isl AS (SELECT m.indice, m.codigo, m.data,
               pos.p - row_number() OVER (PARTITION BY m.indice, m.codigo ORDER BY m.data) AS g
        FROM m JOIN pos USING (indice, data))
SELECT indice, codigo, min(data) AS inicio, max(data) AS fim, count(*) AS datas
FROM isl GROUP BY indice, codigo, g"""

SHARE_CLASS_CHANGES_SQL = "WITH " + SILVER_CTE + """
SELECT indice, data, codigo, tipo_anterior, tipo FROM silver
WHERE "data_d-1" IS NOT NULL AND tipo IS DISTINCT FROM tipo_anterior"""

REBALANCE_TURNOVER_SQL = "WITH " + SILVER_CTE + """
SELECT indice, data, CAST(sum(abs(variacao_participacao)) / 2 AS DECIMAL(16,4)) AS giro,
       count(*) FILTER (WHERE variacao_qtd_teorica <> 0) AS qtd_alteradas,
       CAST(sum(abs(variacao_qtd_teorica)) AS BIGINT) AS soma_abs_variacao_qtd
FROM silver GROUP BY indice, data"""

CONCENTRATION_SQL = "WITH " + MERGED_CTE + """,
w AS (SELECT * FROM m WHERE participacao IS NOT NULL),
r AS (SELECT indice, data, participacao,
             row_number() OVER (PARTITION BY indice, data ORDER BY participacao DESC) AS k FROM w)
SELECT s.indice, s.data, s.membros, s.maior, t.top5, s.hhi,
       CASE WHEN s.hhi <> 0 THEN 1.0 / s.hhi END AS membros_efetivos
FROM (SELECT indice, data, count(*) AS membros, max(participacao) AS maior,
             CAST(sum(participacao * participacao) AS DOUBLE) / 10000.0 AS hhi
      FROM m GROUP BY indice, data) s
LEFT JOIN (SELECT indice, data, CAST(sum(participacao) AS DECIMAL(15,3)) AS top5
      FROM r WHERE k <= 5 GROUP BY indice, data) t USING (indice, data)"""

CALENDAR_GAPS_SQL = "WITH " + MERGED_CTE + """,
cal AS (SELECT DISTINCT indice, data FROM m),
span AS (SELECT indice, min(data) AS ini, max(data) AS fim FROM cal GROUP BY indice),
days AS (SELECT indice, strftime(d, '%Y-%m-%d') AS data_ausente, CAST(isodow(d) AS INTEGER) AS dia_semana,
                ini, fim
         FROM span, LATERAL (SELECT unnest(generate_series(CAST(ini AS DATE), CAST(fim AS DATE),
                                                           INTERVAL 1 DAY)) AS d))
SELECT indice, data_ausente, dia_semana FROM days
WHERE dia_semana <= 5 AND data_ausente > ini AND data_ausente < fim
  AND NOT EXISTS (SELECT 1 FROM cal WHERE cal.indice = days.indice AND cal.data = days.data_ausente)"""

INDEX_MEMBERSHIPS_SQL = "WITH " + MERGED_CTE + """
SELECT data, codigo, count(DISTINCT indice) AS indices, list_sort(list(DISTINCT indice)) AS lista,
       CAST(sum(qtd_teorica) AS BIGINT) AS soma_qtd
FROM m GROUP BY data, codigo"""

PAIR_OVERLAP_SQL = "WITH " + MERGED_CTE + """,
mem AS (SELECT DISTINCT data, codigo, indice FROM m WHERE codigo IS NOT NULL),
sz AS (SELECT data, indice, count(*) AS n FROM mem GROUP BY data, indice),
sh AS (SELECT a.data, a.indice AS indice_a, b.indice AS indice_b, count(*) AS comuns
       FROM mem a JOIN mem b ON a.data = b.data AND a.codigo = b.codigo AND a.indice < b.indice
       GROUP BY a.data, a.indice, b.indice)
SELECT sh.data, indice_a, indice_b, comuns, sa.n + sb.n - comuns AS uniao,
       CAST(comuns AS DOUBLE) / (sa.n + sb.n - comuns) AS jaccard
FROM sh JOIN sz sa ON sa.data = sh.data AND sa.indice = sh.indice_a
        JOIN sz sb ON sb.data = sh.data AND sb.indice = sh.indice_b"""

DISTINCT_TICKERS_BY_CLASS_SQL = "WITH " + MERGED_CTE + """
SELECT data, tipo, count(DISTINCT codigo) AS papeis, count(*) AS linhas FROM m GROUP BY data, tipo"""

NAME_CHANGES_SQL = "WITH " + MERGED_CTE + """,
names AS (SELECT codigo, data, max(regexp_replace(acao, '^\\s+|\\s+$', '', 'g')) AS nome
          FROM m WHERE acao IS NOT NULL GROUP BY codigo, data),
lagged AS (SELECT *, lag(nome) OVER (PARTITION BY codigo ORDER BY data) AS nome_anterior FROM names)
SELECT codigo, data, nome_anterior, nome FROM lagged
WHERE nome_anterior IS NOT NULL AND nome <> nome_anterior"""

GOLD_CONSISTENCY_SQL = "WITH " + GOLD_CTE + """
SELECT s.indice, s.data, s.soma_qtd_silver, g.soma_qtd_gold, s.soma_var_silver, g.soma_var_gold,
       (s.soma_qtd_silver IS NOT DISTINCT FROM g.soma_qtd_gold)
       AND (s.soma_var_silver IS NOT DISTINCT FROM g.soma_var_gold) AS consistente
FROM (SELECT indice, data, CAST(sum(qtd_teorica) AS BIGINT) AS soma_qtd_silver,
             CAST(sum(variacao_qtd_teorica) AS BIGINT) AS soma_var_silver
      FROM silver GROUP BY indice, data) s
LEFT JOIN (SELECT indice, data, CAST(sum(soma_qtd_teorica) AS BIGINT) AS soma_qtd_gold,
                  CAST(sum(soma_variacao_qtd_teorica) AS BIGINT) AS soma_var_gold
           FROM gold GROUP BY indice, data) g USING (indice, data)"""

INDEX_TOTAL_QUANTITY_SQL = "WITH " + DAILY_CTE + """,
tot AS (SELECT indice, data, count(*) AS membros, CAST(sum(qtd_teorica) AS BIGINT) AS total_qtd
        FROM m GROUP BY indice, data),
chg AS (SELECT *, total_qtd - lag(total_qtd) OVER (PARTITION BY indice ORDER BY data) AS variacao_total
        FROM tot)
SELECT chg.indice, chg.data, membros, total_qtd, variacao_total, d.somatoria_variacao,
       variacao_total - d.somatoria_variacao AS efeito_entradas_saidas
FROM chg LEFT JOIN daily d USING (indice, data)"""

WEIGHT_QUANTILES_EXACT_SQL = "WITH " + MERGED_CTE + """,
r AS (SELECT indice, data, participacao,
             row_number() OVER (PARTITION BY indice, data ORDER BY participacao) AS k,
             count(*) OVER (PARTITION BY indice, data) AS n
      FROM m WHERE participacao IS NOT NULL)
SELECT indice, data, any_value(n) AS n,
       max(participacao) FILTER (WHERE k = ceil(0.25 * n)) AS p25,
       max(participacao) FILTER (WHERE k = ceil(0.5 * n)) AS p50,
       max(participacao) FILTER (WHERE k = ceil(0.75 * n)) AS p75
FROM r GROUP BY indice, data"""

WEIGHT_TOTAL_CHECK_SQL = "WITH " + MERGED_CTE + """
SELECT indice, data, count(*) AS linhas, count(*) FILTER (WHERE participacao IS NULL) AS sem_participacao,
       CAST(sum(participacao) AS DECIMAL(15,3)) AS soma_participacao,
       CAST(sum(participacao) - 100 AS DECIMAL(15,3)) AS desvio
FROM m GROUP BY indice, data"""

TOP_WEIGHTED_SQL = "WITH " + MERGED_CTE + f"""
SELECT indice, data, posicao, codigo, acao, participacao FROM (
    SELECT *, row_number() OVER (PARTITION BY indice, data
                                 ORDER BY participacao DESC, codigo ASC NULLS LAST) AS posicao
    FROM m WHERE participacao IS NOT NULL) WHERE posicao <= 10"""

WEIGHT_MOVING_AVERAGE_SQL = "WITH " + MERGED_CTE + """,
pos AS (SELECT indice, data, row_number() OVER (PARTITION BY indice ORDER BY data) AS p
        FROM (SELECT DISTINCT indice, data FROM m))
SELECT m.indice, m.data, m.codigo,
       CAST(sum(m.participacao) OVER w AS DOUBLE) / nullif(count(m.participacao) OVER w, 0) AS media_5,
       count(m.participacao) OVER w AS n_5
FROM m JOIN pos USING (indice, data)
WINDOW w AS (PARTITION BY m.indice, m.codigo ORDER BY pos.p RANGE BETWEEN 4 PRECEDING AND CURRENT ROW)"""

IMPLIED_PRICE_MOVES_SQL = "WITH " + SILVER_CTE + """
SELECT s.indice, s.data, s.codigo, p.data AS data_anterior,
       (CAST(s.participacao AS DOUBLE) / s.qtd_teorica) / (CAST(p.participacao AS DOUBLE) / p.qtd_teorica) AS fator_preco
FROM silver s JOIN m p ON p.indice = s.indice AND p.codigo = s.codigo AND p.data = s."data_d-1"
WHERE s.participacao > 0 AND s.qtd_teorica > 0 AND p.participacao > 0 AND p.qtd_teorica > 0"""

COMPANY_EXPOSURE_SQL = "WITH " + MERGED_CTE + """,
held AS (SELECT * FROM m WHERE codigo IS NOT NULL),
names AS (SELECT codigo, data, max(regexp_replace(acao, '^\\s+|\\s+$', '', 'g')) AS nome FROM held GROUP BY codigo, data),
companies AS (SELECT codigo, arg_max(nome, data) AS nome FROM names WHERE nome <> '' GROUP BY codigo)
SELECT h.indice, h.data, coalesce(c.nome, h.codigo) AS empresa, count(*) AS papeis,
       CAST(sum(h.participacao) AS DECIMAL(15,3)) AS soma_participacao
FROM held h LEFT JOIN companies c USING (codigo) GROUP BY ALL"""
