"""DuckDB SQL stating what the storage-notice queries return."""

from pregao.queries.reports_sql import FILES_CTE

_REC = "'$.Records[' || i || ']"

ELEMENTS_CTE = f"""
valid AS (SELECT * FROM arrival_notices
          WHERE json_valid(body) AND json_type(body, '$.Records') = 'ARRAY'),
elems AS (
    SELECT notice_id, received_at, body, CAST(i AS INTEGER) AS i,
           json_extract_string(body, {_REC}.s3.bucket.name') AS bucket,
           json_extract_string(body, {_REC}.s3.object.key') AS chave,
           json_extract_string(body, {_REC}.eventTime') AS evento,
           json_type(body, {_REC}.s3.bucket.name') IS NOT NULL AS has_bucket,
           coalesce(json_type(body, {_REC}.s3.object.key') = 'VARCHAR', false) AS key_is_text
    FROM valid, LATERAL (SELECT unnest(range(CAST(json_array_length(body, '$.Records') AS BIGINT))) AS i))"""

FLATTEN_SQL = "WITH " + ELEMENTS_CTE + """
SELECT notice_id, i AS posicao, received_at, bucket, chave, evento,
       's3://' || bucket || '/' || chave AS uri
FROM elems"""

FILTER_KEYS_SQL = "WITH " + ELEMENTS_CTE + """
SELECT notice_id, i AS posicao, received_at, bucket, chave FROM elems
WHERE suffix(chave, 'bolsa.parquet')"""

DEDUPE_NOTICES_SQL = """
SELECT arg_min(notice_id, (received_at, notice_id)) AS notice_id, min(received_at) AS received_at,
       body, count(*) AS copias, max(received_at) AS ultimo
FROM arrival_notices GROUP BY body"""

TRIGGER_RUNS_CTE = ELEMENTS_CTE + """,
per AS (SELECT notice_id, count(*) FILTER (WHERE suffix(chave, 'bolsa.parquet')) AS n FROM elems GROUP BY notice_id),
runs AS (
    SELECT n.notice_id, n.received_at,
           CASE WHEN v.notice_id IS NOT NULL
                THEN CAST(json_array_length(n.body, '$.Records') AS INTEGER) END AS registros,
           CASE WHEN v.notice_id IS NOT NULL THEN CAST(coalesce(p.n, 0) AS INTEGER) END AS disparos,
           v.notice_id IS NULL AS falhou
    FROM arrival_notices n LEFT JOIN valid v USING (notice_id) LEFT JOIN per p USING (notice_id))"""

TRIGGER_RUNS_SQL = "WITH " + TRIGGER_RUNS_CTE + """
SELECT notice_id, received_at, registros, disparos,
       CASE WHEN falhou THEN 'erro' WHEN disparos > 0 THEN 'disparado' ELSE 'ignorado' END AS situacao
FROM runs"""

TRIGGER_COUNTS_SQL = "WITH " + TRIGGER_RUNS_CTE + """,
per_notice AS (
    SELECT n.notice_id, n.received_at, n.body, CAST(timezone('UTC', n.received_at) AS DATE) AS dia,
           (SELECT count(*) FROM elems e WHERE e.notice_id = n.notice_id) AS registros,
           (SELECT count(*) FROM elems e WHERE e.notice_id = n.notice_id
                                          AND suffix(e.chave, 'bolsa.parquet')) AS disparos,
           r.falhou
    FROM arrival_notices n JOIN runs r USING (notice_id)),
kept AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY body ORDER BY received_at, notice_id) AS rn
                   FROM per_notice) WHERE rn = 1)
SELECT a.dia, a.avisos, a.registros, a.disparos,
       coalesce(k.avisos_unicos, 0) AS avisos_unicos,
       CAST(coalesce(k.disparos_unicos, 0) AS BIGINT) AS disparos_unicos, a.erros
FROM (SELECT dia, count(*) AS avisos, CAST(sum(registros) AS BIGINT) AS registros,
             CAST(sum(disparos) AS BIGINT) AS disparos, count(*) FILTER (WHERE falhou) AS erros
      FROM per_notice GROUP BY dia) a
LEFT JOIN (SELECT dia, count(*) AS avisos_unicos, sum(disparos) AS disparos_unicos
           FROM kept GROUP BY dia) k USING (dia)"""

# A file is loaded by the first run at or after its arrival.
REFRESH_RUNS_SQL = "WITH " + FILES_CTE + "," + ELEMENTS_CTE + """,
requested AS (
    SELECT notice_id, i AS posicao, received_at, row_number() OVER (ORDER BY received_at, notice_id, i) AS ordem
    FROM elems WHERE suffix(chave, 'bolsa.parquet')),
loaded AS (
    SELECT q.file_id, any_value(q.data) AS data, any_value(l.indice) AS indice, any_value(q.linhas_dados) AS linhas, min(r.ordem) AS ordem
    FROM quality q JOIN laid l USING (file_id) JOIN requested r ON r.received_at >= q.modified_at
    WHERE q.motivo IS NULL GROUP BY q.file_id)
SELECT r.notice_id, r.posicao, r.received_at AS iniciado_em, count(l.file_id) AS arquivos,
       count(DISTINCT (l.indice, l.data)) FILTER (WHERE l.file_id IS NOT NULL) AS snapshots,
       CAST(coalesce(sum(l.linhas), 0) AS BIGINT) AS linhas
FROM requested r LEFT JOIN loaded l USING (ordem) GROUP BY r.notice_id, r.posicao, r.received_at"""

REPORT_NOTICES_SQL = "WITH " + ELEMENTS_CTE + """,
kept AS (SELECT arg_min(notice_id, (received_at, notice_id)) AS notice_id FROM arrival_notices GROUP BY body),
announced AS (
    SELECT string_split(CASE WHEN regexp_matches(regexp_replace(chave, '%[0-9A-Fa-f]{2}', '', 'g'), '%') THEN chave
                             ELSE url_decode(replace(chave, '+', ' ')) END, '/')[-1] AS file_name, received_at
    FROM elems JOIN kept USING (notice_id)),
a AS (SELECT file_name, count(*) AS avisos, min(received_at) AS primeiro_aviso FROM announced
      WHERE suffix(file_name, '.csv') GROUP BY file_name),
d AS (SELECT file_name, count(DISTINCT file_id) AS entregas, min(modified_at) AS primeira_entrega FROM report_files
      WHERE suffix(file_name, '.csv') GROUP BY file_name)
SELECT file_name, coalesce(entregas, 0) AS entregas, coalesce(avisos, 0) AS avisos, primeira_entrega, primeiro_aviso,
       CASE WHEN avisos IS NULL THEN 'sem_aviso' WHEN entregas IS NULL THEN 'sem_arquivo'
            WHEN avisos < entregas THEN 'aviso_faltante' ELSE 'completo' END AS situacao
FROM d FULL JOIN a USING (file_name)"""
