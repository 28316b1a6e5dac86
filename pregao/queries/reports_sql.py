"""DuckDB SQL stating what the report-file queries return, over views named after the tables.

DuckDB decodes only UTF-8, so Latin-1 is decoded byte by byte: every byte is the code point
of the same value.
"""

from pregao.queries.snapshots_sql import NEWEST_DELIVERY_CTE, REFINE_SELECT

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _num(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, '{DECIMAL_TEXT}') THEN TRY_CAST({expr} AS DOUBLE) END"


def grouped_number(expr: str) -> str:
    return _num(f"replace(replace({expr}, '.', ''), ',', '.')")


def decimal_comma(expr: str) -> str:
    return _num(f"replace({expr}, ',', '.')")


_DATE_PATTERN = "^([0-9]{1,2})-([0-9]{1,2})-([0-9]{2})$"


def file_date(name: str) -> str:
    rest = f"replace(string_split({name}, '_')[-1], '.csv', '')"
    yy = f"CAST(regexp_extract({rest}, '{_DATE_PATTERN}', 3) AS INTEGER)"
    iso = (f"printf('%04d-%02d-%02d', CASE WHEN {yy} >= 69 THEN 1900 + {yy} ELSE 2000 + {yy} END, "
           f"CAST(regexp_extract({rest}, '{_DATE_PATTERN}', 2) AS INTEGER), "
           f"CAST(regexp_extract({rest}, '{_DATE_PATTERN}', 1) AS INTEGER))")
    return (f"CASE WHEN strpos({name}, '_') > 0 AND regexp_matches({rest}, '{_DATE_PATTERN}') "
            f"AND try_strptime({iso}, '%Y-%m-%d') IS NOT NULL THEN {iso} END")


def _field(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


FILES_CTE = f"""
files AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY file_id) AS rn FROM report_files) WHERE rn = 1),
decoded AS (
    SELECT *, regexp_split_to_array(regexp_replace(array_to_string(list_transform(
                  regexp_extract_all(hex(content), '..'),
                  lambda x: chr(CAST('0x' || x AS INTEGER))), ''),
                '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') AS lines
    FROM files),
laid AS (
    SELECT file_id, path, file_name, modified_at, content, lines, len(lines) AS linhas,
           CASE WHEN len(lines) >= 4
                THEN string_split(regexp_replace(lines[2], ';+$', ''), ';') END AS header,
           CASE WHEN len(lines) >= 5 THEN lines[3:len(lines) - 2] ELSE [] END AS data_lines,
           {file_date('file_name')} AS data,
           split_part(file_name, 'Dia_', 1) AS indice
    FROM decoded),
raw_rows AS (
    SELECT l.*, u.line, CAST(u.pos + 2 AS INTEGER) AS line_no,
           string_split(regexp_replace(u.line, ';+$', ''), ';') AS fields
    FROM laid l, LATERAL (SELECT unnest(l.data_lines) AS line,
                                 generate_subscripts(l.data_lines, 1) AS pos) u
    WHERE NOT regexp_matches(u.line, '^\\s*$')),
rows AS (
    SELECT file_id, line_no, path, file_name, modified_at, data, indice,
           {_field('Código')} AS codigo, {_field('Ação')} AS acao, {_field('Tipo')} AS tipo,
           {_field('Qtde. Teórica')} AS qtde_teorica, {_field('Part. (%)')} AS part_pct
    FROM raw_rows),
quality AS (
    SELECT l.file_id, l.file_name, l.path, l.modified_at, l.data, CAST(l.linhas AS INTEGER) AS linhas,
           CAST(coalesce(r.n, 0) AS INTEGER) AS linhas_dados,
           CASE WHEN l.data IS NULL THEN 'data_invalida'
                WHEN coalesce(r.n, 0) = 0 THEN 'sem_linhas'
                WHEN NOT (list_contains(l.header, 'Código') AND list_contains(l.header, 'Ação')
                          AND list_contains(l.header, 'Tipo') AND list_contains(l.header, 'Qtde. Teórica')
                          AND list_contains(l.header, 'Part. (%)')) THEN 'coluna_ausente'
                WHEN r.bad THEN 'numero_invalido' END AS motivo
    FROM laid l LEFT JOIN (
        SELECT file_id, count(*) AS n,
               bool_or((qtde_teorica <> '' AND {grouped_number('qtde_teorica')} IS NULL)
                       OR (part_pct <> '' AND {decimal_comma('part_pct')} IS NULL)) AS bad
        FROM rows GROUP BY file_id) r USING (file_id)),
ingested AS (
    SELECT r.file_id AS lote_id, r.indice, r.modified_at AS recebido_em, r.codigo, r.acao, r.tipo,
           {grouped_number('r.qtde_teorica')} AS qtde_teorica,
           {decimal_comma('r.part_pct')} AS part_pct, r.data
    FROM rows r JOIN quality q USING (file_id) WHERE q.motivo IS NULL)"""

SCAN_REPORT_LINES_SQL = "WITH " + FILES_CTE + """
SELECT file_id, CAST(pos + 1 AS INTEGER) AS line_no, line
FROM laid, LATERAL (SELECT unnest(lines[2:len(lines) - 2]) AS line,
                           generate_subscripts(lines[2:len(lines) - 2], 1) AS pos)
WHERE len(lines) >= 4"""

PARSE_REPORT_ROWS_SQL = "WITH " + FILES_CTE + """
SELECT file_id, line_no, codigo, acao, tipo, qtde_teorica, part_pct FROM rows"""

DATE_FROM_FILENAME_SQL = f"""
SELECT DISTINCT file_id, file_name, {file_date('file_name')} AS data FROM report_files"""

PARSE_GROUPED_NUMBER_SQL = "WITH " + FILES_CTE + f"""
SELECT file_id, line_no, qtde_teorica AS texto, {grouped_number('qtde_teorica')} AS valor FROM rows"""

PARSE_DECIMAL_COMMA_SQL = "WITH " + FILES_CTE + f"""
SELECT file_id, line_no, part_pct AS texto, {decimal_comma('part_pct')} AS valor FROM rows"""

QUALITY_SUMMARY_SQL = "WITH " + FILES_CTE + """
SELECT file_id, file_name, data, linhas, linhas_dados,
       CASE WHEN motivo IS NULL THEN 'aceito' ELSE 'rejeitado' END AS status, motivo
FROM quality"""

REJECTED_REPORTS_SQL = "WITH " + FILES_CTE + """
SELECT file_id, file_name, path, modified_at, motivo FROM quality WHERE motivo IS NOT NULL"""

STAMPED_ROWS_SQL = "WITH " + FILES_CTE + """
SELECT file_id, line_no, indice, data FROM rows"""

REPORTS_FOR_DATES_SQL = """
SELECT DISTINCT file_id, file_name, d.iso AS data, modified_at
FROM report_files
JOIN (VALUES ('2031-06-02'), ('2031-06-03'), ('2031-06-16')) AS d(iso)
  ON suffix(file_name, 'Dia_' || strftime(CAST(d.iso AS DATE), '%d-%m-%y') || '.csv')"""

LATEST_DELIVERED_SQL = """
SELECT indice, file_id, file_name, path, modified_at FROM (
    SELECT split_part(file_name, 'Dia_', 1) AS indice, file_id, file_name, path, modified_at,
           row_number() OVER (PARTITION BY split_part(file_name, 'Dia_', 1)
                              ORDER BY modified_at DESC, path DESC, file_id DESC) AS rn
    FROM report_files) WHERE rn = 1"""

ARCHIVE_SQL = f"""
SELECT data_carteira, file_name, file_id, content, lower(sha256(content)) AS sha256 FROM (
    SELECT coalesce({file_date('file_name')}, 'sem-data') AS data_carteira, file_name, file_id, content,
           row_number() OVER (PARTITION BY coalesce({file_date('file_name')}, 'sem-data'), file_name
                              ORDER BY modified_at DESC, file_id DESC) AS rn
    FROM report_files) WHERE rn = 1"""

INGESTED_ROWS_SQL = "WITH " + FILES_CTE + "\nSELECT * FROM ingested"

# Newest accepted file against newest landing delivery, one row per ticker on each side.
RECONCILIATION_SQL = "WITH " + FILES_CTE + """,
file_deliveries AS (
    SELECT lote_id, indice, data, row_number() OVER (PARTITION BY indice, data
                                                     ORDER BY max(recebido_em) DESC, lote_id DESC) AS o
    FROM ingested GROUP BY lote_id, indice, data),
a_raw AS (SELECT DISTINCT i.* FROM ingested i JOIN file_deliveries f USING (lote_id, indice, data) WHERE f.o = 1),
""" + NEWEST_DELIVERY_CTE.strip() + """,
b_raw AS (SELECT DISTINCT * FROM newest_rows),
a_ref AS (""" + REFINE_SELECT + """ FROM a_raw),
b_ref AS (""" + REFINE_SELECT + """ FROM b_raw),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY indice, data, codigo
        ORDER BY qtd_teorica DESC NULLS LAST, participacao DESC NULLS LAST, acao DESC NULLS LAST,
                 tipo DESC NULLS LAST) rn FROM a_ref) WHERE rn = 1),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY indice, data, codigo
        ORDER BY qtd_teorica DESC NULLS LAST, participacao DESC NULLS LAST, acao DESC NULLS LAST,
                 tipo DESC NULLS LAST) rn FROM b_ref) WHERE rn = 1),
snaps AS (SELECT DISTINCT indice, data FROM a INTERSECT SELECT DISTINCT indice, data FROM b),
cmp AS (
    SELECT coalesce(a.indice, b.indice) AS indice, coalesce(a.data, b.data) AS data,
           a.indice IS NOT NULL AS em_a, b.indice IS NOT NULL AS em_b,
           a.acao IS NOT DISTINCT FROM b.acao AND a.tipo IS NOT DISTINCT FROM b.tipo
           AND a.qtd_teorica IS NOT DISTINCT FROM b.qtd_teorica
           AND a.participacao IS NOT DISTINCT FROM b.participacao AS same
    FROM (SELECT * FROM a WHERE (indice, data) IN (SELECT (indice, data) FROM snaps)) a
    FULL OUTER JOIN (SELECT * FROM b WHERE (indice, data) IN (SELECT (indice, data) FROM snaps)) b
      ON a.indice = b.indice AND a.data = b.data AND a.codigo IS NOT DISTINCT FROM b.codigo)
SELECT indice, data,
       count(*) FILTER (WHERE em_a AND em_b AND same) AS iguais,
       count(*) FILTER (WHERE em_a AND em_b AND NOT same) AS diferentes,
       count(*) FILTER (WHERE em_a AND NOT em_b) AS so_arquivo,
       count(*) FILTER (WHERE em_b AND NOT em_a) AS so_landing
FROM cmp GROUP BY indice, data"""

REDELIVERY_DIFF_SQL = "WITH " + NEWEST_DELIVERY_CTE + """,
pair AS (SELECT indice, data, max(lote_id) FILTER (WHERE ordem = 1) AS lote_novo,
                max(lote_id) FILTER (WHERE ordem = 2) AS lote_anterior
         FROM deliveries WHERE entregas >= 2 GROUP BY indice, data),
n_raw AS (SELECT DISTINCT l.* FROM landing_rows l JOIN pair p ON p.indice = l.indice AND p.data = l.data
          AND l.lote_id = p.lote_novo),
o_raw AS (SELECT DISTINCT l.* FROM landing_rows l JOIN pair p ON p.indice = l.indice AND p.data = l.data
          AND l.lote_id = p.lote_anterior),
n_ref AS (""" + REFINE_SELECT + """ FROM n_raw),
o_ref AS (""" + REFINE_SELECT + """ FROM o_raw),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY indice, data, codigo
        ORDER BY qtd_teorica DESC NULLS LAST, participacao DESC NULLS LAST, acao DESC NULLS LAST,
                 tipo DESC NULLS LAST) rn FROM n_ref) WHERE rn = 1),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY indice, data, codigo
        ORDER BY qtd_teorica DESC NULLS LAST, participacao DESC NULLS LAST, acao DESC NULLS LAST,
                 tipo DESC NULLS LAST) rn FROM o_ref) WHERE rn = 1),
cmp AS (
    SELECT coalesce(n.indice, o.indice) AS indice, coalesce(n.data, o.data) AS data,
           CASE WHEN n.indice IS NOT NULL THEN n.codigo ELSE o.codigo END AS codigo,
           CASE WHEN o.indice IS NULL THEN 'entrou' WHEN n.indice IS NULL THEN 'saiu'
                WHEN n.acao IS DISTINCT FROM o.acao OR n.tipo IS DISTINCT FROM o.tipo
                  OR n.qtd_teorica IS DISTINCT FROM o.qtd_teorica
                  OR n.participacao IS DISTINCT FROM o.participacao THEN 'alterado' END AS mudanca,
           o.qtd_teorica AS qtd_anterior, n.qtd_teorica AS qtd_nova,
           o.participacao AS part_anterior, n.participacao AS part_nova
    FROM n FULL OUTER JOIN o
      ON n.indice = o.indice AND n.data = o.data AND n.codigo IS NOT DISTINCT FROM o.codigo)
SELECT c.indice, c.data, p.lote_novo, p.lote_anterior, c.codigo, c.mudanca,
       c.qtd_anterior, c.qtd_nova, c.part_anterior, c.part_nova
FROM cmp c JOIN pair p USING (indice, data) WHERE c.mudanca IS NOT NULL"""
