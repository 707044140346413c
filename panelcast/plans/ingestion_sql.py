"""DuckDB reference queries for the `ingestion` jobs."""

from panelcast.plans.districts_sql import parse_iso_date, split_label

_MONTHLY_COLUMNS = """['date', 'district_id', 'district', 'bezirk', 'réquisitions_de_poursuite',
    'réquisitions_de_continuer_la_poursuite', 'réquisitions_de_vente', 'actes_de_défaut_de_biens']"""
_VACANCY_COLUMNS = """['année', 'district_id', 'district', 'bezirk', 'commune_id_hist.', 'commune_id', 'commune',
    'parc_de_logements_au_31_décembre', 'nombre_de_logements_vacants', 'taux_de_logements_vacants_en_%']"""
_INTEGER = "-?[0-9]{1,18}"
_DECIMAL = r"-?[0-9]{1,18}(\.[0-9]+)?"


def _parse_files_ctes(table: str, separator: str) -> str:
    """Build the CTEs `headers` (one row per file), `data` (non-empty lines after a header) and `readable` (well-formed rows)."""
    field = f'(?:"(?:[^"]|"")*"|[^"{separator}]*)'
    return rf"""
texts AS (
    SELECT file_id, regexp_split_to_array(regexp_replace(file_text, '^\x{{FEFF}}', ''), '\r?\n') AS lines FROM {table}
),
lines AS (SELECT file_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM texts),
fielded AS (
    SELECT file_id, line_no,
        CASE WHEN regexp_full_match(line, '{field}(?:{separator}{field})*') THEN list_transform(
            regexp_extract_all(line || '{separator}', '({field}){separator}', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE coalesce(f, '') END
        ) END AS fields
    FROM lines
    WHERE line <> ''
),
headers AS (
    SELECT t.*, fields AS raw_names, list_transform(
        fields, lambda f: replace(lower(regexp_replace(f, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')), ' ', '_')
    ) AS names
    FROM {table} t LEFT JOIN fielded f ON f.file_id = t.file_id AND line_no = 1
),
data AS (
    SELECT h.* EXCLUDE (file_text), line_no, fields, coalesce(len(fields) = len(names), false) AS is_readable
    FROM headers h JOIN fielded USING (file_id)
    WHERE names IS NOT NULL AND line_no > 1
),
readable AS (SELECT * FROM data WHERE is_readable)"""


def _text_field(name: str) -> str:
    return f"nullif(fields[list_position(names, '{name}')], '')"


def _parse_number(text: str, pattern: str = _INTEGER, sql_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {sql_type}) END"


_DISTRICT_COLUMNS = f"""{_parse_number(_text_field("district_id"))} AS district_id,
    {_text_field("district")} AS district, {_text_field("bezirk")} AS bezirk"""

EXPORTS = f"""{_parse_files_ctes("source_files", ";")},
header_fields AS (
    SELECT file_id, generate_subscripts(names, 1)::INT AS position, unnest(raw_names) AS raw_name,
        unnest(names) AS column_name
    FROM headers
),
monthly_lines AS (
    SELECT file_id, line_no, {_text_field("date")} AS date_text, {_DISTRICT_COLUMNS},
        {_parse_number(_text_field("réquisitions_de_poursuite"))} AS requisitions_de_poursuite,
        {_parse_number(_text_field("réquisitions_de_continuer_la_poursuite"))} AS requisitions_de_continuer_la_poursuite,
        {_parse_number(_text_field("réquisitions_de_vente"))} AS requisitions_de_vente,
        {_parse_number(_text_field("actes_de_défaut_de_biens"))} AS actes_de_defaut_de_biens
    FROM readable
    WHERE kind = 'monthly' AND list_has_all(names, {_MONTHLY_COLUMNS})
),
vacancy_lines AS (
    SELECT file_id, line_no, {_text_field("année")} AS annee, {_DISTRICT_COLUMNS},
        {_parse_number(_text_field("commune_id_hist."))} AS commune_id_hist,
        {_parse_number(_text_field("commune_id"))} AS commune_id,
        {_text_field("commune")} AS commune,
        {_parse_number(_text_field("parc_de_logements_au_31_décembre"))} AS parc_de_logements,
        {_parse_number(_text_field("nombre_de_logements_vacants"))} AS nombre_de_logements_vacants,
        {_parse_number(_text_field("taux_de_logements_vacants_en_%"), _DECIMAL, "DOUBLE")} AS taux_de_logements_vacants
    FROM readable
    WHERE kind = 'vacancy' AND list_has_all(names, {_VACANCY_COLUMNS})
)"""

_PANELS = f"""{_parse_files_ctes("panel_files", ",")},
roles AS (
    SELECT file_id, coalesce(raw_names, []) AS header,
        list_filter(['date', 'date_poursuites', 'Date'], lambda n: list_contains(raw_names, n))[1] AS date_column,
        list_filter(
            ['requisitions_de_vente', 'réquisitions_de_vente', 'RÃ©quisitions de vente'],
            lambda n: list_contains(raw_names, n)
        )[1] AS target_column,
        list_filter(coalesce(raw_names, []), lambda n: n LIKE '%lag%' OR n LIKE '%rolling%'
            OR n IN ('month_sin', 'month_cos', 'year_trend', 'taux_de_logements_vacants_en_%')) AS feature_columns
    FROM headers
)"""

NORMALIZE_HEADERS = f"WITH {EXPORTS} SELECT * FROM header_fields"

READ_MONTHLY_FILES = f"WITH {EXPORTS} SELECT * FROM monthly_lines"

READ_VACANCY_FILES = f"WITH {EXPORTS} SELECT * FROM vacancy_lines"

INFER_FILE_SCHEMAS = f"""
WITH {EXPORTS},
cells AS (
    SELECT file_id, position, column_name, nullif(fields[position], '') AS field
    FROM header_fields LEFT JOIN readable USING (file_id)
)
SELECT file_id, position, column_name, count(field) AS n_filled,
    count(*) FILTER (regexp_full_match(field, '{_DECIMAL}')) AS n_numeric,
    CASE WHEN n_filled = 0 THEN 'empty' WHEN n_numeric < n_filled THEN 'string'
        WHEN bool_or(field LIKE '%.%') THEN 'double' ELSE 'bigint' END AS inferred_type
FROM cells
GROUP BY file_id, position, column_name
"""

VALIDATE_SOURCE_FILES = f"""
WITH {EXPORTS},
checked AS (
    SELECT *, list_filter(
        CASE kind WHEN 'monthly' THEN {_MONTHLY_COLUMNS} WHEN 'vacancy' THEN {_VACANCY_COLUMNS} ELSE [] END,
        lambda n: NOT list_contains(coalesce(names, []), n)
    ) AS missing_columns
    FROM headers
)
SELECT file_id,
    CASE WHEN names IS NULL THEN 'no_header' WHEN kind NOT IN ('monthly', 'vacancy') THEN 'unknown_kind'
        WHEN len(missing_columns) > 0 THEN 'missing_columns' ELSE 'ok' END AS status,
    missing_columns,
    (SELECT count(*) FROM data d WHERE d.file_id = c.file_id) AS n_lines,
    (SELECT count(*) FROM data d WHERE d.file_id = c.file_id AND NOT is_readable) AS n_bad_lines,
    nullif(min(file_id) OVER (PARTITION BY file_text), file_id) AS copy_of
FROM checked c
"""

RESOLVE_PANEL_COLUMNS = f"""
WITH {_PANELS}
SELECT file_id, date_column, target_column, feature_columns, list_contains(header, 'split') AS has_split,
    CASE WHEN date_column IS NULL THEN 'no_date' WHEN NOT list_contains(header, 'district_id') THEN 'no_district'
        WHEN target_column IS NULL THEN 'no_target' WHEN len(feature_columns) = 0 THEN 'no_features'
        ELSE 'ok' END AS status
FROM roles
"""

READ_PANEL_FILES = f"""
WITH {_PANELS},
typed AS (
    SELECT file_id, line_no, header, fields,
        {_parse_number("fields[list_position(header, 'district_id')]")} AS district_id,
        {parse_iso_date("fields[list_position(header, date_column)]")} AS date,
        {_parse_number("fields[list_position(header, target_column)]")} AS y
    FROM readable JOIN roles USING (file_id)
    WHERE date_column IS NOT NULL AND target_column IS NOT NULL AND list_contains(header, 'district_id')
)
SELECT file_id, line_no, district_id, date, y,
    CASE WHEN list_contains(header, 'split') THEN nullif(fields[list_position(header, 'split')], '')
        ELSE {split_label("date")} END AS split
FROM typed
"""
