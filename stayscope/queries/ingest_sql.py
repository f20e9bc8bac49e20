"""DuckDB reference SQL that defines the expected results of the CSV ingestion queries."""

from stayscope.queries.common_sql import (
    BASELINE,
    BIN,
    COLUMNS,
    day_of,
    distances_from_baseline,
    unpivot_features,
)
from stayscope.spec import CHURN


def _fields(line: str) -> str:
    raw_fields = f"""regexp_extract_all({line} || ',', '((?:"[^"]*")*[^,]*),', 1)"""
    return f"""list_transform({raw_fields}, lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END)"""


_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_HEADERS = f"""
headers AS (
    SELECT *, list_filter({CHURN.headers}, lambda h: NOT list_contains(header, h)) AS missing_headers,
        list_filter({CHURN.headers}, lambda h: len(list_filter(header, lambda f: f = h)) > 1) AS doubled_headers,
        len(missing_headers) + len(doubled_headers) = 0 AS valid
    FROM (SELECT *, CASE WHEN header_line <> '' THEN {_fields("header_line")} ELSE [] END AS header FROM export_files)),
data_lines AS (FROM export_lines WHERE trim(line_text, ' ') <> '')"""

_CELLS = f"""{_HEADERS},
wanted AS (
    SELECT unnest({[*CHURN.columns, CHURN.key]}) AS column_name, unnest({[*CHURN.headers, CHURN.key_header]}) AS name,
        unnest(range({len(CHURN.columns) + 1})) AS ordinal),
split_lines AS (SELECT *, {_fields("line_text")} AS fields FROM data_lines JOIN headers USING (file_id) WHERE valid),
cells AS (
    SELECT file_id, line_no, landed_at, column_name, ordinal,
        CASE WHEN len(list_filter(header, lambda f: f = name)) = 1
            THEN nullif(trim(fields[list_position(header, name)], ' '), '') END AS cell,
        CASE WHEN regexp_full_match(cell, '{_NUMBER_PATTERN}') AND isfinite(try_cast(cell AS DOUBLE))
            THEN cell::DOUBLE END AS number,
        CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+') THEN try_cast(cell AS BIGINT)
            WHEN number = floor(number) THEN try_cast(number AS BIGINT) END AS whole
    FROM split_lines, wanted)"""

_TYPED_COLUMNS = ", ".join(
    f"max({'number' if field.data_type == 'double' else 'try_cast(whole AS INT)'})"
    f" FILTER (column_name = '{field.name}') AS {field.name}"
    for field in CHURN.fields
)

EXPORT_ROWS = f"""{_CELLS},
export_rows AS (
    SELECT file_id, line_no, landed_at, max(whole) FILTER (column_name = 'customer_id') AS customer_id, {_TYPED_COLUMNS}
    FROM cells GROUP BY file_id, line_no, landed_at)"""

LOADED_FEATURES = f"WITH {EXPORT_ROWS} SELECT {COLUMNS} FROM export_rows"

FEATURE_HISTORY = f"""
WITH {EXPORT_ROWS}
SELECT file_id, {day_of("landed_at")} AS landed_day, customer_id, {COLUMNS} FROM export_rows"""

HEADER_REPORT = f"""
WITH {_HEADERS}
SELECT file_id, file_name, valid, missing_headers, doubled_headers,
    list_filter(header, lambda f: NOT list_contains({CHURN.headers}, f)) AS extra_headers,
    (SELECT count(*) FROM data_lines l WHERE l.file_id = headers.file_id) AS n_lines
FROM headers"""

INFERRED_TYPES = f"""
WITH {_CELLS}
SELECT file_id, column_name,
    CASE WHEN count(cell) = 0 THEN 'string'
        WHEN count(cell) = count(try_cast(whole AS INT)) FILTER (regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'int'
        WHEN count(cell) = count(whole) FILTER (regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'bigint'
        WHEN count(cell) = count(number) THEN 'double' ELSE 'string' END AS inferred_type,
    count(line_no) AS n_rows, count(line_no) - count(cell) AS n_empty
FROM (FROM headers, wanted) LEFT JOIN cells USING (file_id, column_name)
WHERE valid AND column_name <> 'customer_id'
GROUP BY file_id, column_name"""

MALFORMED_LINES = f"""
WITH {_CELLS},
unreadable AS (
    SELECT file_id, line_no, list(column_name ORDER BY ordinal) AS bad_columns FROM cells
    WHERE column_name <> 'customer_id' AND cell IS NOT NULL
        AND CASE WHEN column_name = 'customer_value' THEN number ELSE try_cast(whole AS INT) END IS NULL
    GROUP BY ALL)
SELECT file_id, line_no, len(fields)::INT AS n_fields, len(header)::INT AS n_expected,
    coalesce(u.bad_columns, []) AS bad_columns, line_text
FROM split_lines LEFT JOIN unreadable u USING (file_id, line_no)
WHERE len(fields) <> len(header) OR u.bad_columns IS NOT NULL"""

EXPORT_SKEW = f"""
WITH {EXPORT_ROWS}, {BASELINE},
file_bins AS (
    SELECT file_id, feature, {BIN} AS bin, count(*) AS n
    FROM {unpivot_features("export_rows", "file_id")} JOIN ranges USING (feature) GROUP BY ALL)
SELECT file_id, feature, n_rows, distance, distance - 0.1 > 1e-9 AS suspect
FROM {distances_from_baseline("file_bins", "file_id")}"""

MERGED_FEATURES = f"""
WITH {EXPORT_ROWS},
winners AS (
    FROM export_rows WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1)
SELECT u.customer_id, {", ".join(f"u.{name}" for name in CHURN.columns)}, file_id,
    CASE WHEN c.customer_id IS NULL THEN 'inserted'
        WHEN {" OR ".join(f"u.{name} IS DISTINCT FROM c.{name}" for name in CHURN.columns)} THEN 'updated'
        ELSE 'unchanged' END AS change
FROM winners u LEFT JOIN customer_features c ON c.customer_id = u.customer_id
UNION ALL
SELECT customer_id, {COLUMNS}, NULL, 'unchanged' FROM customer_features ANTI JOIN winners USING (customer_id)"""

FEATURE_VERSIONS = f"""
WITH {EXPORT_ROWS},
states AS (
    SELECT customer_id, landed_at, file_id, {COLUMNS} FROM export_rows WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, landed_at ORDER BY file_id DESC, line_no DESC) = 1
    UNION ALL SELECT customer_id, NULL, NULL, {COLUMNS} FROM customer_features),
changes AS (
    FROM states WINDOW past AS (PARTITION BY customer_id ORDER BY landed_at NULLS FIRST)
    QUALIFY row_number() OVER past = 1
        OR {" OR ".join(f"{name} IS DISTINCT FROM lag({name}) OVER past" for name in CHURN.columns)})
SELECT customer_id, (row_number() OVER versions)::INT AS version_no, landed_at AS valid_from,
    lead(landed_at) OVER versions AS valid_to, file_id, {COLUMNS}
FROM changes WINDOW versions AS (PARTITION BY customer_id ORDER BY landed_at NULLS FIRST)"""
