"""DuckDB reference SQL for :mod:`understudy.queries.raw_records`."""

_FIELD = r'("([^"]|"")*"|[^",\r\n]*)'

# Split each record into raw fields and unquoted values; both are null if the quoting is malformed.
SPLIT_RECORDS = f"""split AS (
    SELECT *, record_no = min(record_no) OVER (PARTITION BY file_name) AS is_header,
           CASE WHEN regexp_full_match(record_text, '{_FIELD}(,{_FIELD})*')
                THEN regexp_extract_all(record_text || ',', '{_FIELD},', 1) END AS fields,
           [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE nullif(f, '') END
            FOR f IN fields] AS texts
    FROM raw_csv_records)"""

_CSV_FILES = f"""{SPLIT_RECORDS},
judged AS (SELECT *, first(len(fields)) OVER (PARTITION BY file_name ORDER BY record_no) AS width
           FROM split WHERE suffix(file_name, '.csv') AND NOT contains(file_name, '/'))"""

_TYPE_PATTERNS = {
    "BIGINT": "-?[0-9]+",
    "INT": "-?[0-9]+",
    "DOUBLE": r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?",
    "BOOLEAN": "(?i)true|false",
    "DATE": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "TIMESTAMP": "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def matches_type(text: str, data_type: str) -> str:
    """Build a SQL predicate that checks a field is null or strictly parses as ``data_type``."""
    return f"""({text} IS NULL OR regexp_full_match({text}, '{_TYPE_PATTERNS[data_type]}')
                AND try_cast({text} AS {data_type}) IS NOT NULL)"""


FIND_MALFORMED_RECORDS = f"""
WITH {_CSV_FILES}
SELECT file_name, record_no,
       CASE WHEN fields IS NULL THEN 'broken_quoting'
            WHEN len(fields) > width THEN 'too_many_fields'
            WHEN len(fields) < width THEN 'too_few_fields' END AS reason,
       width::INT AS expected_fields, len(fields)::INT AS found_fields
FROM judged WHERE reason IS NOT NULL AND (width IS NOT NULL OR is_header)
"""

INFER_CSV_TYPES = f"""
WITH {_CSV_FILES},
cells AS (SELECT file_name, is_header, generate_subscripts(texts, 1) AS ordinal,
                 unnest(texts) AS text
          FROM judged WHERE len(fields) = width)
SELECT file_name, ordinal::INT AS ordinal,
       coalesce(max(text) FILTER (WHERE is_header), '') AS column_name,
       CASE WHEN count(v) = 0 THEN 'string'
            WHEN bool_and({matches_type("v", "BIGINT")}) THEN 'bigint'
            WHEN bool_and({matches_type("v", "DOUBLE")}) THEN 'double'
            WHEN bool_and({matches_type("v", "BOOLEAN")}) THEN 'boolean'
            WHEN bool_and({matches_type("v", "DATE")}) THEN 'date'
            WHEN bool_and({matches_type("v", "TIMESTAMP")}) THEN 'timestamp_ntz'
            ELSE 'string' END AS data_type,
       count(*) - 1 - count(v) AS null_count
FROM (SELECT *, CASE WHEN NOT is_header THEN text END AS v FROM cells) GROUP BY file_name, ordinal
"""
