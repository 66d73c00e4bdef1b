"""DuckDB SQL equivalents of the ingestion jobs."""

from creditloom.plans.book_sql import WIDE_TARGET, decimal_number, finite

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_COLUMNS = """
    loan_status loan_amnt term int_rate installment grade sub_grade emp_length home_ownership annual_inc purpose
    addr_state dti delinq_2yrs inq_last_6mths
""".split()
_NUMERIC_COLUMNS = (
    "loan_amnt installment annual_inc dti delinq_2yrs inq_last_6mths".split()
)

_LINE_CTES = f"""
    split AS (
        SELECT DISTINCT *, CASE WHEN regexp_full_match(line || ',', '(?:(?:{_FIELD_PATTERN}),)+') THEN [
            CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1)
        ] END AS fields
        FROM loan_csv_lines WHERE line <> ''
    ),
    headers AS (SELECT file_id, line AS header, fields AS names FROM split WHERE line_no = 1 AND fields IS NOT NULL),
    later AS (SELECT * FROM split LEFT JOIN headers USING (file_id) WHERE line_no <> 1)
"""

_STRING_COLUMNS_SQL = ", ".join(
    f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
    for name in ["id", *_COLUMNS]
)
_INVALID_NUMBER_CASES = " ".join(
    f"WHEN {name} IS NOT NULL AND {decimal_number(name)} IS NULL THEN 'bad number in {name}'"
    for name in _NUMERIC_COLUMNS
)
_VALIDATION_CTE = f"""
    checked AS (
        SELECT *, CASE WHEN names IS NULL THEN 'no header'
                       WHEN fields IS NULL THEN 'unclosed or misplaced quote'
                       WHEN len(fields) <> len(names) THEN 'wrong number of fields'
                       WHEN NOT regexp_full_match(coalesce(id, ''), '[0-9]{{1,18}}') THEN 'bad id'
                       {_INVALID_NUMBER_CASES} ELSE 'accepted' END AS verdict
        FROM (SELECT *, {_STRING_COLUMNS_SQL} FROM later)
    )
"""

INGEST_LOAN_CSV = f"""
    WITH {_LINE_CTES}, {_VALIDATION_CTE}
    SELECT TRY_CAST(id AS BIGINT) AS loan_id, file_id, line_no,
           {", ".join(f"TRY_CAST({name} AS DOUBLE) AS {name}" if name in _NUMERIC_COLUMNS else name for name in _COLUMNS)}
    FROM checked WHERE verdict = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY extracted_at DESC, file_id DESC, line_no DESC) = 1
"""

CSV_REJECTION_SUMMARY = f"""
    WITH {_LINE_CTES}, {_VALIDATION_CTE}
    SELECT file_id, verdict, count(*) AS n_lines, min(line_no) AS first_line_no FROM checked GROUP BY ALL
"""

INFER_CSV_COLUMN_TYPES = f"""
    WITH {_LINE_CTES},
    named AS (
        SELECT file_id, generate_subscripts(names, 1)::INT AS position, unnest(names) AS column_name FROM headers
    ),
    cells AS (
        SELECT file_id, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS value
        FROM later WHERE line <> header AND len(fields) = len(names)
    )
    SELECT file_id, position, column_name,
           CASE WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
                WHEN bool_or(value <> '' AND {decimal_number("value")} IS NULL) THEN 'string'
                ELSE 'double' END AS inferred_type,
           count(value) AS n_records, count(*) FILTER (value = '') AS n_empty
    FROM named LEFT JOIN cells USING (file_id, position) GROUP BY ALL
"""

MERGE_STATUS_UPDATES = f"""
    WITH changes AS (
        SELECT loan_id, count(*) AS n, max(changed_at) AS last_changed_at,
               last(loan_status ORDER BY changed_at, update_id) FILTER (loan_status IS NOT NULL) AS new_status,
               last(total_pymnt ORDER BY changed_at, update_id) FILTER (isfinite(total_pymnt)) AS new_total
        FROM (SELECT DISTINCT * FROM loan_updates WHERE changed_at IS NOT NULL) GROUP BY ALL
    )
    SELECT *, {WIDE_TARGET} AS target
    FROM (
        SELECT loan_id, coalesce(new_status, own_status) AS loan_status, coalesce(new_total, own_total) AS total_pymnt,
               coalesce(n, 0) AS n_updates, last_changed_at, old_target
        FROM (
            SELECT DISTINCT loan_id, loan_status AS own_status, {finite("total_pymnt")} AS own_total,
                   {WIDE_TARGET} AS old_target
            FROM loans
        ) LEFT JOIN changes USING (loan_id)
    )
"""

FIRST_ROWS_EXTRACT = f"""
    SELECT loan_id, row_number() OVER (ORDER BY loan_id) AS position, loan_status, {finite("loan_amnt")} AS loan_amnt,
           int_rate, purpose, addr_state
    FROM (SELECT DISTINCT * FROM loans) QUALIFY position <= 200000
"""
