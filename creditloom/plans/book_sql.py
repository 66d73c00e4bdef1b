"""DuckDB SQL fragments shared by the ``sql`` modules. Input tables must be registered as views of the same name."""

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

WIDE_TARGET = """
    CASE WHEN contains(loan_status, 'Fully Paid') THEN 0
         WHEN regexp_matches(loan_status, 'Charged Off|Default|Does not meet the credit policy') THEN 1 END
"""
NARROW_TARGET = """
    CASE WHEN contains(loan_status, 'Fully Paid') THEN 0 WHEN contains(loan_status, 'Charged Off') THEN 1 END
"""


def finite(expr: str) -> str:
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def decimal_number(expr: str) -> str:
    return finite(
        f"CASE WHEN regexp_full_match({expr}, '{DECIMAL_PATTERN}') THEN TRY_CAST({expr} AS DOUBLE) END"
    )


def first_digits(expr: str) -> str:
    return finite(f"TRY_CAST(regexp_extract({expr}, '[0-9]+') AS DOUBLE)")


def unpivot_sql(table: str, columns: dict[str, str], id_cols: str = "target") -> str:
    """Build SQL that unpivots named expressions to ``feature`` and ``value``. ``listed_at`` is the expression's index."""
    return " UNION ALL ".join(
        f"SELECT {id_cols}, '{name}' AS feature, {index} AS listed_at, {expr} AS value FROM {table}"
        for index, (name, expr) in enumerate(columns.items())
    )


def numeric_feature_exprs(names: str) -> dict[str, str]:
    """Map each feature in a space-separated list to a SQL expression that parses it as a finite number."""
    custom_exprs = {
        "int_rate": RATE,
        "term": first_digits("term"),
        "emp_length": first_digits("emp_length"),
        "log_annual_inc": "CASE WHEN isfinite(annual_inc) THEN ln(1 + greatest(annual_inc, 0)) END",
    }
    return {
        name: custom_exprs.get(name, finite(f"{name}::DOUBLE"))
        for name in names.split()
    }


RATE = decimal_number("rtrim(trim(int_rate, ' '), '%')")

PERCENT_GRID = "unnest(range(1, 100))::INT"

# Range predicates also check isfinite: DuckDB optimises away bounds implied by Parquet statistics, which ignore NaN.
BOOK_CTES = f"""
    labelled_rows AS (SELECT *, {WIDE_TARGET} AS target FROM loans WHERE target IS NOT NULL),
    labelled AS (SELECT DISTINCT * FROM labelled_rows),
    narrow AS (SELECT DISTINCT *, {NARROW_TARGET} AS target FROM loans WHERE target IS NOT NULL),
    priced AS (
        SELECT *, {RATE} AS rate, CASE WHEN target = 0 THEN loan_amnt * rate / 100 ELSE -loan_amnt END AS gain
        FROM labelled WHERE isfinite(loan_amnt) AND rate IS NOT NULL
    ),
    scores AS (SELECT DISTINCT * FROM model_scores WHERE isfinite(p_default) AND p_default BETWEEN 0 AND 1),
    policies AS (
        SELECT DISTINCT *, (q_approve > q_deny)::INT AS policy_action
        FROM policy_scores WHERE isfinite(q_deny) AND isfinite(q_approve)
    ),
    decisions AS (
        SELECT DISTINCT * REPLACE ({finite("p_approve")} AS p_approve) FROM decision_log WHERE action IN (0, 1)
    )
"""
