"""DuckDB SQL equivalents of the cleaning and encoding jobs."""

from creditloom.plans.book_sql import BOOK_CTES, numeric_feature_exprs, unpivot_sql

NUMERIC_COLUMNS = (
    "loan_amnt term int_rate annual_inc dti emp_length delinq_2yrs inq_last_6mths"
)


def _vocabulary_ctes(table: str, columns: str) -> str:
    unpivot_query = unpivot_sql(
        table,
        {name: f"coalesce({name}, 'missing')" for name in columns.split()},
        "loan_id, target",
    )
    return f"""
        categories AS ({unpivot_query}),
        counted AS (
            SELECT feature, listed_at, value, count(*) AS n, value > min(value) OVER (PARTITION BY feature) AS kept
            FROM categories GROUP BY feature, listed_at, value
        ),
        vocabulary AS (
            SELECT *,
                   CASE WHEN kept THEN row_number() OVER (PARTITION BY kept ORDER BY listed_at, value) - 1 END AS place
            FROM counted
        )
    """


_IMPUTED_COLUMNS_SQL = ", ".join(
    f"coalesce({expr}, median({expr}) OVER ()) AS {name}"
    for name, expr in numeric_feature_exprs(NUMERIC_COLUMNS).items()
)

SELECT_AND_CLEAN = f"""
    WITH {BOOK_CTES}
    SELECT loan_id, loan_amnt, term, int_rate, annual_inc, dti, emp_length,
           coalesce(home_ownership, 'missing') AS home_ownership, coalesce(purpose, 'missing') AS purpose,
           coalesce(addr_state, 'missing') AS addr_state, delinq_2yrs, inq_last_6mths, target
    FROM (SELECT * REPLACE ({_IMPUTED_COLUMNS_SQL}) FROM narrow)
"""

PARSE_LOAN_FIELDS = """
    SELECT DISTINCT loan_id, {int_rate} AS rate, {term} AS term_months, {emp_length} AS emp_years,
           {log_annual_inc} AS log_annual_inc
    FROM loans
""".format(**numeric_feature_exprs("int_rate term emp_length log_annual_inc"))

FIT_IMPUTER_AND_SCALER = f"""
    WITH {BOOK_CTES},
    filled AS (
        SELECT *, median(value) OVER (PARTITION BY feature) AS median, coalesce(value, median) AS x
        FROM ({unpivot_sql("labelled", numeric_feature_exprs(f"{NUMERIC_COLUMNS} log_annual_inc"))})
    )
    SELECT feature, count(*) - count(value) AS n_missing, median, avg(x) AS mean,
           CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS scale
    FROM filled GROUP BY ALL
"""

CATEGORY_VOCABULARY = f"""
    WITH {BOOK_CTES}, {_vocabulary_ctes("labelled", "home_ownership purpose addr_state")}
    SELECT feature AS column_name, value AS category, n, place::INT AS position,
           CASE WHEN kept THEN feature || '_' || value END AS indicator_name
    FROM vocabulary
"""

ENCODE_WIDE_CATEGORIES = f"""
    WITH {BOOK_CTES}, {_vocabulary_ctes("narrow", "emp_title zip_code sub_grade")}
    SELECT loan_id, target, (SELECT count(place) FROM vocabulary) AS width,
           coalesce(list(place ORDER BY place) FILTER (kept), []) AS positions
    FROM categories JOIN vocabulary USING (feature, value) GROUP BY loan_id, target
"""
