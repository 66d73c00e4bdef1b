"""DuckDB SQL query that applies the latest classifier's saved preprocessing."""

from creditloom.plans.book_sql import numeric_feature_exprs, unpivot_sql
from creditloom.plans.features.sql import NUMERIC_COLUMNS

_CATEGORY_EXPRESSIONS = {
    name: f"coalesce({name}, 'missing')"
    for name in ("home_ownership", "purpose", "addr_state")
}

APPLY_SAVED_PREPROCESSING = f"""
    WITH book AS (SELECT DISTINCT * FROM loans),
    entries AS (
        SELECT generate_subscripts(inputs, 1) AS place, unnest(inputs, recursive := true)
        FROM (SELECT inputs FROM saved_models WHERE kind = 'classifier' ORDER BY network_id DESC LIMIT 1)
    ),
    cells AS (
        SELECT loan_id, place, (coalesce(value, fill) - mean) / scale AS x, value IS NULL AS filled
        FROM ({unpivot_sql("book", numeric_feature_exprs(f"{NUMERIC_COLUMNS} log_annual_inc"), "loan_id")}) JOIN entries ON feature = source
        UNION ALL
        SELECT loan_id, place, (value = category)::DOUBLE, false
        FROM ({unpivot_sql("book", _CATEGORY_EXPRESSIONS, "loan_id")}) JOIN entries ON feature = source
    )
    SELECT loan_id, list(x ORDER BY place) AS features, (count(*) FILTER (filled))::INT AS n_filled
    FROM cells GROUP BY ALL
"""
