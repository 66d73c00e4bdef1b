"""DuckDB SQL queries for policy evaluation."""

from creditloom.plans.book_sql import BOOK_CTES, PERCENT_GRID, unpivot_sql

_IMPORTANCE_WEIGHT_CTES = f"""
    {BOOK_CTES},
    weighted AS (
        SELECT policy_id, action * gain AS r, greatest(q_deny, q_approve) AS q,
               CASE WHEN action <> policy_action THEN 0 ELSE 1 / if(action = 1, p_approve, 1 - p_approve) END AS w
        FROM decisions JOIN priced USING (loan_id) JOIN policies USING (loan_id) WHERE p_approve > 0 AND p_approve < 1
    )
"""
_SEGMENT_EXPRESSIONS = {
    name: f"coalesce({name}, 'missing')" for name in ("grade", "purpose", "addr_state")
}

GREEDY_POLICY_VALUE = f"""
    WITH {BOOK_CTES}
    SELECT policy_id, count(*) AS n, avg(policy_action) AS approval_rate, avg(policy_action * gain) AS money_value,
           avg(policy_action * if(target = 0, rate, -loan_amnt)) AS rate_value, avg(gain) AS approve_all_value
    FROM policies JOIN priced USING (loan_id) GROUP BY ALL
"""

POLICY_VALUE_BY_SEGMENT = f"""
    WITH {BOOK_CTES}
    SELECT policy_id, feature AS segment_column, value AS segment, count(*) AS n,
           sum(policy_action)::BIGINT AS n_approved, sum(policy_action * target)::BIGINT AS n_approved_defaults,
           avg(policy_action * gain) AS money_value
    FROM policies JOIN ({unpivot_sql("priced", _SEGMENT_EXPRESSIONS, "loan_id, target, gain")}) USING (loan_id) GROUP BY ALL
"""

THRESHOLD_POLICY_CURVE = f"""
    WITH {BOOK_CTES}
    SELECT model_id, percent, count(*) AS n, count(*) FILTER (p_default < percent / 100) AS n_approved,
           avg(if(p_default < percent / 100, gain, 0)) AS money_value
    FROM (SELECT model_id, p_default, gain, {PERCENT_GRID} AS percent FROM scores JOIN priced USING (loan_id)) GROUP BY ALL
"""

EXPECTED_PROFIT_POLICY = f"""
    WITH {BOOK_CTES}
    SELECT model_id, count(*) AS n, count(*) FILTER (pays) AS profit_approved, avg(if(pays, gain, 0)) AS profit_value,
           count(*) FILTER (safe) AS threshold_approved, avg(if(safe, gain, 0)) AS threshold_value
    FROM (
        SELECT *, (1 - p_default) * rate / 100 > p_default AS pays, p_default < 0.26 AS safe
        FROM scores JOIN priced USING (loan_id)
    ) GROUP BY ALL
"""

POLICY_DISAGREEMENT = f"""
    WITH {BOOK_CTES}
    SELECT model_id, policy_id, loan_id, (p_default < 0.26)::INT AS model_action, policy_action, p_default,
           q_approve - q_deny AS advantage, grade, loan_status
    FROM scores JOIN policies USING (loan_id) LEFT JOIN (SELECT DISTINCT * FROM loans) USING (loan_id)
    WHERE model_action <> policy_action
"""

MATCHED_ACTION_VALUE = f"""
    WITH {BOOK_CTES}
    SELECT policy_id, count(*) AS n, count(*) FILTER (action = policy_action) AS n_agreed,
           count(*) FILTER (action + policy_action = 2) AS n_both_approve,
           avg(gain) FILTER (action + policy_action = 2) AS matched_value
    FROM decisions JOIN priced USING (loan_id) JOIN policies USING (loan_id) GROUP BY ALL
"""

IMPORTANCE_SAMPLING_VALUE = f"""
    WITH {_IMPORTANCE_WEIGHT_CTES}
    SELECT policy_id, count(*) AS n, avg(w * r) AS ips_value, sum(w * r) / nullif(sum(w), 0) AS snips_value,
           pow(sum(w), 2) / nullif(sum(w * w), 0) AS effective_n
    FROM weighted GROUP BY ALL
"""

DOUBLY_ROBUST_VALUE = f"""
    WITH {_IMPORTANCE_WEIGHT_CTES}
    SELECT policy_id, count(*) AS n, avg(q) AS direct_value, avg(q + w * (r - q)) AS dr_value,
           stddev_samp(q + w * (r - q)) / sqrt(count(*)) AS std_error
    FROM weighted GROUP BY ALL
"""
