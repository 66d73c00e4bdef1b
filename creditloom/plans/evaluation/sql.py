"""DuckDB SQL equivalents of the evaluation queries."""

from creditloom.plans.book_sql import BOOK_CTES, PERCENT_GRID

_SCORED_CTES = f"""
    {BOOK_CTES},
    scored AS (
        SELECT model_id, loan_id, holdout, p_default, target, coalesce(addr_state, 'missing') AS addr_state
        FROM scores JOIN labelled USING (loan_id)
    ),
    held_out AS (SELECT * FROM scored WHERE holdout IN ('val', 'test')),
    sweep AS (
        SELECT model_id, holdout, percent, count(*) FILTER (flagged AND target = 1) AS tp,
               count(*) FILTER (flagged AND target = 0) AS fp, count(*) FILTER (NOT flagged AND target = 1) AS fn,
               count(*) FILTER (NOT flagged AND target = 0) AS tn,
               coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
        FROM (SELECT *, p_default >= percent / 100 AS flagged FROM (SELECT *, {PERCENT_GRID} AS percent FROM held_out))
        GROUP BY model_id, holdout, percent
    ),
    ranked_sweep AS (
        SELECT *, row_number() OVER (PARTITION BY model_id, holdout ORDER BY f1 DESC, percent) = 1 AS is_best FROM sweep
    )
"""

# ROC-AUC from the rank-sum (Mann-Whitney U) formula.
_AUC = "(sum(midrank * target) - sum(target) * (sum(target) + 1) / 2) / nullif(sum(target) * sum(1 - target), 0)"


def _with_midranks(table: str, keys: str) -> str:
    return f"""(
        SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY p_default)
                  + (count(*) OVER (PARTITION BY {keys}, p_default) - 1) / 2 AS midrank
        FROM {table}
    )"""


ROC_AUC_BY_MODEL = f"""
    WITH {_SCORED_CTES}
    SELECT model_id, holdout, count(*) FILTER (target = 0) AS n_paid, count(*) FILTER (target = 1) AS n_default,
           {_AUC} AS auc
    FROM {_with_midranks("held_out", "model_id, holdout")} GROUP BY ALL
"""

ROC_AUC_BY_STATE = f"""
    WITH {_SCORED_CTES}
    SELECT model_id, addr_state, count(*) AS n, avg(p_default) AS mean_score, avg(target) AS default_rate, {_AUC} AS auc
    FROM {_with_midranks("scored", "model_id, addr_state")} GROUP BY ALL
"""

CLASSIFICATION_METRICS = f"""
    WITH {_SCORED_CTES}
    SELECT model_id, holdout, tp, fp, fn, tn, f1, (tp + tn) / count(*) AS accuracy,
           avg(-ln(greatest(CASE WHEN target = 1 THEN p_default ELSE 1 - p_default END, 1e-15))) AS log_loss
    FROM held_out JOIN sweep USING (model_id, holdout) WHERE percent = 50
    GROUP BY model_id, holdout, tp, fp, fn, tn, f1
"""

THRESHOLD_SWEEP = f"""
    WITH {_SCORED_CTES} SELECT model_id, percent, tp, fp, fn, f1, is_best FROM ranked_sweep WHERE holdout = 'test'
"""

THRESHOLD_FROM_VALIDATION = f"""
    WITH {_SCORED_CTES}
    SELECT model_id, chosen.percent / 100 AS threshold, chosen.f1 AS val_f1,
           max(tested.f1) FILTER (tested.percent = chosen.percent) AS test_f1, max(tested.f1) AS best_test_f1
    FROM ranked_sweep chosen JOIN sweep tested USING (model_id)
    WHERE chosen.holdout = 'val' AND chosen.is_best AND tested.holdout = 'test' GROUP BY ALL
"""

SCORE_DECILES = f"""
    WITH {_SCORED_CTES}
    SELECT model_id, (10 * place // total + 1)::INT AS decile, count(*) AS n, min(p_default) AS min_score,
           max(p_default) AS max_score, avg(p_default) AS mean_score, avg(target) AS default_rate
    FROM (
        SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY p_default, loan_id) - 1 AS place,
               count(*) OVER (PARTITION BY model_id) AS total
        FROM scored
    ) GROUP BY ALL
"""
