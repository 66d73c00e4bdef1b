"""DuckDB reference queries for each streaming job's output once all input is processed."""

from creditloom.plans.book_sql import BOOK_CTES, WIDE_TARGET, finite
from creditloom.plans.experiments.sql import DOCUMENT_CTES

STREAM_LOAN_OUTCOMES = f"""
    SELECT loan_id, loan_status, changed_at, {WIDE_TARGET} AS target, count(*) OVER (PARTITION BY loan_id) AS n_updates
    FROM (SELECT DISTINCT * FROM loan_updates)
    WHERE loan_id IS NOT NULL AND changed_at IS NOT NULL AND loan_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY changed_at DESC, update_id DESC) = 1
"""

STREAM_DAILY_APPROVALS = f"""
    WITH {BOOK_CTES}
    SELECT make_timestamp(epoch_us(decided_at))::DATE AS decision_date, coalesce(desk, 'missing') AS desk,
           count(*) AS n, avg(action) AS approval_rate,
           avg(p_approve) FILTER (p_approve BETWEEN 0 AND 1) AS mean_propensity
    FROM decisions WHERE decided_at IS NOT NULL GROUP BY ALL
"""

STREAM_DELAYED_REWARDS = f"""
    WITH {BOOK_CTES}
    SELECT decision_id, loan_id, action, target, changed_at AS outcome_at, action * (1 - target) AS reward
    FROM decisions JOIN ({STREAM_LOAN_OUTCOMES}) USING (loan_id) WHERE target IS NOT NULL
"""

STREAM_GRID_LEADERBOARD = f"""
    WITH {DOCUMENT_CTES}
    SELECT experiment_id, version_id, len(elements)::INT AS n_runs, n_runs >= 24 AS finished,
           run_index AS best_run_index, val_auc AS best_val_auc
    FROM searches LEFT JOIN (
        SELECT * FROM runs WHERE val_auc IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY val_auc DESC, position) = 1
    ) USING (experiment_id)
"""

STREAM_TRAINING_PROGRESS = f"""
    SELECT fit_id, count(*) AS n_steps, max(step) AS last_step, max(epoch) AS last_epoch,
           sum(loss * batch_rows) FILTER (usable) / sum(batch_rows) FILTER (usable) AS running_loss,
           max({finite("val_auc")}) AS best_val_auc, min(step) FILTER (NOT isfinite(loss)) AS diverged_step
    FROM (SELECT DISTINCT *, isfinite(loss) AND batch_rows > 0 AS usable FROM training_steps) GROUP BY ALL
"""
