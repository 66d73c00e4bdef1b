"""DuckDB SQL equivalents of the experiment queries."""

from creditloom.plans.book_sql import DECIMAL_PATTERN, finite


def json_number_sql(document: str, path: str) -> str:
    return finite(f"TRY_CAST(json_extract_string({document}, '$.{path}') AS DOUBLE)")


def _format_metric_sql(document: str, key: str, decimals: int = 4) -> str:
    text = f"json_extract_string({document}, '$.{key}')"
    rounded = f"abs(TRY_CAST({text} AS DECIMAL(30, {decimals})))"
    return f"""
        CASE WHEN {text} IS NULL THEN 'None' WHEN {json_number_sql(document, key)} IS NULL THEN 'nan'
             ELSE regexp_extract({text}, '^-?') || {rounded} END
    """


DOCUMENT_CTES = f"""
    documents AS (
        SELECT experiment_id, file_name, version_id, body FROM metric_files
        WHERE TRY(json_type(body)) = CASE WHEN file_name = 'grid_results.json' THEN 'ARRAY' ELSE 'OBJECT' END
        QUALIFY row_number() OVER (PARTITION BY experiment_id, file_name ORDER BY written_at DESC, version_id DESC) = 1
    ),
    experiments AS (
        SELECT experiment_id, max(body) FILTER (file_name = 'metrics.json') AS fixed,
               max(body) FILTER (file_name = 'grid_best_metrics.json') AS best,
               max(body) FILTER (file_name = 'final_best_metrics.json') AS tuned,
               max(body) FILTER (file_name = 'offline_rl_metrics.json') AS learned
        FROM (SELECT DISTINCT experiment_id FROM metric_files) LEFT JOIN documents USING (experiment_id) GROUP BY ALL
    ),
    searches AS (SELECT *, json_extract(body, '$[*]') AS elements FROM documents WHERE file_name = 'grid_results.json'),
    runs AS (
        SELECT experiment_id, position, {json_number_sql("run", "run_index")}::INT AS run_index,
               json_extract(run, '$.config.hidden_dims')::INT[] AS hidden_dims,
               {json_number_sql("run", "config.dropout")} AS dropout, {json_number_sql("run", "config.lr")} AS lr,
               {json_number_sql("run", "config.batch_size")}::INT AS batch_size, {json_number_sql("run", "config.epochs")}::INT AS epochs,
               {json_number_sql("run", "config.patience")}::INT AS patience,
               {json_number_sql("run", "val_auc")} AS val_auc, {json_number_sql("run", "val_f1")} AS val_f1,
               {json_number_sql("run", "test_auc")} AS test_auc, {json_number_sql("run", "test_f1")} AS test_f1
        FROM (SELECT *, generate_subscripts(elements, 1)::INT AS position, unnest(elements) AS run FROM searches)
    )
"""

READ_GRID_RESULTS = f"WITH {DOCUMENT_CTES} SELECT * FROM runs"

BEST_GRID_RUN = f"""
    WITH {DOCUMENT_CTES}
    SELECT experiment_id, (count(*) OVER (PARTITION BY experiment_id))::INT AS n_runs, run_index, val_auc, test_auc,
           hidden_dims, dropout, lr, batch_size
    FROM runs QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY val_auc DESC NULLS LAST, position) = 1
"""

PENDING_GRID_RUNS = f"""
    WITH {DOCUMENT_CTES},
    expected AS (
        SELECT experiment_id, (k + 1)::INT AS run_index, [[128, 64], [256, 128], [512, 256]][k // 8 + 1] AS hidden_dims,
               [0.1, 0.2][k // 4 % 2 + 1]::DOUBLE AS dropout, [0.001, 0.0005][k // 2 % 2 + 1]::DOUBLE AS lr,
               [256, 512][k % 2 + 1] AS batch_size
        FROM (SELECT experiment_id, unnest(range(24)) AS k FROM experiments)
    )
    SELECT * FROM expected ANTI JOIN runs USING (experiment_id, run_index)
"""

GRID_SETTING_COMPARISON = f"""
    WITH {DOCUMENT_CTES}
    SELECT run_index, count(*) AS n_runs, avg(val_auc) AS mean_val_auc, avg(shortfall) AS mean_shortfall,
           count(*) FILTER (shortfall = 0) AS n_wins, avg(test_auc) AS mean_test_auc
    FROM (
        SELECT *, max(val_auc) OVER (PARTITION BY experiment_id) - val_auc AS shortfall
        FROM runs WHERE run_index IS NOT NULL AND val_auc IS NOT NULL
    ) GROUP BY ALL
"""

RESOLVE_BEST_CONFIG = f"""
    WITH {DOCUMENT_CTES},
    resolved AS (
        SELECT *, CASE WHEN best IS NULL THEN 'missing'
                       WHEN json_type(best, '$.best_config') = 'OBJECT' THEN 'best_config'
                       WHEN json_type(best, '$.config') = 'OBJECT' THEN 'config' ELSE 'defaults' END AS source,
               json_extract(best, '$.' || source) AS setting
        FROM experiments
    )
    SELECT experiment_id, source,
           CASE WHEN best IS NOT NULL THEN coalesce((setting -> 'hidden_dims')::INT[], [256, 128]) END AS hidden_dims,
           CASE WHEN best IS NOT NULL THEN coalesce({json_number_sql("setting", "dropout")}, 0.2) END AS dropout,
           {json_number_sql("best", "val_auc")} AS val_auc, {json_number_sql("best", "test_auc")} AS test_auc
    FROM resolved
"""

BUILD_FINAL_REPORT = f"""
    WITH {DOCUMENT_CTES}
    SELECT experiment_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS text
    FROM (
        SELECT experiment_id,
               CASE WHEN len(json_keys(tuned)) > 0 THEN [
                   '- Test AUC: ' || {_format_metric_sql("tuned", "test_auc")},
                   '- Best Test F1: ' || {_format_metric_sql("tuned", "test_f1")}
                       || ' at threshold ' || {_format_metric_sql("tuned", "best_threshold", 2)}
               ] ELSE ['- No final supervised metrics found.'] END
               || CASE WHEN len(json_keys(learned)) > 0 THEN [
                   '- Estimated policy value (mean reward per case on test): '
                       || {_format_metric_sql("learned", "expected_reward_test")}
               ] ELSE ['- No offline RL metrics found.'] END AS lines
        FROM experiments
    )
"""

EXPERIMENT_SCORECARD = f"""
    WITH {DOCUMENT_CTES}
    SELECT experiment_id,
           {json_number_sql("fixed", "test_auc")} AS fixed_test_auc, {json_number_sql("fixed", "test_f1")} AS fixed_test_f1,
           {json_number_sql("best", "test_auc")} AS grid_test_auc, {json_number_sql("best", "test_f1")} AS grid_test_f1,
           {json_number_sql("tuned", "test_f1")} AS tuned_test_f1, {json_number_sql("tuned", "best_threshold")} AS best_threshold,
           {json_number_sql("learned", "expected_reward_test")} AS policy_value,
           {json_number_sql("learned", "avg_action_test")} AS policy_approval_rate
    FROM experiments
"""

READ_TRAINING_LOGS = f"""
    SELECT run_id, file_name[:-5] AS metric, epoch, stat, step, {finite("TRY_CAST(field AS DOUBLE)")} AS value
    FROM (
        SELECT *, unnest(stats) AS stat, unnest(fields[3:]) AS field
        FROM (
            SELECT *, split(line, ',') AS fields, TRY_CAST(fields[1] AS INT) AS epoch,
                   TRY_CAST(fields[2] AS BIGINT) AS step,
                   if(suffix(file_name, '_grad.csv'), ['min', 'max', 'mean', 'std'], ['value']) AS stats
            FROM training_log_lines
            WHERE suffix(file_name, '.csv') AND len(fields) = 2 + len(stats)
              AND regexp_full_match(line, '[0-9]{{1,9}},[0-9]{{1,9}}(,({DECIMAL_PATTERN}|nan|inf|-inf))+')
            QUALIFY row_number() OVER (PARTITION BY run_id, file_name, epoch ORDER BY line_no DESC) = 1
        )
    )
"""

LOSS_IDENTITY_AUDIT = f"""
    SELECT run_id, epoch, max(value) FILTER (metric = 'loss') AS loss,
           max(value) FILTER (metric = 'td_loss') AS td_loss,
           max(value) FILTER (metric = 'conservative_loss') AS conservative_loss,
           CASE WHEN count(*) < 3 THEN 'incomplete' WHEN count(value) < 3 THEN 'diverged'
                WHEN abs(loss - (td_loss + conservative_loss)) <= 1e-6 THEN 'ok' ELSE 'mismatch' END AS status
    FROM ({READ_TRAINING_LOGS}) WHERE metric IN ('loss', 'td_loss', 'conservative_loss') GROUP BY run_id, epoch
"""

GRADIENT_LOG_SUMMARY = f"""
    SELECT run_id, metric[:-6] AS tensor, count(DISTINCT epoch) AS n_epochs,
           min(value) FILTER (stat = 'min') AS grad_min, max(value) FILTER (stat = 'max') AS grad_max,
           avg(value) FILTER (stat = 'mean') AS grad_mean,
           first(value ORDER BY epoch) FILTER (stat = 'std') AS first_std,
           last(value ORDER BY epoch) FILTER (stat = 'std') AS last_std
    FROM ({READ_TRAINING_LOGS}) WHERE suffix(metric, '_grad') GROUP BY ALL
"""

TRAINING_STEP_TIMINGS = f"""
    SELECT run_id, count(DISTINCT epoch) AS n_epochs, avg(value) FILTER (metric = 'time_step') AS step_seconds,
           avg(value) FILTER (metric = 'time_sample_batch') AS sample_seconds,
           avg(value) FILTER (metric = 'time_algorithm_update') AS update_seconds,
           1 / nullif(step_seconds, 0) AS steps_per_second
    FROM (
        SELECT * FROM ({READ_TRAINING_LOGS}) WHERE metric IN ('time_step', 'time_sample_batch', 'time_algorithm_update')
        QUALIFY count(value) OVER (PARTITION BY run_id, epoch) = 3
    ) GROUP BY run_id
"""

EPOCH_MEAN_LOSS = """
    SELECT fit_id, epoch, count(*) FILTER (usable) AS n_steps, count(*) - n_steps AS n_skipped,
           coalesce(sum(batch_rows) FILTER (usable), 0)::BIGINT AS n_rows,
           sum(loss * batch_rows) FILTER (usable) / n_rows AS weighted_loss, avg(loss) FILTER (usable) AS mean_loss
    FROM (SELECT DISTINCT *, isfinite(loss) AND batch_rows > 0 AS usable FROM training_steps) GROUP BY fit_id, epoch
"""

EARLY_STOPPING_REPLAY = f"""
    WITH RECURSIVE epochs AS (
        SELECT fit_id, epoch, row_number() OVER (PARTITION BY fit_id ORDER BY epoch) AS place,
               count(*) OVER (PARTITION BY fit_id) AS logged,
               {finite("last(val_auc ORDER BY step) FILTER (val_auc IS NOT NULL)")} AS score
        FROM training_steps GROUP BY fit_id, epoch
    ),
    replay AS (
        SELECT DISTINCT fit_id, unnest([3, 5]) AS patience, 0::BIGINT AS done, 0 AS stale, NULL::INT AS best_epoch,
               NULL::DOUBLE AS best_auc
        FROM epochs
        UNION ALL
        SELECT fit_id, patience, place, if(improves, 0, stale + 1), if(improves, epoch, best_epoch),
               if(improves, score, best_auc)
        FROM (
            SELECT *, score > coalesce(best_auc, '-inf'::DOUBLE) AS improves
            FROM replay JOIN epochs USING (fit_id) WHERE place = done + 1 AND stale < patience
        )
    )
    SELECT fit_id, patience, stale = patience AS stopped, epoch AS stop_epoch, best_epoch, best_auc,
           (logged - done)::INT AS epochs_saved
    FROM replay JOIN epochs USING (fit_id) WHERE place = done
    QUALIFY done = max(done) OVER (PARTITION BY fit_id, patience)
"""
