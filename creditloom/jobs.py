"""Registry of all jobs, for direct import and for the command-line interface."""

from creditloom.plans.decisions.behaviour import (
    clone_logged_behaviour,
    propensity_check,
    sample_behaviour_actions,
)
from creditloom.plans.decisions.rewards import (
    discounted_cashflow_reward,
    logged_decision_rewards,
)
from creditloom.plans.decisions.transitions import (
    build_approve_all_transitions,
    build_decision_dataset,
)
from creditloom.plans.evaluation.ranking import (
    approx_roc_auc,
    roc_auc_by_model,
    roc_auc_by_state,
    score_deciles,
)
from creditloom.plans.evaluation.thresholds import (
    classification_metrics,
    threshold_from_validation,
    threshold_sweep,
)
from creditloom.plans.experiments.grid_files import (
    best_grid_run,
    grid_setting_comparison,
    pending_grid_runs,
    read_grid_results,
    resolve_best_config,
)
from creditloom.plans.experiments.reports import (
    build_final_report,
    experiment_scorecard,
)
from creditloom.plans.experiments.training_logs import (
    gradient_log_summary,
    loss_identity_audit,
    read_training_logs,
    training_step_timings,
)
from creditloom.plans.experiments.training_steps import (
    early_stopping_replay,
    epoch_mean_loss,
)
from creditloom.plans.exploration.categories import (
    default_rate_by_purpose,
    top_categories,
)
from creditloom.plans.exploration.correlations import (
    correlation_matrix,
    strongest_risk_features,
    target_correlation,
)
from creditloom.plans.exploration.distributions import (
    box_stats_by_target,
    density_by_target,
    feature_histograms,
    loan_amount_box_by_purpose,
    numeric_profile,
    state_risk_profile,
    winsorize_income,
)
from creditloom.plans.exploration.overview import (
    column_completeness,
    label_rule_counts,
    preview_transposed,
    target_counts,
)
from creditloom.plans.exploration.report import explore_loans
from creditloom.plans.exploration.sketches import (
    approx_category_cardinality,
    approx_frequent_titles,
    approx_numeric_quantiles,
)
from creditloom.plans.features.categories import (
    category_vocabulary,
    encode_wide_categories,
)
from creditloom.plans.features.cleaning import (
    fit_imputer_and_scaler,
    parse_loan_fields,
    select_and_clean,
)
from creditloom.plans.features.splits import approx_stable_split, load_or_make_splits
from creditloom.plans.features.vectors import (
    encode_and_split,
    prepare_features,
    scale_on_training_split,
)
from creditloom.plans.ingestion.csv_extracts import (
    csv_rejection_summary,
    infer_csv_column_types,
    ingest_loan_csv,
)
from creditloom.plans.ingestion.exports import import_csv_export
from creditloom.plans.ingestion.servicing import merge_status_updates
from creditloom.plans.ingestion.working_extract import first_rows_extract
from creditloom.plans.policies.learning import (
    train_conservative_policy,
    train_implicit_q_policy,
    train_policy_on_simulated_decisions,
)
from creditloom.plans.policies.logged_values import (
    doubly_robust_value,
    importance_sampling_value,
    matched_action_value,
)
from creditloom.plans.policies.outcome_values import (
    expected_profit_policy,
    greedy_policy_value,
    policy_disagreement,
    policy_value_by_segment,
    policy_value_intervals,
    threshold_policy_curve,
)
from creditloom.plans.policies.tuning import tune_conservative_policy
from creditloom.plans.scoring.importance import permutation_feature_importance
from creditloom.plans.scoring.saved_networks import (
    apply_saved_preprocessing,
    compare_saved_networks,
    decide_with_saved_policy,
    evaluate_saved_classifiers,
    score_saved_classifiers,
)
from creditloom.plans.study import run_whole_study
from creditloom.plans.training.backtest import backtest_by_issue_year
from creditloom.plans.training.chosen_columns import train_on_chosen_columns
from creditloom.plans.training.comparison import train_and_compare_networks
from creditloom.plans.training.grid_search import grid_search_networks
from creditloom.plans.training.linear_models import (
    cross_fitted_reward_model,
    logistic_default_coefficients,
)
from creditloom.plans.training.networks import (
    train_early_stopped_network,
    train_small_network,
)
from creditloom.streaming.delayed_rewards import stream_delayed_rewards
from creditloom.streaming.experiments import (
    stream_grid_leaderboard,
    stream_training_progress,
)
from creditloom.streaming.lending import (
    stream_daily_approvals,
    stream_loan_outcomes,
    stream_score_loans,
)

SECTIONS = {
    "Loading": [
        ingest_loan_csv,
        import_csv_export,
        csv_rejection_summary,
        infer_csv_column_types,
        merge_status_updates,
        first_rows_extract,
    ],
    "Exploration": [
        explore_loans,
        target_counts,
        label_rule_counts,
        column_completeness,
        preview_transposed,
        numeric_profile,
        feature_histograms,
        box_stats_by_target,
        loan_amount_box_by_purpose,
        density_by_target,
        winsorize_income,
        state_risk_profile,
        top_categories,
        default_rate_by_purpose,
        target_correlation,
        strongest_risk_features,
        correlation_matrix,
        approx_numeric_quantiles,
        approx_category_cardinality,
        approx_frequent_titles,
    ],
    "Features": [
        select_and_clean,
        parse_loan_fields,
        fit_imputer_and_scaler,
        prepare_features,
        encode_and_split,
        scale_on_training_split,
        load_or_make_splits,
        approx_stable_split,
        category_vocabulary,
        encode_wide_categories,
    ],
    "Training": [
        train_small_network,
        train_early_stopped_network,
        grid_search_networks,
        logistic_default_coefficients,
        cross_fitted_reward_model,
        train_on_chosen_columns,
        backtest_by_issue_year,
        train_and_compare_networks,
    ],
    "Scoring": [
        apply_saved_preprocessing,
        score_saved_classifiers,
        decide_with_saved_policy,
        evaluate_saved_classifiers,
        compare_saved_networks,
        permutation_feature_importance,
    ],
    "Evaluation": [
        roc_auc_by_model,
        roc_auc_by_state,
        approx_roc_auc,
        score_deciles,
        classification_metrics,
        threshold_sweep,
        threshold_from_validation,
    ],
    "Decisions": [
        build_decision_dataset,
        build_approve_all_transitions,
        logged_decision_rewards,
        discounted_cashflow_reward,
        sample_behaviour_actions,
        clone_logged_behaviour,
        propensity_check,
    ],
    "Policies": [
        train_conservative_policy,
        train_policy_on_simulated_decisions,
        train_implicit_q_policy,
        tune_conservative_policy,
        greedy_policy_value,
        policy_value_by_segment,
        policy_value_intervals,
        threshold_policy_curve,
        expected_profit_policy,
        policy_disagreement,
        matched_action_value,
        importance_sampling_value,
        doubly_robust_value,
    ],
    "Experiments": [
        read_grid_results,
        best_grid_run,
        pending_grid_runs,
        grid_setting_comparison,
        resolve_best_config,
        build_final_report,
        experiment_scorecard,
        read_training_logs,
        loss_identity_audit,
        gradient_log_summary,
        training_step_timings,
        epoch_mean_loss,
        early_stopping_replay,
    ],
    "Whole study": [
        run_whole_study,
    ],
    "Streams": [
        stream_score_loans,
        stream_loan_outcomes,
        stream_daily_approvals,
        stream_delayed_rewards,
        stream_grid_leaderboard,
        stream_training_progress,
    ],
}
JOBS = {job.__name__: job for section in SECTIONS.values() for job in section}
