"""Declared schemas of the input tables."""

SCHEMAS = {
    "loans": """
        loan_id bigint, loan_amnt double, funded_amnt double, term string, int_rate string, installment double,
        grade string, sub_grade string, emp_title string, emp_length string, home_ownership string,
        annual_inc double, issue_d string, loan_status string, loan_desc string, purpose string, zip_code string,
        addr_state string, dti double, delinq_2yrs double, inq_last_6mths double, credit_score double,
        mths_since_last_delinq double, open_acc double, total_acc double, mort_acc double, pub_rec double,
        revol_bal double, revol_util double, total_pymnt double, recoveries double, late_fees double,
        last_pymnt_d string, annual_inc_joint double, policy_code double, hardship_amount double
    """,
    "loan_csv_lines": "file_id bigint, line_no bigint, extracted_at timestamp, line string",
    "loan_updates": """
        update_id bigint, loan_id bigint, changed_at timestamp, received_at timestamp, loan_status string,
        total_pymnt double
    """,
    "decision_log": """
        decision_id bigint, loan_id bigint, desk string, decided_at timestamp, received_at timestamp, action int,
        p_approve double
    """,
    "model_scores": "loan_id bigint, model_id bigint, holdout string, p_default double",
    "policy_scores": "loan_id bigint, policy_id bigint, q_deny double, q_approve double",
    "saved_models": """
        network_id bigint, kind string,
        inputs array<struct<source: string, category: string, fill: double, mean: double, scale: double>>,
        layers array<struct<
            weight: array<array<double>>, bias: array<double>, norm_mean: array<double>, norm_var: array<double>,
            norm_gain: array<double>, norm_shift: array<double>
        >>
    """,
    "metric_files": "version_id bigint, experiment_id bigint, file_name string, written_at timestamp, body string",
    "training_log_lines": "run_id bigint, file_name string, line_no bigint, line string",
    "training_steps": """
        fit_id bigint, step bigint, epoch int, logged_at timestamp, batch_rows int, loss double, val_auc double
    """,
}
