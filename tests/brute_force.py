"""Python reference implementations for job results that the SQL reference queries do not cover."""

from __future__ import annotations

import math
import re
import statistics

import numpy as np
import pyarrow.parquet as pq

NUMERIC_COLUMNS = [
    "loan_amnt",
    "term",
    "int_rate",
    "annual_inc",
    "dti",
    "emp_length",
    "delinq_2yrs",
    "inq_last_6mths",
]
NUMERIC_COLUMNS_WITH_LOG_INCOME = [*NUMERIC_COLUMNS, "log_annual_inc"]
CATEGORY_COLUMNS = ["home_ownership", "purpose", "addr_state"]


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_distinct_loans(data_dir: str) -> dict[int, dict]:
    return {loan["loan_id"]: loan for loan in table(data_dir, "loans")}


def read_labelled_loans(
    data_dir: str,
    bad_status_pattern: str = "Charged Off|Default|Does not meet the credit policy",
) -> dict[int, dict]:
    return {
        loan_id: loan | {"target": int("Fully Paid" not in loan["loan_status"])}
        for loan_id, loan in read_distinct_loans(data_dir).items()
        if re.search(f"Fully Paid|{bad_status_pattern}", loan["loan_status"] or "")
    }


def parse_numeric_feature(loan: dict, name: str) -> float | None:
    if name == "log_annual_inc":
        income = parse_numeric_feature(loan, "annual_inc")
        return None if income is None else math.log1p(max(income, 0))
    value = loan[name]
    if isinstance(value, str):
        if name == "int_rate":
            match = re.fullmatch(
                r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
                value.strip(" ").rstrip("%"),
                re.ASCII,
            )
        else:
            match = re.search("[0-9]+", value)
        value = match and float(match[0])
    return value if value is not None and math.isfinite(value) else None


def category(loan: dict, name: str) -> str:
    return "missing" if loan[name] is None else loan[name]


def money_gain(loan: dict) -> float | None:
    amount = parse_numeric_feature(loan, "loan_amnt")
    rate = parse_numeric_feature(loan, "int_rate")
    if amount is None or rate is None:
        return None
    return -amount if loan["target"] else amount * rate / 100


def fit_inputs(
    loans, numeric_columns=NUMERIC_COLUMNS_WITH_LOG_INCOME, categories=CATEGORY_COLUMNS
) -> list[dict]:
    feature_specs = []
    for name in numeric_columns:
        values = [parse_numeric_feature(loan, name) for loan in loans]
        spec = {"source": name, "category": None, "fill": None}
        if non_null_values := [value for value in values if value is not None]:
            median = statistics.median(non_null_values)
            imputed = [median if value is None else value for value in values]
            spec |= {
                "fill": median,
                "mean": statistics.mean(imputed),
                "scale": statistics.pstdev(imputed) or 1,
            }
        feature_specs.append(spec)
    for name in categories:
        feature_specs += [
            {"source": name, "category": value}
            for value in sorted({category(loan, name) for loan in loans})[1:]
        ]
    return feature_specs


def encode(loan: dict, feature_specs: list[dict]) -> list[float | None]:
    def encode_feature(spec: dict) -> float | None:
        if spec["category"] is not None:
            return float(category(loan, spec["source"]) == spec["category"])
        if spec["fill"] is None:
            return None
        value = parse_numeric_feature(loan, spec["source"])
        return ((spec["fill"] if value is None else value) - spec["mean"]) / spec[
            "scale"
        ]

    return [encode_feature(spec) for spec in feature_specs]


def to_matrix(vectors) -> np.ndarray:
    return np.nan_to_num(np.array(list(vectors), float))


def compute_network_outputs(loan: dict, network: dict) -> np.ndarray:
    (activations,) = to_matrix([encode(loan, network["inputs"])])
    for layer in network["layers"]:
        outputs = np.array(layer["weight"]) @ activations + layer["bias"]
        if layer["norm_mean"] is not None:
            normalized = (outputs - layer["norm_mean"]) / np.sqrt(
                np.array(layer["norm_var"]) + 1e-5
            )
            outputs = normalized * layer["norm_gain"] + layer["norm_shift"]
        activations = np.maximum(outputs, 0)
    return outputs


def default_probability(loan: dict, network: dict) -> float:
    return 1 / (1 + math.exp(-compute_network_outputs(loan, network)[0]))


def auc(scores, targets) -> float | None:
    """Compute ROC AUC by pairwise comparison of the scores of defaulted and repaid loans."""
    scores = np.array(list(scores))
    targets = np.array(list(targets))
    signs = np.sign(np.subtract.outer(scores[targets == 1], scores[targets == 0]))
    return float(signs.mean() + 1) / 2 if signs.size else None


def f1(scores, targets, threshold: float = 0.5) -> float:
    predictions = np.array(list(scores)) >= threshold
    targets = np.array(list(targets))
    return float(
        2 * (predictions * targets).sum() / max(predictions.sum() + targets.sum(), 1)
    )


def assert_stratified(
    rows: list[dict], stratum_column: str, **split_divisors: int
) -> None:
    """Assert that each split has ceil(remaining rows / divisor) rows, with strata proportional to within one row."""
    for split_name, divisor in split_divisors.items():
        split_rows = [row for row in rows if row["split"] == split_name]
        assert len(split_rows) == math.ceil(len(rows) / divisor)
        for stratum in {row[stratum_column] for row in rows}:
            stratum_count, sampled_count = (
                sum(row[stratum_column] == stratum for row in group)
                for group in (rows, split_rows)
            )
            assert abs(sampled_count - stratum_count / divisor) < 1
            assert abs(sampled_count - stratum_count * len(split_rows) / len(rows)) <= 1
        rows = [row for row in rows if row["split"] != split_name]
    assert {row["split"] for row in rows} <= {"train"}
