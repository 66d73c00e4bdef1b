"""A small loan dataset of edge cases: missing values, non-finite numbers, ties, duplicates and skewed keys.

All content, including the deliberately corrupted CSV, JSON and log text, is synthetic test data.
"""

from __future__ import annotations

import json
import math
from random import Random

from tests.tables import INF, NAN, DataFolder, day

NUM_LOANS = 400
STATUSES = [
    "Fully Paid",
    "Charged Off",
    "Default",
    "Current",
    " Fully Paid ",
    "fully paid",
    "Does not meet the credit policy. Status:Fully Paid",
    "Does not meet the credit policy. Status:Current",
    "",
    None,
]
INVALID_RATES = [
    "",
    "%",
    "nan",
    "inf",
    "12,5%",
    "1e999",
    "13.5 %",
    "\t9%",
    "9%\n",
    "1d",
    "٣%",
    None,
]
EDGE_CASE_RATES = ["  9.5%  ", "13.21%%", "+1e1", ".5%", "7.", "-2"]
PURPOSES = [
    "car",
    "Car",
    "car ",
    "",
    "missing",
    None,
    "études",
    "～",
    "\U0001f3e0",
    "a.b`c",
    "house",
    "other",
    "x",
]


def write_edge_case_dataset(data: DataFolder) -> str:
    random = Random(7)
    for table_name, rows in {
        "loans": loans(random),
        "model_scores": _generate_model_scores(random),
        "policy_scores": _generate_policy_scores(random),
        "decision_log": decisions(random),
        "loan_updates": updates(random),
        "loan_csv_lines": generate_csv_lines(),
        "metric_files": metric_files(random),
        "training_log_lines": _generate_log_lines(random),
        "training_steps": training_steps(random),
    }.items():
        data.add(table_name, rows)
        data.add(
            table_name,
            [rows[0]] * (len(rows) // 2) + random.sample(rows, len(rows) // 10),
        )
    return data.add("saved_models", saved_models(random))


def _maybe_corrupt(
    random: Random, value, replacements=(None, NAN, INF, -INF), chance: float = 0.08
):
    return random.choice(replacements) if random.random() < chance else value


def loans(random: Random, count: int = NUM_LOANS) -> list[dict]:
    """Generate loans whose default probability increases with interest rate and debt-to-income ratio."""
    rows = []
    for loan_id in range(1, count + 1):
        rate = round(random.uniform(5, 25), 2)
        dti = round(random.uniform(-1, 40), 2)
        defaulted = random.random() < 1 / (1 + math.exp(6 - 0.15 * rate - 0.12 * dti))
        rows.append(
            {
                "loan_id": loan_id,
                "loan_status": _maybe_corrupt(
                    random, STATUSES[defaulted], STATUSES, 0.2 * (loan_id > 1)
                ),
                "loan_amnt": _maybe_corrupt(random, 500.0 * random.randrange(30)),
                "installment": _maybe_corrupt(random, random.uniform(20, 900)),
                "int_rate": _maybe_corrupt(
                    random, f"{rate}%", INVALID_RATES + EDGE_CASE_RATES, 0.15
                ),
                "term": random.choice(
                    [" 36 months", "60 Months", "36", "unknown", None]
                ),
                "emp_length": random.choice(
                    ["< 1 year", "10+ years", "2-3 years", "n/a", "", "9" * 400, None]
                ),
                "annual_inc": _maybe_corrupt(
                    random, random.choice([-5.0, 0.0, random.lognormvariate(11, 1)])
                ),
                "dti": _maybe_corrupt(random, dti),
                "delinq_2yrs": _maybe_corrupt(random, 0.1),
                "revol_bal": 1e6 + random.random(),
                "recoveries": (
                    random.uniform(0, 99) if defaulted and loan_id % 50 == 0 else None
                ),
                "total_pymnt": _maybe_corrupt(random, random.uniform(0, 20_000)),
                "grade": random.choice(["A", "B", None]),
                "sub_grade": _maybe_corrupt(random, f"A{random.randrange(20)}", [None]),
                "emp_title": random.choice(
                    [None, "missing", "Nurse", f'"Chef", no. {loan_id}']
                ),
                "home_ownership": random.choice(["RENT", "rent", "OWN", None]),
                "purpose": random.choice(PURPOSES),
                "addr_state": (
                    random.choice(["CA", "CA", "ca", "NY", None])
                    if loan_id > 1
                    else "ZZ"
                ),
                "issue_d": random.choice(
                    ["Aug-2015", "Dec-2016", "aug-2015", "August-2015", None]
                ),
                "last_pymnt_d": random.choice(
                    ["Aug-2015", "Jan-2018", "Jan-18", "Jan-2018 ", None]
                ),
            }
        )
    return rows


def _generate_model_scores(random: Random) -> list[tuple]:
    score_generators = {
        1: random.random,
        2: lambda: random.randrange(101) / 100,
        3: lambda: 0.26,
        4: lambda: 0.3 + random.random() * 1e-9,
    }
    return [
        (
            loan_id,
            model_id,
            random.choice(holdouts),
            _maybe_corrupt(random, generate_score(), [None, NAN, -1.0, 1.5, 0.0, 1.0]),
        )
        for model_id, generate_score in score_generators.items()
        for holdouts in [
            ["val"] if model_id == 4 else ["val", "test", "test", "Test", None]
        ]
        for loan_id in range(1, NUM_LOANS + 20)
    ] + [(1, 5, "test", 0.1)]


def _generate_policy_scores(random: Random) -> list[tuple]:
    return [
        (
            loan_id,
            policy_id,
            _maybe_corrupt(random, 0.0),
            _maybe_corrupt(random, float(random.randint(-300, max_score))),
        )
        for policy_id, max_score in {1: 300, 2: 0}.items()
        for loan_id in range(1, NUM_LOANS + 20)
    ]


def _sample_skewed_loan_id(random: Random) -> int | None:
    return random.choice(
        [2, 2, None, *(random.randrange(1, NUM_LOANS + 40) for _ in range(4))]
    )


def decisions(random: Random) -> list[tuple]:
    return [
        (
            decision_id,
            _sample_skewed_loan_id(random),
            random.choice(["core", "Core", "missing", None]),
            _maybe_corrupt(random, day(random.randrange(12) / 4), [None]),
            day(50),
            _maybe_corrupt(random, random.randrange(2), [-1, None]),
            _maybe_corrupt(
                random, random.randrange(1, 20) / 20, [0.0, 1.0, 62.5, NAN, None], 0.2
            ),
        )
        for decision_id in range(600)
    ]


def updates(random: Random) -> list[tuple]:
    return [
        (
            update_id,
            _sample_skewed_loan_id(random),
            _maybe_corrupt(random, day(random.randrange(4)), [None]),
            day(random.randrange(90)),
            random.choice(STATUSES),
            _maybe_corrupt(random, random.uniform(0, 9000), chance=0.3),
        )
        for update_id in range(900)
    ]


def generate_csv_lines() -> list[tuple]:
    header = "id,loan_status,loan_amnt,purpose,dti"
    extracts = {
        (1, 5): [
            header,
            "1,Fully Paid,1000,car,1.5",
            '2,"Charged Off","2e3","say ""hi"", twice",""',
            "",
            header,
            '3,Current,100,"unclosed,1',
            '4,Current,100,mis"placed,1',
            '5,Current,100,"closed" early,1',
            "6,Current,100,car",
            "7,Current,100,car,1,extra",
            " 8,Current,100,car,1",
            "1234567890123456789,Current,100,car,1",
            "9,Current,NaN,car,1",
            "10,Current,100,car, 1",
            "11,Current,1e999,car,1",
            "012, padded ,.5," + '"' + 'long, ""text"" ' * 3000 + '",-1.',
            "1,Default,1000,car,2.5",
            "Total amount: 3000",
        ],
        (2, 1): [
            '"dti","id","id",,"grade"',
            '"7","1","99",,"A"',
            '8,"20",x,,""""',
            "+9,21,,,",
        ],
        (3, 5): ["loan_status,id", "Late,2"],
        (4, 9): [None, "30,Fully Paid"],
        (5, 9): ["loan_status", "Fully Paid"],
        (6, 9): ["id,term"],
        (7, 9): ['id,"term', "31,36"],
    }
    return [
        (file_id, line_no, day(extract_day), line)
        for (file_id, extract_day), lines in extracts.items()
        for line_no, line in enumerate(lines, 1)
        if line is not None
    ]


def metric_files(random: Random) -> list[tuple]:
    def sample_fields(fields: dict) -> dict:
        return {
            key: _maybe_corrupt(random, value, [None])
            for key, value in fields.items()
            if random.random() < 0.85
        }

    def make_metrics(*keys: str) -> dict:
        values = [0.7, 0.7, 0.12345, -0.00001, 0.125, 1, random.random()]
        return {
            key: _maybe_corrupt(random, random.choice(values), [NAN, -INF, INF], 0.2)
            for key in keys
        }

    def make_config() -> dict:
        return sample_fields(
            {
                "hidden_dims": [64, 32],
                "dropout": 0.1,
                "lr": 1e-3,
                "batch_size": 8,
                "epochs": 2,
            }
        )

    def make_run(index: int) -> dict:
        return sample_fields(
            {
                "run_index": index,
                "config": make_config(),
                **make_metrics("val_auc", "val_f1", "test_auc", "test_f1"),
            }
        )

    document_generators = {
        "grid_results.json": lambda: [
            make_run(random.randint(1, 25)) for _ in range(random.choice([0, 1, 3, 24]))
        ],
        "grid_best_metrics.json": lambda: sample_fields(
            {
                "best_config": make_config(),
                "config": make_config(),
                **make_metrics("val_auc"),
            }
        ),
        "final_best_metrics.json": lambda: sample_fields(
            make_metrics("test_auc", "test_f1", "best_threshold")
        ),
        "metrics.json": lambda: make_metrics("test_auc", "test_f1"),
        "offline_rl_metrics.json": lambda: sample_fields(
            make_metrics(random.choice(["expected_reward_test", "avg_action_test"]))
        ),
    }
    rows = []
    for version_id in range(300):
        file_name = random.choice(list(document_generators))
        body = json.dumps(document_generators[file_name](), indent=2)
        corrupt_bodies = [
            None,
            "",
            body[:-1],
            body[: len(body) // 2],
            body + "]",
            "{ }",
            "[]",
        ]
        rows.append(
            (
                version_id,
                random.randrange(40),
                file_name,
                day(random.randrange(2)),
                _maybe_corrupt(random, body, corrupt_bodies, 0.3),
            )
        )
    return rows


def _generate_log_lines(random: Random) -> list[tuple]:
    def make_line(epoch: int, numbers: list[str]) -> str:
        text = ",".join(
            [
                str(epoch),
                str(epoch * 10),
                *(_maybe_corrupt(random, n, ["nan", "-inf", "1e-3"]) for n in numbers),
            ]
        )
        return _maybe_corrupt(
            random,
            text,
            ["", text[:4], f" {text}", f"{text},1", "1,2,NaN", "1234567890,1,1"],
            0.15,
        )

    metrics = {
        "loss": "0.75",
        "td_loss": "0.25",
        "conservative_loss": ".5",
        "time_step": "0.002",
    }
    metrics |= {"time_sample_batch": "0.0005", "time_algorithm_update": "0.0015"}
    epochs = [1, 2, 3, 2, 4]
    rows = []
    for run_id in range(6):
        logs = {
            f"{name}.csv": [make_line(epoch, [value]) for epoch in epochs]
            for name, value in metrics.items()
        }
        gradients = [
            make_line(epoch, [f"{random.uniform(-1, 1):.4f}" for _ in range(4)])
            for epoch in epochs
        ]
        logs |= {
            "q.bias_grad.csv": ["epoch,step,min,max,mean,std", *gradients],
            "notes.txt": ["1,2,3"],
        }
        rows += [
            (run_id, name, line_no, text)
            for name, lines in logs.items()
            for line_no, text in enumerate(lines, 1)
        ]
    return rows


def training_steps(random: Random) -> list[tuple]:
    return [
        (
            fit_id,
            step,
            step // 2 * (30_000 if fit_id % 2 else 1),
            day(step),
            _maybe_corrupt(random, random.choice([256, 13]), [0, -1, None]),
            _maybe_corrupt(random, random.random()),
            (
                _maybe_corrupt(random, random.randrange(step + 3) / 50, chance=0.4)
                if fit_id
                else None
            ),
        )
        for fit_id in range(30)
        for step in range(random.randint(1, 40))
        if random.random() < 0.9
    ]


def saved_models(random: Random) -> list[tuple]:
    def make_vector(size: int, low: float = -1) -> list[float]:
        return [random.uniform(low, 1) for _ in range(size)]

    def make_layer(input_dim: int, units: int, batch_norm: bool = False) -> dict:
        norm_params = {
            name: make_vector(units, 0)
            for name in ("norm_mean", "norm_var", "norm_gain", "norm_shift")
        }
        return {
            "weight": [make_vector(input_dim) for _ in range(units)],
            "bias": make_vector(units),
            **(norm_params if batch_norm else {}),
        }

    def make_numeric_input(source: str, scale: float) -> dict:
        return {"source": source, "fill": scale / 2, "mean": scale / 3, "scale": scale}

    inputs = [
        {"source": "purpose", "category": "missing"},
        make_numeric_input("int_rate", 10),
        *({"source": "purpose", "category": name} for name in ("études", "", "car ")),
        make_numeric_input("log_annual_inc", 5),
        make_numeric_input("emp_length", 4),
        *({"source": "addr_state", "category": name} for name in ("CA", "CA", "TX")),
        make_numeric_input("loan_amnt", 9000),
    ]
    return [
        (
            9,
            "classifier",
            inputs,
            [make_layer(11, 6, True), make_layer(6, 4), make_layer(4, 1, True)],
        ),
        (4, "classifier", inputs[1:4], [make_layer(3, 1)]),
        (12, "policy", inputs, [make_layer(11, 5), make_layer(5, 2)]),
    ]
