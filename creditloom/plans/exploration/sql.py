"""DuckDB SQL equivalents of the exploration jobs."""

from creditloom.plans.book_sql import (
    BOOK_CTES,
    NARROW_TARGET,
    WIDE_TARGET,
    finite,
    numeric_feature_exprs,
    unpivot_sql,
)

DOUBLES = """
    loan_amnt funded_amnt installment annual_inc dti delinq_2yrs inq_last_6mths credit_score mths_since_last_delinq
    open_acc total_acc mort_acc pub_rec revol_bal revol_util total_pymnt recoveries late_fees annual_inc_joint
    policy_code hardship_amount
"""
TEXTS = """
    term int_rate grade sub_grade emp_title emp_length home_ownership issue_d loan_status loan_desc purpose zip_code
    addr_state last_pymnt_d
"""
CREDIT = "loan_amnt int_rate dti installment annual_inc delinq_2yrs inq_last_6mths"


def _feature_values_cte(names: str) -> str:
    return f"feature_values AS ({unpivot_sql('labelled_rows', numeric_feature_exprs(names))})"


def _unpivot_strings_sql(table: str, names: str, id_columns: str) -> str:
    return unpivot_sql(table, {name: name for name in names.split()}, id_columns)


def _median_centred_sql(values: str) -> str:
    """Build SQL that centres each feature on its median. Correlations are unchanged but more numerically stable."""
    return f"(SELECT * REPLACE (value - median(value) OVER (PARTITION BY feature) AS value) FROM {values})"


def _pearson_sql(a: str, b: str) -> str:
    non_null_filter = f"FILTER ({a} + {b} IS NOT NULL)"
    return f"CASE WHEN count(DISTINCT {a}) {non_null_filter} > 1 AND count(DISTINCT {b}) {non_null_filter} > 1 THEN corr({a}, {b}) END"


def _box_plot_sql(keys: str) -> str:
    return f"""
        SELECT {keys}, count(value) AS n, q1, median, q3, min(value) FILTER (inside) AS whisker_low,
               max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
        FROM (
            SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
            FROM boxed JOIN (
                SELECT {keys}, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
                       quantile_cont(value, 0.75) AS q3
                FROM boxed GROUP BY ALL
            ) USING ({keys})
        ) GROUP BY ALL
    """


_STRONGEST = f"""
    SELECT feature, (row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, listed_at))::INT AS rank, correlation
    FROM (SELECT feature, listed_at, {_pearson_sql("value", "target")} AS correlation FROM feature_values GROUP BY ALL)
    QUALIFY rank <= 3
"""

TARGET_COUNTS = f"SELECT {WIDE_TARGET} AS target, count(*) AS n FROM loans GROUP BY ALL"

LABEL_RULE_COUNTS = f"""
    SELECT loan_status, {WIDE_TARGET} AS target_wide, {NARROW_TARGET} AS target_narrow, n, n / sum(n) OVER () AS share,
           (sum(n) OVER (PARTITION BY target_wide))::BIGINT AS wide_class_n
    FROM (SELECT loan_status, count(*) AS n FROM loans GROUP BY ALL)
"""

COLUMN_COMPLETENESS = " UNION ALL ".join(
    f"""
    SELECT feature AS column_name, '{column_type}' AS kind, count(*) AS n_rows, count(*) - count(value) AS n_missing,
           count(DISTINCT value) > 1 AS varies
    FROM ({subquery}) GROUP BY ALL
    """
    for column_type, subquery in (
        (
            "number",
            unpivot_sql(
                "loans", numeric_feature_exprs(f"loan_id {DOUBLES}"), "loan_id"
            ),
        ),
        ("text", _unpivot_strings_sql("loans", TEXTS, "loan_id")),
    )
)

PREVIEW_TRANSPOSED = f"""
    WITH shown AS (SELECT DISTINCT * FROM loans ORDER BY loan_id LIMIT 3)
    SELECT feature AS column_name, texts[1] AS text_1, texts[2] AS text_2, texts[3] AS text_3,
           figures[1] AS number_1, figures[2] AS number_2, figures[3] AS number_3
    FROM (
        SELECT feature, list(value ORDER BY loan_id) AS texts FROM ({_unpivot_strings_sql("shown", TEXTS, "loan_id")}) GROUP BY ALL
        UNION ALL BY NAME
        SELECT feature, list(value ORDER BY loan_id) AS figures
        FROM ({unpivot_sql("shown", numeric_feature_exprs(DOUBLES), "loan_id")}) GROUP BY ALL
    )
"""

NUMERIC_PROFILE = f"""
    WITH {BOOK_CTES}, {_feature_values_cte("loan_amnt int_rate annual_inc dti installment")}
    SELECT feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
           quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
           max(value) AS max
    FROM feature_values GROUP BY ALL
"""

TOP_CATEGORIES = f"""
    WITH {BOOK_CTES}
    SELECT feature AS column_name,
           (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value))::INT AS rank,
           value AS category, count(*) AS n
    FROM ({_unpivot_strings_sql("labelled_rows", "purpose home_ownership term grade sub_grade", "target")})
    WHERE value IS NOT NULL GROUP BY feature, value QUALIFY rank <= 15
"""

DEFAULT_RATE_BY_PURPOSE = f"""
    WITH {BOOK_CTES}
    SELECT *, (row_number() OVER (ORDER BY default_rate, purpose))::INT AS rank
    FROM (
        SELECT purpose, count(*) FILTER (target = 0) AS n_paid, count(*) FILTER (target = 1) AS n_default,
               avg(1 - target) AS paid_rate, avg(target) AS default_rate
        FROM labelled_rows WHERE purpose IS NOT NULL GROUP BY purpose ORDER BY count(*) DESC, purpose LIMIT 10
    )
"""

TARGET_CORRELATION = f"""
    WITH {BOOK_CTES}, {_feature_values_cte(f"{DOUBLES} int_rate target")}
    SELECT feature, (row_number() OVER (ORDER BY correlation DESC NULLS LAST, feature))::INT AS rank, n, correlation
    FROM (
        SELECT feature, count(value) AS n, {_pearson_sql("value", "target")} AS correlation
        FROM {_median_centred_sql("feature_values")} GROUP BY ALL
    ) QUALIFY rank <= 20
"""

STRONGEST_RISK_FEATURES = (
    f"WITH {BOOK_CTES}, {_feature_values_cte(CREDIT)} {_STRONGEST}"
)

CORRELATION_MATRIX = f"""
    WITH {BOOK_CTES},
    numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM labelled_rows),
    feature_values AS ({unpivot_sql("numbered", numeric_feature_exprs(f"{DOUBLES} int_rate target"), "row_no")}),
    cells AS {_median_centred_sql("feature_values")}
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS n,
           {_pearson_sql("a.value", "b.value")} AS correlation
    FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.feature < b.feature GROUP BY ALL
"""

STATE_RISK_PROFILE = f"""
    WITH {BOOK_CTES},
    by_state AS (SELECT * REPLACE (coalesce(addr_state, 'missing') AS addr_state) FROM labelled_rows),
    leading_purposes AS (
        SELECT addr_state, purpose AS top_purpose FROM by_state WHERE purpose IS NOT NULL GROUP BY addr_state, purpose
        QUALIFY row_number() OVER (PARTITION BY addr_state ORDER BY count(*) DESC, purpose) = 1
    )
    SELECT addr_state, count(*) AS n, avg(target) AS default_rate, median({finite("loan_amnt")}) AS median_loan_amnt,
           median({finite("dti")}) AS median_dti, median({finite("annual_inc")}) AS median_annual_inc,
           quantile_cont({finite("annual_inc")}, 0.99) AS q99_annual_inc, top_purpose
    FROM by_state LEFT JOIN leading_purposes USING (addr_state) GROUP BY ALL
"""

FEATURE_HISTOGRAMS = f"""
    WITH {BOOK_CTES}, {_feature_values_cte("annual_inc int_rate loan_amnt")},
    capped AS (
        SELECT feature, CASE WHEN feature <> 'annual_inc' THEN value
                             ELSE least(value, quantile_cont(value, 0.99) OVER (PARTITION BY feature)) END AS x
        FROM feature_values WHERE value IS NOT NULL
    ),
    axes AS (
        SELECT feature, CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS margin, min(x) - margin AS low,
               (max(x) + margin - low) / 80 AS width
        FROM capped GROUP BY feature
    ),
    counts AS (
        SELECT feature, least(79, floor((x - low) / width))::INT AS bin, count(*) AS n
        FROM capped JOIN axes USING (feature) GROUP BY ALL
    )
    SELECT feature, bin, low + bin * width AS bin_low, low + (bin + 1) * width AS bin_high, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(80))::INT AS bin FROM axes) LEFT JOIN counts USING (feature, bin)
"""

WINSORIZE_INCOME = f"""
    WITH {BOOK_CTES}
    SELECT loan_id, quantile_cont({finite("annual_inc")}, 0.99) OVER () AS cap,
           CASE WHEN isfinite(annual_inc) THEN least(annual_inc, cap) END AS capped_inc
    FROM labelled
"""

BOX_STATS_BY_TARGET = f"""
    WITH {BOOK_CTES}, {_feature_values_cte(CREDIT)},
    boxed AS (
        SELECT feature, value, unnest(['all', CASE WHEN target = 0 THEN 'paid' ELSE 'default' END]) AS outcome
        FROM feature_values WHERE value IS NOT NULL
    )
    {_box_plot_sql("feature, outcome")}
"""

LOAN_AMOUNT_BOX_BY_PURPOSE = f"""
    WITH {BOOK_CTES},
    ranked AS (
        SELECT purpose, (row_number() OVER (ORDER BY count(*) DESC, purpose))::INT AS rank
        FROM labelled_rows WHERE purpose IS NOT NULL GROUP BY purpose QUALIFY rank <= 8
    ),
    boxed AS (SELECT purpose, rank, {finite("loan_amnt")} AS value FROM labelled_rows JOIN ranked USING (purpose))
    {_box_plot_sql("purpose, rank")}
"""

DENSITY_BY_TARGET = f"""
    WITH {BOOK_CTES}, {_feature_values_cte(CREDIT)},
    chosen AS (SELECT * FROM feature_values SEMI JOIN ({_STRONGEST}) USING (feature) WHERE value IS NOT NULL),
    axes AS (
        SELECT feature, target, stddev_samp(value) * pow(count(*), -0.2) AS h, min(value) - 2 * h AS low,
               max(value) + 2 * h AS high
        FROM chosen GROUP BY feature, target HAVING min(value) < max(value)
    ),
    points AS (
        SELECT *, low + point * (high - low) / 99 AS x FROM (SELECT *, unnest(range(100))::INT AS point FROM axes)
    )
    SELECT feature, target, point, x, CASE WHEN height < 1e-100 THEN 0 ELSE height END AS density
    FROM (
        SELECT feature, target, point, x, avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
        FROM points JOIN chosen USING (feature, target) GROUP BY ALL
    )
"""
