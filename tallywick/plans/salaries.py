"""Cleaning, reporting and modelling jobs for manually entered salary records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnull, lit

from tallywick.functions.columns import double_sql, number_at
from tallywick.functions.numeric import all_finite, finite, clamped_mean
from tallywick.functions.recode import replace_values
from tallywick.functions.text import clean_text, keyword_category, parse_number
from tallywick.models.boosting import BoostingParams
from tallywick.models.linear import LinearModel, Scaling
from tallywick.models.regression import (
    get_feature_moments,
    fit_least_squares,
    mean_squared_error,
    r_squared,
    ridge,
)
from tallywick.operators.cleaning import (
    Fences,
    Imputer,
    count_row_occurrences,
    finite_or_null,
    count_missing,
    count_parse_errors,
    summarise_quality,
    to_numeric,
)
from tallywick.operators.encoding import MAX_ONE_HOT_LEVELS, OneHotEncoder
from tallywick.operators.moments import compute_moments_by_group
from tallywick.operators.quantiles import quantiles
from tallywick.operators.ranking import with_competition_rank, top_k
from tallywick.operators.reshaping import columns_of_kind
from tallywick.operators.splits import TEST, TRAIN, with_holdout
from tallywick.pipelines.classifiers import BoostedTreesClassifier
from tallywick.plans.predictions import train_and_score
from tallywick.session import checkpoint
from tallywick.sources.outputs import JobOutput
from tallywick.sources.tables import read_table

__all__ = [
    "high_pay_classification",
    "job_title_categories",
    "numeric_text_audit",
    "numeric_text_conversion",
    "salary_model_comparison",
    "salary_records_cleaning",
    "salary_sheet_report",
]

NUMBERS = ["age", "years_experience", "salary"]
CATEGORICAL_COLUMNS = ["gender", "education_level", "job_title"]
_IMPUTATION_STRATEGIES = {
    **dict.fromkeys(NUMBERS, "mean"),
    **dict.fromkeys(CATEGORICAL_COLUMNS, "mode"),
}
LEAF_WISE_CONFIG = BoostingParams(
    max_depth=None,
    max_leaves=31,
    l1=10,
    l2=10,
    min_hessian=2,
    top_share=0.2,
    row_share=0.3,
)

# Job title keywords by category. Order matters: the first matching category is used.
JOB_CATEGORIES = {
    "Executive": ["chief", "ceo", "cto", "cfo"],
    "Director": ["director", "vp"],
    "Manager": ["manager"],
    "Senior_Individual": ["senior", "principal"],
    "Junior_Individual": ["junior"],
    "Engineering": ["engineer", "developer", "software", "architect"],
    "Data": ["data", "scientist", "analyst"],
    "Sales_Marketing": ["sales", "marketing", "business development"],
    "Finance_HR": ["finance", "financial", "accountant", "hr", "human resources"],
}
DEFAULT_JOB_CATEGORY = "Operations_Other"


def categorise_job_title(title: str, whole_words: bool = False) -> Column:
    return keyword_category(title, JOB_CATEGORIES, DEFAULT_JOB_CATEGORY, whole_words)


def _read_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "salary_records")
    return finite_or_null(records.withColumn("age", parse_number("age")))


def numeric_text_audit(
    spark: SparkSession, data_dir: str, table: str = "salary_records"
) -> DataFrame:
    """Count the values in each string column that cannot be parsed as numbers, and include an example."""
    df = read_table(spark, data_dir, table)
    return count_parse_errors(df, columns_of_kind(df, "text"))


def numeric_text_conversion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    coerced: Sequence[str] = ("age",),
) -> DataFrame:
    """Convert salary record strings to numbers in two modes, write both tables and return the values from each.

    'coerce' converts the ``coerced`` columns and sets unparseable values to null. 'ignore' converts only the string
    columns in which every value parses. Column X populates ``X_number`` if converted and ``X_text`` otherwise.
    """
    output = JobOutput(spark, "numeric_text_conversion", output_dir)
    records = read_table(spark, data_dir, "salary_records")
    string_columns = columns_of_kind(records, "text")

    def convert_and_write(mode: str, columns: Sequence[str]) -> DataFrame:
        converted = output.table(mode, to_numeric(records, columns, mode))
        select_exprs = []
        for name in string_columns:
            number_expr, text_expr = (
                ("NULL", name)
                if name in columns_of_kind(converted, "text")
                else (name, "NULL")
            )
            select_exprs += [
                f"double({number_expr}) AS {name}_number",
                f"string({text_expr}) AS {name}_text",
            ]
        return converted.selectExpr(f"'{mode}' AS mode", "serial_no", *select_exprs)

    return convert_and_write("coerce", coerced).union(
        convert_and_write("ignore", string_columns)
    )


def job_title_categories(
    spark: SparkSession, data_dir: str, whole_words: bool = False
) -> DataFrame:
    """Assign each distinct record's job title to one of ten categories using ordered keyword rules.

    Keywords match substrings, so 'director' is Executive because it contains 'cto'. ``whole_words`` prevents that.
    """
    titles = (
        read_table(spark, data_dir, "salary_records")
        .select("serial_no", "job_title")
        .distinct()
    )
    return titles.withColumn("category", categorise_job_title("job_title", whole_words))


def salary_sheet_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top five salaries, record counts by education level and the bottom three titles by mean salary.

    Missing salaries are first imputed with the median, and missing education levels with the mode.
    """
    raw = read_table(spark, data_dir, "salary_records")
    imputed = Imputer.fit(
        raw, {"salary": "median", "education_level": "mode"}
    ).transform(raw)
    output = JobOutput(spark, "salary_sheet_report", output_dir)
    output.report(
        missing_before=lambda: count_missing(raw),
        missing_after=lambda: count_missing(imputed),
    )

    salaries = imputed.selectExpr("serial_no", "job_title AS label", "salary AS value")
    education_counts = imputed.groupBy(col("education_level").alias("label")).agg(
        count("*").alias("value")
    )
    title_means = (
        salaries.where("label IS NOT NULL")
        .groupBy("label")
        .agg(clamped_mean("value").alias("value"))
    )

    def format_section(name: str, ranked: DataFrame) -> DataFrame:
        return ranked.selectExpr(
            f"'{name}' AS section",
            "int(place) AS place",
            "label",
            "double(value) AS value",
        )

    return (
        format_section("top_salary", top_k(salaries, [-col("value"), "serial_no"], 5))
        .union(
            format_section(
                "education",
                with_competition_rank(
                    education_counts, [-col("value"), isnull("label"), "label"], "place"
                ),
            )
        )
        .union(format_section("lowest_mean", top_k(title_means, ["value", "label"], 3)))
    )


def salary_records_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse ages, deduplicate, impute with the mean or mode, normalise text, and flag and cap salary outliers.

    Reports the missing values per column and the number of duplicates dropped.
    """
    records = _read_typed_records(spark, data_dir)
    deduplicated = checkpoint(count_row_occurrences(records))
    JobOutput(spark, "salary_records_cleaning", output_dir).report(
        **summarise_quality(deduplicated)
    )
    imputed = Imputer.fit(records, _IMPUTATION_STRATEGIES).transform(
        deduplicated.drop("copies", "emp_id", "recorded_at")
    )
    fences = Fences.fit(imputed, ["salary"])
    return imputed.withColumns(
        {name: clean_text(name) for name in CATEGORICAL_COLUMNS}
    ).withColumns(
        {
            "is_outlier": fences.is_outlier("salary"),
            "salary_capped": fences.capped("salary"),
        }
    )


def salary_model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_levels: int = MAX_ONE_HOT_LEVELS,
) -> DataFrame:
    """Predict each record's salary with a full linear model, an experience-only baseline and ridge regression.

    The features are age, experience, and one-hot encoded gender, education and job category. Reports each model's
    error on a 20% holdout, and the coefficients. The encoding is sparse, so the per-row cost is independent of the
    number of levels. The final solve needs memory quadratic in that number, so exceeding ``max_levels`` is an error.
    """
    deduplicated = checkpoint(
        _read_typed_records(spark, data_dir).drop("emp_id", "recorded_at").distinct()
    )
    education = replace_values(
        clean_text("education_level"), {"master's degree": "master's"}
    )
    imputed = Imputer.fit(deduplicated, _IMPUTATION_STRATEGIES).transform(deduplicated)
    cleaned = checkpoint(
        imputed.withColumns(
            {
                "education_level": education,
                "job_title": categorise_job_title("job_title"),
            }
        )
    )
    encoder = OneHotEncoder.fit(
        cleaned, CATEGORICAL_COLUMNS, drop_first=True, max_levels=max_levels
    )
    encoded = encoder.transform_sparse(with_holdout(cleaned, ["serial_no"]))

    numeric_features = ["years_experience", "age"]
    num_dummies = len(encoder.outputs)
    features = [*encoder.outputs, *numeric_features]
    moments = compute_moments_by_group(
        encoded,
        [*numeric_features, "salary"],
        "split",
        CATEGORICAL_COLUMNS,
        num_dummies,
    )
    scaling = Scaling.standard(
        get_feature_moments(moments[TRAIN]), only=[name in NUMBERS for name in features]
    )
    full_model = fit_least_squares(moments[TRAIN], scaling)
    ridge_model = ridge(moments[TRAIN], 1.0, scaling)
    baseline_model = fit_least_squares(moments[TRAIN].select([num_dummies, -1]))
    baseline_test_moments = moments[TEST].select([num_dummies, -1])

    eval_inputs = {
        "full": (full_model, moments[TEST]),
        "line": (baseline_model, baseline_test_moments),
        "ridge": (ridge_model, moments[TEST]),
    }
    metrics = {
        name: {"r2": r_squared(*args), "rmse": mean_squared_error(*args) ** 0.5}
        for name, args in eval_inputs.items()
    }
    JobOutput(spark, "salary_model_comparison", output_dir).report(
        test=metrics,
        full_coefficients=dict(
            sorted(zip(features, full_model.weights), key=lambda item: -item[1])
        ),
        line={"slope": baseline_model.weights[0], "intercept": baseline_model.bias},
    )

    def predict(model: LinearModel) -> Column:
        categorical_terms = [
            number_at([0.0, *model.raw_weights[:num_dummies]], col(name) + 1)
            for name in CATEGORICAL_COLUMNS
        ]
        numeric_terms = [
            col(name) * float(weight)
            for name, weight in zip(numeric_features, model.raw_weights[num_dummies:])
        ]
        return finite(sum([*categorical_terms, *numeric_terms], lit(model.raw_bias)))

    return encoded.select(
        "serial_no",
        "split",
        "salary",
        predict(full_model).alias("full_prediction"),
        baseline_model.margin(numeric_features[:1]).alias("line_prediction"),
        predict(ridge_model).alias("ridge_prediction"),
    )


def high_pay_classification(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = LEAF_WISE_CONFIG.stages,
    rate: float = LEAF_WISE_CONFIG.rate,
    max_leaves: int = LEAF_WISE_CONFIG.max_leaves,
) -> DataFrame:
    """Predict whether a salary is above the median from experience and one-hot job title, education and gender.

    Uses distinct records with a finite salary and experience. The boosted trees grow leaf-wise and use gradient-based
    one-side sampling (GOSS), which keeps the 20% of rows with the largest gradients and samples the rest. One-hot
    features are bundled and never materialised as columns.
    """
    records = read_table(spark, data_dir, "salary_records").where(
        all_finite(["salary", "years_experience"])
    )
    records = checkpoint(
        records.select(
            "serial_no", "salary", "years_experience", *CATEGORICAL_COLUMNS
        ).distinct()
    )
    is_above_median = expr(
        f"int(salary > {double_sql(quantiles(records, ['salary'], [0.5]).item())})"
    )
    labelled = with_holdout(
        records.withColumn("label", is_above_median), ["serial_no"], label="label"
    )
    hyperparams = {"stages": trees, "rate": rate, "max_leaves": max_leaves, "bins": 10}
    column_params = {
        "features": ["years_experience"],
        "texts": CATEGORICAL_COLUMNS,
        "key": "serial_no",
    }
    classifier = BoostedTreesClassifier.like(
        LEAF_WISE_CONFIG, **column_params, **hyperparams
    )
    output = JobOutput(spark, "high_pay_classification", output_dir)
    return train_and_score(output, Pipeline(stages=[classifier]), labelled, "serial_no")
