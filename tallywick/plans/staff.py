"""Employee salary reports and catalog table maintenance. Non-finite salaries are treated as missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from tallywick.functions.columns import holds, sort_key
from tallywick.functions.numeric import all_finite, finite, clamped_mean
from tallywick.functions.recode import Band, band_label
from tallywick.operators.cleaning import finite_or_null
from tallywick.operators.joins import (
    join_on,
    lookup_join,
    global_aggregate,
    with_group_aggregates,
)
from tallywick.operators.merging import get_latest_by_key
from tallywick.operators.ranking import is_first, second_largest
from tallywick.session import checkpoint
from tallywick.sources.catalog import BucketSpec, CatalogTable, table_name
from tallywick.sources.outputs import JobOutput
from tallywick.sources.tables import read_table, get_table_size_bytes

__all__ = [
    "department_pay_bands",
    "department_pay_report",
    "employee_pay_comparisons",
    "employee_record_listing",
    "employee_table_lifecycle",
    "pay_record_owners",
    "salary_upsert",
]


def _read_latest_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ``salary`` for each ``emp_id``, with the ``serial_no`` of its source record."""
    records = read_table(spark, data_dir, "salary_records").where(
        isnotnull("emp_id") & all_finite(["salary"])
    )
    return get_latest_by_key(
        records, ["emp_id"], ["recorded_at", "serial_no"], ["salary", "serial_no"]
    )


def _get_employee_bucket_spec(spark: SparkSession, data_dir: str) -> BucketSpec:
    return BucketSpec.for_size(
        "emp_id", get_table_size_bytes(spark, data_dir, "employees")
    )


def _read_distinct_salary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "salary_records")
    return records.select(
        "serial_no", "emp_id", finite("salary").alias("recorded_salary")
    ).distinct()


def employee_table_lifecycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "staff_pay",
) -> DataFrame:
    """Create and load an employee table, add and backfill a salary column, and flag salaries above the mean.

    Salaries come from the latest salary records. Reports the name and schema of the table, which stays in the
    catalog. A rerun replaces the table registered under that name.
    """
    output = JobOutput(spark, "employee_table_lifecycle", output_dir)
    employees = read_table(spark, data_dir, "employees").drop("salary")
    table = CatalogTable.create(
        spark,
        name,
        employees.schema,
        output.path("staff"),
        buckets=_get_employee_bucket_spec(spark, data_dir),
    )
    table.insert(employees, employees.columns)
    table.add_column("salary", "double")
    table.update(_read_latest_salaries(spark, data_dir).drop("serial_no"), key="emp_id")
    staff = table.read()
    output.report(table=table.name, columns=dict(staff.dtypes))
    return staff.withColumn(
        "above_mean",
        holds(col("salary") > global_aggregate(staff, clamped_mean("salary"))),
    )


def salary_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each employee's latest salary record into a persistent salary table, keyed by ``emp_id``.

    The table is initialised from the employees table unless it already exists in ``output_dir``. The upsert is
    atomic and idempotent, so the job is safe to rerun after an interruption. The table is bucketed by ``emp_id``,
    so only the updates are shuffled. Reports the table's catalog name.
    """
    output = JobOutput(spark, "salary_upsert", output_dir)
    path = output.path("pay")
    name = table_name(spark, "pay", path)
    employees = read_table(spark, data_dir, "employees")
    employees = employees.selectExpr(
        "emp_id", "emp_name", "dept", "salary", "bigint(NULL) AS source_serial_no"
    )
    table = CatalogTable.open(spark, name, employees.schema, path)
    table = table or CatalogTable.create(
        spark,
        name,
        employees.schema,
        path,
        employees,
        _get_employee_bucket_spec(spark, data_dir),
    )
    table.upsert(
        _read_latest_salaries(spark, data_dir).withColumnRenamed(
            "serial_no", "source_serial_no"
        ),
        "emp_id",
    )
    output.report(table=name, buckets=table.buckets and table.buckets.count)
    return table.read()


def department_pay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount, mean salary, top earner and second-highest salary by department, flagging the highest mean."""
    employees = finite_or_null(read_table(spark, data_dir, "employees"))
    salary_sort_key = when(isnotnull("salary"), sort_key([-col("salary"), "emp_id"]))
    dept_stats = checkpoint(
        employees.groupBy("dept").agg(
            count("*").alias("headcount"),
            clamped_mean("salary").alias("mean_salary"),
            min_by(struct("salary", "emp_id", "emp_name"), salary_sort_key).alias(
                "top"
            ),
        )
    )
    mean_salary = col("mean_salary")
    return join_on(
        dept_stats,
        second_largest(employees, "salary", ["dept"]),
        ["dept"],
        "left",
        null_safe=True,
    ).select(
        "dept",
        "headcount",
        "mean_salary",
        *[
            col(f"top.{name}").alias(f"top_{name}")
            for name in ("salary", "emp_id", "emp_name")
        ],
        col("second_largest").alias("second_salary"),
        is_first(
            dept_stats,
            [-mean_salary, isnull("dept"), "dept"],
            among=mean_salary.isNotNull(),
        ).alias("best_paying"),
    )


def department_pay_bands(
    spark: SparkSession, data_dir: str, low: float = 50_000, high: float = 100_000
) -> DataFrame:
    """Return each department's headcount and percentage by salary band: below ``low``, up to ``high``, and above."""
    band = band_label(
        finite("salary"), [Band("low", low), Band("medium", high, closed=True)], "high"
    ).alias("band")
    counts = checkpoint(
        read_table(spark, data_dir, "employees").groupBy("dept", band).count()
    )
    return with_group_aggregates(counts, ["dept"], everyone=F.sum("count")).selectExpr(
        "dept", "band", "count AS headcount", "100 * count / everyone AS share"
    )


def employee_pay_comparisons(
    spark: SparkSession, data_dir: str, colleague: str = "Orvel Tasmik"
) -> DataFrame:
    """Return the employees who earn more than their department's mean, the company's mean or a named colleague.

    If several employees match the colleague's name, the one with the lowest ID is used.
    """
    employees = read_table(spark, data_dir, "employees").select(
        "emp_id", "emp_name", "dept", "salary"
    )
    valid_salaries = employees.where(all_finite(["salary"]))
    dept_means = valid_salaries.groupBy("dept").agg(
        clamped_mean("salary").alias("dept_mean")
    )
    colleague_matches = employees.where(col("emp_name") == colleague)
    benchmarks = {
        "above_dept": col("dept_mean"),
        "above_company": global_aggregate(valid_salaries, clamped_mean("salary")),
        "above_colleague": global_aggregate(
            colleague_matches, min_by(finite("salary"), "emp_id")
        ),
    }
    flags = {
        name: holds(col("salary") > benchmark) for name, benchmark in benchmarks.items()
    }
    return (
        lookup_join(valid_salaries, dept_means, ["dept"], "left")
        .withColumns(flags)
        .where(" OR ".join(flags))
        .drop("dept_mean")
    )


def employee_record_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join employees to their salary records, adding each employee's mean recorded salary.

    Each row also includes the highest mean across all employees, and the headcount of the employee's city.
    """
    records = checkpoint(
        _read_distinct_salary_records(spark, data_dir).where("emp_id IS NOT NULL")
    )
    mean_salaries = records.groupBy("emp_id").agg(
        avg("recorded_salary").alias("mean_recorded"), lit(True).alias("listed")
    )
    employees = read_table(spark, data_dir, "employees").select(
        "emp_id", "emp_name", "city"
    )
    with_headcount = with_group_aggregates(
        employees, ["city"], city_headcount=count("*")
    )
    employee_stats = checkpoint(with_headcount.join(mean_salaries, "emp_id", "left"))
    unmatched = employee_stats.where("listed IS NULL")
    joined = lookup_join(records, employee_stats, ["emp_id"]).unionByName(
        unmatched, allowMissingColumns=True
    )
    return joined.select(
        "emp_id",
        "serial_no",
        "emp_name",
        "city",
        "recorded_salary",
        "mean_recorded",
        global_aggregate(employee_stats, F.max("mean_recorded")).alias("best_mean"),
        "city_headcount",
    )


def pay_record_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct salary record to its employee's name and department, keeping unmatched records."""
    employees = read_table(spark, data_dir, "employees").selectExpr(
        "emp_id", "emp_name", "dept", "true AS owned"
    )
    records = checkpoint(_read_distinct_salary_records(spark, data_dir))
    return lookup_join(records, employees, ["emp_id"], "left").fillna(False, ["owned"])
