"""Multi-table jobs: key integrity checks and ad hoc SQL scripts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallywick.operators.merging import find_duplicate_keys, find_orphan_keys
from tallywick.session import run_concurrently
from tallywick.sources.files import read_bytes
from tallywick.sources.outputs import JobOutput
from tallywick.sources.scripts import run_script
from tallywick.sources.tables import read_table

__all__ = ["ad_hoc_sql", "key_integrity_report", "sql_script_answers"]

PRIMARY_KEYS = [
    ("claimants", "casenum"),
    ("salary_records", "serial_no"),
    ("employees", "emp_id"),
]
FOREIGN_KEYS = {
    ("salary_records", "emp_id"): ("employees", "emp_id"),
    ("orders", "o_custkey"): ("customer", "c_custkey"),
}


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate values in the declared primary keys and orphaned values in the declared foreign keys."""

    def with_check_metadata(
        df: DataFrame, table: str, column: str, problem: str
    ) -> DataFrame:
        metadata = {"table_name": table, "column_name": column, "problem": problem}
        return df.withColumns({name: lit(value) for name, value in metadata.items()})

    violation_dfs = [
        with_check_metadata(
            find_duplicate_keys(read_table(spark, data_dir, table), column),
            table,
            column,
            "duplicate",
        )
        for table, column in PRIMARY_KEYS
    ]
    for (table, column), (parent_table, parent_column) in FOREIGN_KEYS.items():
        child_df = read_table(spark, data_dir, table)
        parent_df = read_table(spark, data_dir, parent_table)
        violation_dfs.append(
            with_check_metadata(
                find_orphan_keys(child_df, column, parent_df, parent_column),
                table,
                column,
                "orphan",
            )
        )
    return reduce(DataFrame.union, violation_dfs).select(
        "table_name", "column_name", "key_value", "problem", "row_count"
    )


def ad_hoc_sql(
    spark: SparkSession,
    data_dir: str,
    script_path: str | None = None,
    tables: Sequence[str] = ("ads", "employees", "salary_records"),
) -> DataFrame:
    """Run a Spark SQL script against the given input tables and return the last query's result.

    The default script lists the campaigns, departments and employees that are above their peer group's mean.
    """
    script = (
        read_bytes(spark, script_path).decode()
        if script_path
        else _read_bundled_script("above_their_peers.sql")
    )
    return _run_sql_script(spark, data_dir, script, tables, last_only=True)[0]


def sql_script_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    script: str | None = None,
    tables: Sequence[str] = ("ads",),
) -> DataFrame:
    """Run a multi-statement SQL script, passed as text, and return the results of all its queries.

    The results are written as ``answer_1``, ``answer_2``, etc., and returned as a union by column name.
    The default script creates and populates an ads table, then runs eight campaign queries.
    """
    output = JobOutput(spark, "sql_script_answers", output_dir)
    result_dfs = _run_sql_script(
        spark,
        data_dir,
        script or _read_bundled_script("campaign_questions.sql"),
        tables,
    )
    write_tasks = [
        partial(output.table, f"answer_{i}", df)
        for i, df in enumerate(result_dfs, start=1)
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        run_concurrently(spark, *write_tasks),
    )


def _read_bundled_script(name: str) -> str:
    return files(__package__).joinpath("scripts", name).read_text(encoding="utf-8")


def _run_sql_script(
    spark: SparkSession,
    data_dir: str,
    script: str,
    tables: Sequence[str],
    last_only: bool = False,
) -> list[DataFrame]:
    result_dfs = run_script(
        spark,
        script,
        {name: read_table(spark, data_dir, name) for name in tables},
        last_only,
    )
    if not result_dfs:
        raise ValueError("the script holds no query")
    return result_dfs
