"""Compare every job that has an exact result with its equivalent SQL on deliberately dirty data."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallywick.jobs import discover_jobs, equivalent_sql
from tallywick.sources.tables import SCHEMAS
from tests.tables import assert_same_rows, run_duckdb

# Columns that are never null, in addition to each table's first column.
NON_NULL_COLUMNS = {
    "invoice_date",
    "stock_code",
    "recorded_at",
    "feed",
    "observed_at",
    "stage",
    "received_at",
    "service",
}
SKEWED_COLUMNS = {
    "campaign",
    "customer_id",
    "dept",
    "city",
    "o_custkey",
    "emp_id",
    "y_score",
    "clicks",
}
TABLES_WITH_DUPLICATES = {
    "retail_lines",
    "claimants",
    "salary_records",
    "score_requests",
}

# Rows that share one of these IDs must stay exact duplicates, so they are deduplicated before being modified.
DUPLICATE_ID_COLUMNS = {"serial_no", "request_id"}

# Synthetic edge-case strings.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "\u00a0pad\u2003\t",
    'a,"b"\\',
    "line\r\nbreak\rend\n",
    "#",
    "\U0001f600",
    "\uffee",
    "null",
]


def inject_dirty_data(
    table: pa.Table, add_duplicates: bool, rng: np.random.Generator
) -> pa.Table:
    """Inject nulls, non-finite numbers, edge-case strings, hot keys (a third of the rows) and optional duplicates."""
    if table.column_names[0] in DUPLICATE_ID_COLUMNS:
        table = table.take(np.unique(table.column(0), return_index=True)[1])
    columns = table.to_pydict()
    for field in list(table.schema)[1:]:
        values = columns[field.name]
        if field.name in SKEWED_COLUMNS:
            values[::3] = [next(filter(None, values))] * len(values[::3])
        edge_cases = [] if field.name in NON_NULL_COLUMNS else [None]
        if edge_cases and pa.types.is_floating(field.type):
            edge_cases += [np.nan, np.inf, -np.inf, 0.0]
        if edge_cases and pa.types.is_string(field.type):
            edge_cases += [None] * 4 + EDGE_CASE_STRINGS
        for index in (
            np.flatnonzero(rng.random(len(values)) < 0.05) if edge_cases else ()
        ):
            values[index] = edge_cases[rng.integers(len(edge_cases))]
    indices = np.arange(table.num_rows)
    indices = (
        np.concatenate([indices, indices[::7], np.full(len(indices) // 2, 3)])
        if add_duplicates
        else indices
    )
    return pa.Table.from_pydict(columns, table.schema).take(rng.permutation(indices))


@pytest.fixture(scope="module")
def rough_dir(data_root, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(1)
    for name in SCHEMAS:
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            inject_dirty_data(table, name in TABLES_WITH_DUPLICATES, rng),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize("name", equivalent_sql())
def test_job_matches_sql_and_has_scalable_plan(spark, rough_dir, capsys, name):
    result = discover_jobs()[name](spark, rough_dir)
    assert_same_rows(result.toArrow(), run_duckdb(rough_dir, equivalent_sql()[name]))
    result.explain()
    plan = capsys.readouterr().out
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(
        r"Sort .*\n(.*QueryStage.*\n)?.*Exchange SinglePartition", plan
    )


@pytest.mark.parametrize(
    "name",
    ["employee_pay_comparisons", "employee_record_listing", "campaign_box_statistics"],
)
def test_job_matches_sql_when_lookups_are_too_large_to_broadcast(
    spark, rough_dir, nothing_fits_a_broadcast, name
):
    assert_same_rows(
        discover_jobs()[name](spark, rough_dir).toArrow(),
        run_duckdb(rough_dir, equivalent_sql()[name]),
    )
