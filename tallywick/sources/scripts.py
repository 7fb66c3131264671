"""Run multi-statement SQL scripts against named DataFrames."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from itertools import pairwise

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from tallywick.functions.columns import sql_string_literal
from tallywick.session import checkpoint, make_unique_path

# Semicolons and comment delimiters are ignored inside raw and regular strings, quoted identifiers and line comments.
_QUOTED_OR_COMMENT_PATTERN = r"""\b[rR](?:'[^']*'|"[^"]*")|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*"""
_TOKEN_RE = re.compile(rf"{_QUOTED_OR_COMMENT_PATTERN}|/\*|\S", re.DOTALL)
_COMMENT_DELIMITER_RE = re.compile(r"/\*|\*/")


def split_statements(script: str) -> list[str]:
    """Split ``script`` on semicolons outside quotes and comments, skipping empty and comment-only statements."""
    statements = []
    start = 0
    position = 0
    comment_depth = 0
    has_code = False
    while token := (_COMMENT_DELIMITER_RE if comment_depth else _TOKEN_RE).search(
        script, position
    ):
        position = token.end()
        if token[0] in ("/*", "*/"):
            comment_depth += 1 if token[0] == "/*" else -1
        elif token[0] == ";":
            statements += [script[start : token.start()]] * has_code
            start, has_code = position, False
        elif not token[0].startswith("--"):
            has_code = True
    return statements + [script[start:]] * has_code


def run_script(
    spark: SparkSession,
    script: str,
    tables: Mapping[str, DataFrame],
    last_only: bool = False,
) -> list[DataFrame]:
    """Run the statements in order and return each result that has columns.

    With ``last_only``, only the last result is returned, and results directly followed by a query are not computed.
    Each result is checkpointed before the next statement runs, so later statements cannot affect it. ``tables`` are
    registered as temporary views, and the script runs in a temporary database. Both are cleaned up afterwards, along
    with the script's own temporary views, so reruns start clean. To persist a table, qualify it with a database name.
    """
    with _isolate_temp_views(spark), _use_temp_database(spark):
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        results = []
        for statement, next_statement in pairwise([*split_statements(script), ""]):
            if (result_df := spark.sql(statement)).columns and not (
                last_only and _is_query(spark, next_statement)
            ):
                results.append(checkpoint(result_df))
        return results[-1:] if last_only else results


def _is_query(spark: SparkSession, statement: str) -> bool:
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(statement)
    except ParseException:
        return False
    return True


@contextmanager
def _isolate_temp_views(spark: SparkSession) -> Iterator[None]:
    """On exit, drop new temporary views and restore any that were replaced or dropped."""

    def list_temp_views() -> list[str]:
        return [
            view.viewName
            for view in spark.sql("SHOW VIEWS").collect()
            if view.isTemporary
        ]

    original_views = {name: spark.table(name) for name in list_temp_views()}
    try:
        yield
    finally:
        for name in set(list_temp_views()) - set(original_views):
            spark.catalog.dropTempView(name)
        for name, view in original_views.items():
            if name not in list_temp_views() or not spark.table(name).sameSemantics(
                view
            ):
                view.createOrReplaceTempView(name)


@contextmanager
def _use_temp_database(spark: SparkSession) -> Iterator[None]:
    database = f"script_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {sql_string_literal(make_unique_path(spark, 'script'))}"
    )
    with ExitStack() as cleanup:
        cleanup.callback(spark.sql, f"DROP DATABASE {database} CASCADE")
        cleanup.callback(
            spark.catalog.setCurrentDatabase, spark.catalog.currentDatabase()
        )
        spark.catalog.setCurrentDatabase(database)
        yield
