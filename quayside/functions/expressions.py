"""Helpers for building expressions as SQL strings.

A table may have hundreds of fields, each with a conversion of about twenty operators. Every
``Column`` operator is a separate JVM call, whereas a whole SQL expression needs only one.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SqlExpression:
    """Decorator for functions that build a SQL expression from column names or other SQL.

    Calling the decorated function returns a ``Column``. Calling its ``sql`` attribute returns the
    SQL string, for embedding in other expressions.
    """

    def __init__(self, sql: Callable[..., str]) -> None:
        functools.update_wrapper(self, sql)
        self.sql = sql

    def __call__(self, *args: str) -> Column:
        return F.expr(self.sql(*args))


def quoted(name: str) -> str:
    """Backtick-quote a column name, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    return F.col(quoted(name))


def _escape_variable_substitution(name: str) -> str:
    """Escape ``$``, since Spark SQL treats ``${`` as a variable even inside backticks."""
    return name.replace("$", "$_")


def sql_column_ref(name: str) -> str:
    """Quote and escape a column name for use in expressions passed to :func:`select_sql`."""
    return quoted(_escape_variable_substitution(name))


def select_sql(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Select SQL expressions keyed by output column name. Names may contain any characters."""
    if any("$" in name for name in df.columns):
        df = df.toDF(*map(_escape_variable_substitution, df.columns))
    selected_df = df.selectExpr(
        *(f"{expr} AS {sql_column_ref(name)}" for name, expr in exprs.items())
    )
    return (
        selected_df.toDF(*exprs) if any("$" in name for name in exprs) else selected_df
    )
