"""Columns of tables of any shape, and values within their expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def documents(docs: DataFrame, *names: str) -> DataFrame:
    """The named columns with the types the operators expect; further columns are left out,
    so that their names cannot clash with those an operator adds."""
    kinds = {"doc_id": "bigint", "text": "string", "source": "string"}
    return docs.select(*[F.col(f"`{n}`").cast(kinds[n]).alias(n) for n in names])


def one_by_one(column: pa.Array) -> Iterator:
    """A column's values as Python objects, made as they are asked for: a batch of long texts
    is never held twice."""
    return (value.as_py() for value in column)


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, however often and wherever `use` reads it. A column of its own
    would not do: the optimizer may put its expression back into a lambda, to be computed for each element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
