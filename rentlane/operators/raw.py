"""Loading rows of text into declared types without failing on bad values.

Values that do not fit their column are told apart from absent ones, so a row
with one malformed number can be set aside whole, as it came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.expr import parse_form_date, parse_money, parse_whole_number


def _declared_spelling(c: Column, values: list[str]) -> Column:
    """The one of ``values`` that a text equals ignoring case, else null."""
    return F.coalesce(*[F.when(F.lower(c) == v.lower(), F.lit(v)) for v in values])


def typed_value(c: Column, table: str, field: T.StructField) -> Column:
    """A text as a value of a stored table's column; null if it does not fit.

    Whole numbers, money and dates allow nothing around them, enumerated values
    may differ in letter case, and texts may be as long as the column.
    """
    allowed = schemas.ENUMS.get(table, {}).get(field.name)
    longest = schemas.MAX_LENGTH.get(table, {}).get(field.name)
    if allowed:
        return _declared_spelling(c, allowed)
    if isinstance(field.dataType, T.IntegerType):
        return parse_whole_number(c)
    if isinstance(field.dataType, T.DecimalType):
        return parse_money(c)
    if isinstance(field.dataType, T.DateType):
        return parse_form_date(c)
    return F.when(F.length(c) <= longest, c) if longest else c


def load_raw(rows: DataFrame, table: str, id_col: str) -> DataFrame:
    """Raw rows with their values in the types of stored table ``table``.

    Returns ``id_col``, ``raw`` (the row as it came), ``typed`` (the table's
    columns; null where absent or bad) and ``bad``, an array of column_name and
    value for each value that does not fit. A null is never bad, and columns
    that are not text already have their type.
    """
    kinds = dict(rows.dtypes)
    typed, bad = [], []
    for field in schemas.STORED[table].fields:
        name = field.name
        if name not in kinds:
            typed.append(F.lit(None).cast(field.dataType).alias(name))
        elif kinds[name] != "string":
            typed.append(F.col(name).cast(field.dataType).alias(name))
        else:
            value = typed_value(F.col(name), table, field)
            typed.append(value.alias(name))
            bad.append(F.when(F.col(name).isNotNull() & value.isNull(),
                              F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"))))
    return rows.select(F.col(id_col), F.struct(*rows.columns).alias("raw"), F.struct(*typed).alias("typed"),
                       F.array_compact(F.array(*bad)).alias("bad"))
