"""Declared column defaults, applied to the columns a batch omits.

As in the schema: a column the batch leaves out takes its default, while a
column that is present keeps its values, explicit NULLs included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circula.schema import AS_OF, DEFAULTS, SCHEMAS


def apply_defaults(df: DataFrame, table: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Fill omitted columns of a batch for `table` with their declared defaults.

    Columns come out in the table's declared order; absent columns that have
    no default are added as NULL of their declared type.
    """
    present = set(df.columns)
    out = []
    for field in SCHEMAS[table].fields:
        if field.name in present:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in DEFAULTS.get(table, {}):
            value = DEFAULTS[table][field.name]
            out.append(F.lit(as_of if value is None else value).cast(field.dataType).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*out)
