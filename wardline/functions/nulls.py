"""Missing-value tokens of delivered text and the expressions that apply them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that a delivered extract uses for "no value": the question mark of the
# source system, the empty field, and the usual spreadsheet and dataframe
# spellings.  Matching is exact: 'none', ' ?' or 'NO ' are real text.
NULL_TOKENS = ("?", "", "None", "NA", "NULL", "N/A", "n/a", "NaN", "nan", "null", "<NA>", "#N/A")


def null_if_token(c: Column, tokens=NULL_TOKENS) -> Column:
    """The value, or NULL when it is NULL or exactly one of ``tokens``."""
    return F.when(~c.isin(*tokens), c)


def is_missing(c: Column, tokens=NULL_TOKENS) -> Column:
    """True when the text is NULL or exactly a null token; never NULL itself."""
    return c.isNull() | c.isin(*tokens)


def clean_text_columns(df: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Apply ``null_if_token`` to every string column, keeping names and order."""
    return df.select([
        null_if_token(F.col(f.name), tokens).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])
