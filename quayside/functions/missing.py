"""Detection and normalization of missing values in exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, when

from quayside.functions.text import sql_text

# Missing-value markers written by spreadsheets and CSV tools. Matching is case- and whitespace-sensitive.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_missing(text: Column) -> Column:
    """Check whether the text is null, empty or a missing-value marker. Never returns null."""
    return coalesce(text, lit("")).isin("", *MISSING_MARKERS)


def null_if_missing(text: Column) -> Column:
    """Return the text unchanged, or null if it is missing."""
    return when(~is_missing(text), text)


def normalize_nulls(
    df: DataFrame, *names: str, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Replace empty strings, `markers` and NaN with null in the named columns (all columns by default)."""
    markers_sql = ", ".join(map(sql_text, ("", *markers)))

    def build_expr(column: str, name: str, dtype: str) -> str:
        if dtype not in ("string", "double", "float") or (names and name not in names):
            return column
        condition = (
            f"{column} IN ({markers_sql})" if dtype == "string" else f"isnan({column})"
        )
        return f"if({condition}, NULL, {column}) AS {column}"

    # SQL strings minimize JVM calls on wide tables. Column names may come from a file, so keep them out of the SQL.
    aliases = [f"c{index}" for index in range(len(df.columns))]
    exprs = [
        build_expr(column, name, dtype)
        for column, (name, dtype) in zip(aliases, df.dtypes)
    ]
    return df.toDF(*aliases).selectExpr(*exprs).toDF(*df.columns)
