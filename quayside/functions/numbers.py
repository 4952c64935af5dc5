"""Expressions for parsing numbers and monetary amounts. Malformed text yields null and is never repaired."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, replace, when

from quayside.functions.text import matches

AMOUNT_TYPE = "decimal(14,2)"
TOTAL_TYPE = "decimal(24,2)"

# A monetary amount with a decimal comma and optional dots as thousands separators, such as 1.234,50.
_AMOUNT = r"-?(?:[0-9]{1,12}|[0-9]{1,3}(?:\.[0-9]{3}){1,3}),[0-9]{2}"
_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"


def is_amount(text: Column) -> Column:
    """Check whether the text is a monetary amount formatted like `1.234,50`."""
    return matches(text, _AMOUNT)


def is_number(text: Column) -> Column:
    """Check whether the text is a plain decimal number, with no exponent, plus sign or whitespace."""
    return matches(text, _NUMBER)


def is_whole_number(text: Column, max_digits: int = 18) -> Column:
    """Check whether the text is an integer. With the default `max_digits`, it always fits in a bigint."""
    return matches(text, f"-?[0-9]{{1,{max_digits}}}")


def parse_amount(text: Column) -> Column:
    """Parse a monetary amount formatted like `1.234,50` as an exact decimal."""
    normalized = replace(replace(text, lit("."), lit("")), lit(","), lit("."))
    return when(is_amount(text), normalized.try_cast(AMOUNT_TYPE))


def parse_number(text: Column) -> Column:
    """Parse a plain decimal number as a double."""
    return when(is_number(text), text.try_cast("double"))


def parse_int(text: Column) -> Column:
    """Parse an integer of up to nine digits as an int."""
    return when(is_whole_number(text, max_digits=9), text.try_cast("int"))


def total(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)
