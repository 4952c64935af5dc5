"""Helpers for regex matching, ASCII folding and escaping."""

import re
import string
import unicodedata
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    instr,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    translate,
    try_url_decode,
    when,
)

from quayside.functions.arrays import string_array_literal

# Unicode has no character beyond its second plane that decomposes into ASCII.
_END_OF_SECOND_PLANE = 0x20000

# Characters that Spark and Hive escape as %XX in partition folder names.
_UNSAFE_IN_PATHS = r"""\x00-\x1F\x7F"#%'*/:=?\\{\[\]\^"""
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def sql_text(text: str) -> str:
    """Quote text as a SQL string literal. Braces are escaped too, to prevent Spark's `${...}` variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the pattern. Unlike with `$`, a trailing newline does not match."""
    return text.rlike(rf"\A(?:{pattern})\z")


def replace_characters(
    text: Column, character_class: str, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each character in a regex class with `replacement(character)`. A null result drops the character."""
    tokens = regexp_extract_all(
        text, lit(f"[^{character_class}]+|[{character_class}]"), 0
    )
    replaced = transform(
        tokens,
        lambda token: when(
            token.rlike(rf"\A[{character_class}]"), replacement(token)
        ).otherwise(token),
    )
    return array_join(replaced, "")


@cache
def _build_ascii_folding_map() -> dict[str, str]:
    """Map non-ASCII characters to the ASCII part of their NFKD form, omitting those that have none."""
    decomposable = filter(
        unicodedata.decomposition, map(chr, range(0x80, _END_OF_SECOND_PLANE))
    )
    ascii_parts = {
        char: "".join(filter(str.isascii, unicodedata.normalize("NFKD", char)))
        for char in decomposable
    }
    return {char: part for char, part in ascii_parts.items() if part}


def ascii_fold(text: Column) -> Column:
    """Keep the ASCII characters of the text's NFKD form: `Preço` becomes `Preco`, and `ß` is dropped.

    Spark has no Unicode normalization. None is needed, because NFKD only ever reorders combining
    marks and those are dropped, so a per-character lookup gives the same result.
    """
    folding_map = _build_ascii_folding_map()
    characters = lit("".join(folding_map))
    parts = string_array_literal(folding_map.values())
    folded = replace_characters(
        text, r"\x{80}-\x{10FFFF}", lambda char: get(parts, instr(characters, char) - 1)
    )
    return when(octet_length(text) == length(text), text).otherwise(folded)


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def escape_path_segment(text: Column) -> Column:
    """Escape text for use as a single path segment, the way Spark escapes partition values."""
    return replace_characters(
        text, _UNSAFE_IN_PATHS, lambda char: concat(lit("%"), F.hex(char))
    )


def partition_folder(*names: str) -> Column:
    """The row's folder in a table partitioned by these columns, such as `city=Lima/semana=2025-01-06`.

    As with Spark's own writer, an empty value gets the folder that is read back as null.
    """

    def build_segment(name: str) -> Column:
        value = col(name).cast("string")
        return concat(
            lit(f"{name}="),
            when(value != "", escape_path_segment(value)).otherwise(NULL_PARTITION),
        )

    return concat_ws("/", *map(build_segment, names))


def extract_partition_value(path: Column, name: str) -> Column:
    """Extract the unescaped value of a `name=value` partition folder from a file path, or null if absent."""
    escaped = nullif(
        regexp_extract(path, f"(?:^|/){re.escape(name)}=([^/]*)/", 1), lit("")
    )
    value = try_url_decode(replace(escaped, lit("+"), lit("%2B")))
    return when(escaped != NULL_PARTITION, coalesce(value, escaped))
