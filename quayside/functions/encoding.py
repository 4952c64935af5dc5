"""Expressions for detecting a file's encoding from its full contents and decoding it."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    decode,
    encode,
    is_valid_utf8,
    length,
    lit,
    regexp_replace,
    substr,
    substring,
    translate,
    when,
)

from quayside.functions.arrays import let
from quayside.functions.text import replace_characters

LEGACY_ENCODING = "windows-1252"

_UTF8_MARK = b"\xef\xbb\xbf"
_UTF16LE_MARK = b"\xff\xfe"
_UTF16BE_MARK = b"\xfe\xff"
_LATIN_1 = "ISO-8859-1"

# Byte patterns for one well-formed UTF-16 character: a non-surrogate code unit or a surrogate pair.
_UTF16_CHARACTER = {
    "utf-16le": r".[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF]",
    "utf-16be": r"[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].",
}


def to_byte_string(content: Column) -> Column:
    """Convert bytes to a string with one character per byte, for regex matching."""
    return decode(content, _LATIN_1)


def _starts_with(content: Column, prefix: bytes) -> Column:
    return substring(content, 1, len(prefix)) == lit(prefix)


def detect_encoding(content: Column) -> Column:
    """`utf-16le`, `utf-16be`, `ascii`, `utf-8-bom`, `utf-8` or, for all other bytes, `windows-1252`."""
    as_utf8 = content.cast("string")
    return (
        when(_starts_with(content, _UTF16LE_MARK), "utf-16le")
        .when(_starts_with(content, _UTF16BE_MARK), "utf-16be")
        .when(~is_valid_utf8(as_utf8), LEGACY_ENCODING)
        .when(_starts_with(content, _UTF8_MARK), "utf-8-bom")
        .when(length(as_utf8) == length(content), "ascii")
        .otherwise("utf-8")
    )


def decode_text(content: Column, is_legacy: Column | bool = False) -> Column:
    """Decode a file using the encoding that `detect_encoding` reports, stripping any byte order mark.

    When decoding a chunk of a file, `is_legacy` indicates that another chunk has ruled out UTF-8.
    """
    as_utf8 = content.cast("string")
    return (
        when(_starts_with(content, _UTF16LE_MARK), _decode_utf16(content, "utf-16le"))
        .when(_starts_with(content, _UTF16BE_MARK), _decode_utf16(content, "utf-16be"))
        .when(
            ~is_valid_utf8(as_utf8) | is_legacy,
            decode_code_page(content, LEGACY_ENCODING),
        )
        .when(_starts_with(content, _UTF8_MARK), substr(as_utf8, lit(2)))
        .otherwise(as_utf8)
    )


def decode_declared(
    content: Column, code_pages: Sequence[str], is_legacy: Column | bool = False
) -> Column:
    """Decode using the row's `code_page` if it is in `code_pages`, otherwise fall back to `decode_text`."""
    declared = [
        when(col("code_page") == page, decode_code_page(content, page))
        for page in code_pages
    ]
    return coalesce(*declared, decode_text(content, is_legacy))


def code_page_characters(code_page: str) -> dict[int, str]:
    """Map bytes 128 to 255 to their characters. An undefined byte maps to the code point with the same value."""
    return {
        byte: bytes([byte]).decode(code_page, errors="ignore") or chr(byte)
        for byte in range(0x80, 0x100)
    }


def decode_code_page(content: Column, code_page: str) -> Column:
    """Decode any single-byte code page that extends ASCII. Of these, Spark natively supports only ISO-8859-1."""
    overrides = {
        chr(byte): char
        for byte, char in code_page_characters(code_page).items()
        if char != chr(byte)
    }
    if not overrides:
        return to_byte_string(content)
    from_chars = "".join(overrides)
    to_chars = "".join(overrides.values())
    return replace_characters(
        to_byte_string(content),
        from_chars,
        lambda char: translate(char, from_chars, to_chars),
    )


def _decode_utf16(content: Column, encoding: str) -> Column:
    """Decode UTF-16, replacing malformed code units with U+FFFD so that a truncated download cannot fail a job."""
    well_formed = rf"(?s)\G((?:{_UTF16_CHARACTER[encoding]})*+)"
    replacement = "$1" + "\N{REPLACEMENT CHARACTER}".encode(encoding).decode(_LATIN_1)

    def replace_malformed(raw: Column) -> Column:
        patched = encode(
            regexp_replace(raw, well_formed + "..?", replacement), _LATIN_1
        )
        return when(raw.rlike(well_formed + r"\z"), content).otherwise(patched)

    return decode(let(to_byte_string(content), replace_malformed), "UTF-16")
