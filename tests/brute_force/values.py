"""Value and CSV parsing helpers implemented with the standard library."""

import csv
import io
import re
import unicodedata
from datetime import date, datetime
from decimal import Decimal

from pandas.io.parsers.readers import STR_NA_VALUES

csv.field_size_limit(2**30)


def present(text):
    return None if text in STR_NA_VALUES else text


def _parse_datetime(text, pattern, date_format):
    if text is None or not re.fullmatch(pattern, text, re.ASCII):
        return None
    try:
        parsed = datetime.strptime(text, date_format)
    except ValueError:
        return None
    return parsed if 1900 <= parsed.year <= 2099 else None


def time_of(text) -> datetime | None:
    return _parse_datetime(text, r"\d\d?/\d\d?/\d{4} \d\d?:\d\d", "%d/%m/%Y %H:%M")


def midnight_of(text) -> datetime | None:
    return _parse_datetime(text, r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y")


def parse_iso_date(text) -> date | None:
    parsed = _parse_datetime(text, r"\d{4}-\d\d-\d\d", "%Y-%m-%d")
    return parsed and parsed.date()


def parse_amount(text) -> Decimal | None:
    if text and re.fullmatch(
        r"-?(\d{1,12}|\d{1,3}(\.\d{3}){1,3}),\d\d", text, re.ASCII
    ):
        return Decimal(text.replace(".", "").replace(",", "."))
    return None


def sum_amounts(texts) -> Decimal:
    return sum((parse_amount(text) or 0 for text in texts), Decimal(0))


def number_of(text) -> float | None:
    return (
        float(text) if text and re.fullmatch(r"-?\d+(\.\d+)?", text, re.ASCII) else None
    )


def fold(text):
    return (
        text and unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode()
    )


def clean(name):
    return fold(name.translate(str.maketrans("-/", "__", " ")))


def decode(content: bytes) -> tuple[str, str]:
    """Detect the encoding and return its name with the decoded text."""
    if content[:2] in (b"\xff\xfe", b"\xfe\xff"):
        return "utf-16le" if content[0] == 0xFF else "utf-16be", content.decode(
            "utf-16", "replace"
        )
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return "windows-1252", "".join(
            bytes([byte]).decode("cp1252", "ignore") or chr(byte) for byte in content
        )
    return (
        "ascii"
        if content.isascii()
        else "utf-8-bom" if content[:3] == b"\xef\xbb\xbf" else "utf-8"
    ), text


class ParsedCsv:
    """CSV text parsed into a header and records."""

    def __init__(self, text, separator, normalize_name=str):
        # The csv module treats a bare CR as a record terminator, so mask it with a private-use character.
        masked_text = re.sub("\r(?!\n)", "\ue000", text or "")
        rows = csv.reader(io.StringIO(masked_text, newline=""), delimiter=separator)
        rows = [[field.replace("\ue000", "\r") for field in row] for row in rows if row]
        self.header, self.records = (rows[0], rows[1:]) if rows else ([], [])
        self.names = [normalize_name(field) for field in self.header]
        self.long_records = [
            number
            for number, record in enumerate(self.records, 1)
            if len(record) > len(self.header)
        ]
        self.is_table = bool(self.header) and not self.long_records

    def value(self, record, name):
        position = self.names.index(name) if name in self.names else len(record)
        return present(record[position]) if position < len(record) else None

    def values(self, record, names):
        return [self.value(record, name) for name in names.split()]

    def column(self, name):
        return [self.value(record, name) for record in self.records]


def group_by(items, key):
    groups = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups
