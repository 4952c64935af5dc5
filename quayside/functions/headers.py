"""Expressions for normalizing human-readable headers into column names."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_size,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    sequence,
    transform,
    translate,
    when,
    zip_with,
)

from quayside.functions.arrays import count_occurrences, let
from quayside.functions.text import ascii_fold


def clean_name(field: Column) -> Column:
    """Remove spaces, turn `-` and `/` into `_`, then fold to ASCII: `Cód/Venda` becomes `Cod_Venda`.

    Folding runs last, so a no-break space ends up as a space and a full-width slash as `/`.
    """
    return ascii_fold(_normalize_separators(field))


def strictly_clean_name(field: Column) -> Column:
    """Like `clean_name`, but fold first so that no-break spaces and full-width slashes are normalized too."""
    return _normalize_separators(ascii_fold(field))


def occurrence_indices(names: Column) -> Column:
    """Count the earlier occurrences of each name in the array."""
    return let(
        names,
        lambda bound: transform(
            bound, lambda name, index: count_occurrences(F.slice(bound, 1, index), name)
        ),
    )


def unique_names(
    header: Column, clean: Callable[[Column], Column] = clean_name
) -> Column:
    """Normalize an array of header fields into non-empty, case-insensitively unique column names.

    An empty field becomes `Unnamed:N` and duplicates become `name.1`, `name.2`. A name that is empty after
    normalization becomes `col_N`. Remaining collisions get the first unused suffix of `_2`, `_3`, ...
    """

    def add_duplicate_suffix(field: Column, occurrence: Column) -> Column:
        return when(
            (field != "") & (occurrence > 0), concat_ws(".", field, occurrence)
        ).otherwise(field)

    labels = _fill_blank_names(
        zip_with(header, occurrence_indices(header), add_duplicate_suffix), "Unnamed: "
    )
    names = _fill_blank_names(transform(labels, clean), "col_")
    initial = array().cast("array<string>")
    return aggregate(
        names,
        initial,
        lambda acc, name: array_append(acc, _first_unused_name(name, acc)),
    )


def _normalize_separators(field: Column) -> Column:
    return translate(field, "-/ ", "__")


def _fill_blank_names(names: Column, prefix: str) -> Column:
    return transform(
        names,
        lambda name, index: when(name == "", concat(lit(prefix), index)).otherwise(
            name
        ),
    )


def _first_unused_name(name: Column, used_names: Column) -> Column:
    def resolve_collision(used_lower: Column) -> Column:
        def is_unused(candidate: Column) -> Column:
            return ~array_contains(used_lower, lower(candidate))

        suffixes = sequence(lit(2), array_size(used_lower) + 2)
        candidates = transform(suffixes, lambda suffix: concat_ws("_", name, suffix))
        return when(is_unused(name), name).otherwise(
            get(F.filter(candidates, is_unused), 0)
        )

    return let(transform(used_names, lower), resolve_collision)
