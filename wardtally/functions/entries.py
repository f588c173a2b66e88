"""Helpers for arrays of named entries, such as an arrival's pass-through fields.

A name can appear more than once in an array, in which case the last entry takes precedence.

Spark interprets higher-order functions, which makes them several times slower than array
functions that support codegen. They are therefore only applied to the few arrays that need them.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrays_zip,
    get,
    lit,
    reverse,
    size,
    struct,
    when,
)

from wardtally.schemas import FIELD_LIST_TYPE


def make_entry(name: Column, text: Column) -> Column:
    """Build a (``field_name``, ``field_text``) struct for one field of a record."""
    return struct(name.alias("field_name"), text.alias("field_text"))


def zip_entries(names: Column, texts: Column) -> Column:
    """Zip equal-length arrays of field names and texts into an array of entries."""
    return arrays_zip(names, texts).cast(FIELD_LIST_TYPE)


def get_last_by_name(items: Column, names: Column, name: str) -> Column:
    """Return the item at the last exact match of ``name`` in ``names``, or null if absent."""
    return get(items, size(names) - array_position(reverse(names), name).cast("int"))


def field_text(entries: Column, name: str) -> Column:
    """Return the text of the field with exactly this name, or null if absent."""
    return get_last_by_name(entries, entries["field_name"], name)["field_text"]


def is_overridden(names: Column, index: Column) -> Column:
    """Check whether the name at the zero-based ``index`` is null or appears again later."""
    later_names = F.slice(names, index + 2, size(names))
    return names[index].isNull() | (array_position(later_names, names[index]) > 0)


def are_valid_names(names: Column, reserved: Iterable[str] = ()) -> Column:
    """Check that all names are non-null, unique and not in ``reserved``."""
    disallowed = lit([None, *reserved]).cast("array<string>")
    return size(array_except(names, disallowed)) == size(names)


def in_effect(entries: Column, name_field: str = "field_name") -> Column:
    """Return the last entry for each non-null name, or an empty array for null input."""
    names = entries[name_field]
    return (
        when(entries.isNull(), array())
        .when(are_valid_names(names), entries)
        .otherwise(deduplicate_by_name(entries, names))
    )


def deduplicate_by_name(
    items: Column, names: Column, exclude: Iterable[str] = ()
) -> Column:
    """Keep the last item for each non-null name, dropping the names in ``exclude``."""
    return F.filter(
        items, lambda _, i: ~names[i].isin(*exclude) & ~is_overridden(names, i)
    )
