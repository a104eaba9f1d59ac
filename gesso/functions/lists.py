"""Column expressions for comma-separated lists. Null input always returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    char_length,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    sort_array,
    split,
)

from gesso.functions.names import NAME_COLLATION, fold_column, fold_sql


def _trim_list_items(cell: Column | str) -> Column:
    return regexp_replace(F.trim(cell), " +, *|, +", ",")


def items(cell: Column | str, *, trim: bool = True, limit: int | None = None) -> Column:
    """Split the list into an array of at most `limit` items, preserving order and empty items."""
    all_items = split(_trim_list_items(cell) if trim else cell, ",")
    return all_items if limit is None else F.slice(all_items, 1, limit)


def item_keys(cell: Column | str, *, trim: bool = True) -> Column:
    """Return the distinct name keys of the list's items."""
    return array_distinct(
        split(fold_column(_trim_list_items(cell) if trim else cell), ",")
    )


def item_count(cell: Column | str) -> Column:
    """Count the list's items as the number of commas plus one."""
    return char_length(cell) - char_length(replace(cell, lit(","))) + 1


def parse_lowercase_items(cell: Column | str) -> Column:
    """Return the distinct non-empty items in lowercase, preserving accents."""
    return array_distinct(array_remove(items(lower(cell)), ""))


def tag_set(cell: Column | str) -> Column:
    """Parse a tag list, with or without square brackets, into distinct lowercase tags sorted by code point."""
    return sort_array(parse_lowercase_items(replace(replace(cell, lit("[")), lit("]"))))


def parse_lowercase_value(cell: Column | str) -> Column:
    """Trim and lowercase the value without splitting it, returning null if the result is empty."""
    return nullif(lower(F.trim(cell)), lit(""))


def sorted_list_sql(names: str) -> str:
    """Build SQL that joins an array of names into a string in dictionary order, or null for an empty array.

    Names are deduplicated by name key, keeping the lowest spelling by code point. The collation is used
    only for sorting because it equates letters that name keys distinguish, such as ø and o.
    """
    keyed = f"sort_array(transform({names}, name -> struct({fold_sql('name')} AS key, name AS name)))"
    deduped = f"transform(array({keyed}), list -> filter(list, (one, at) -> NOT one.key <=> get(list, at - 1).key))[0]"
    ordered = f"sort_array(transform({deduped}, one -> struct(one.name COLLATE {NAME_COLLATION}, one.name AS name)))"
    return f"if(size({names}) > 1, array_join({ordered}.name, ', '), get({names}, 0))"
