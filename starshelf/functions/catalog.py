"""Null-safe accessors for nested product columns. Null, empty and ragged values yield null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    flatten,
    get,
    lit,
    map_keys,
    map_values,
    nullif,
    struct,
    transform,
    try_element_at,
)

ALSO_VIEWED = "also_viewed"
PATH_SEPARATOR = " > "


def first_category(categories: Column | str = "categories") -> Column:
    """Return the first name in the first category path, even if it is an empty string."""
    return get(get(categories, 0), 0)


def top_category(categories: Column | str = "categories") -> Column:
    """Return the product's reporting category: its first category name, or null if that is empty."""
    return nullif(first_category(categories), lit(""))


def category_nodes(categories: Column | str = "categories") -> Column:
    """Return the product's distinct category hierarchy nodes as an array of ``(depth, path)`` structs.

    Every prefix of every path is a node. Paths are truncated before the first null or empty name.
    """

    def build_prefixes(path: Column) -> Column:
        names = array_append(transform(path, lambda name: coalesce(name, lit(""))), "")
        truncated_path = F.slice(path, 1, array_position(names, "").cast("int") - 1)
        return transform(
            truncated_path,
            lambda _, index: struct(
                (index + 1).alias("depth"),
                array_join(F.slice(path, 1, index + 1), PATH_SEPARATOR).alias("path"),
            ),
        )

    return array_distinct(flatten(transform(array_compact(categories), build_prefixes)))


def first_key(map_col: Column | str) -> Column:
    """Return the key of a map's first entry in stored order."""
    return get(map_keys(map_col), 0)


def first_value(map_col: Column | str) -> Column:
    """Return the value of a map's first entry in stored order."""
    return get(map_values(map_col), 0)


def related_list(relation: str, related: Column | str = "related") -> Column:
    """Return the product keys listed under the given relation."""
    return try_element_at(related, lit(relation))


def all_related(related: Column | str = "related") -> Column:
    """Flatten all related lists into one array. The result is null only if the map is null."""
    return flatten(array_compact(map_values(related)))
