"""Parse and format tags, which usually have the form ``prefix:key=value``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OWNER_PREFIX = "meta:owner="


def format_tags(tags: Column | str) -> Column:
    """Format tags as ``"a","b"`` without escaping. An empty array yields a pair of quotes."""
    return F.concat(F.lit('"'), F.concat_ws('","', tags), F.lit('"'))


def tag_key(tag: Column) -> Column:
    """Return the text before the first ``=``, or the whole tag if there is none, in lowercase."""
    return F.lower(F.substring_index(tag, "=", 1))


def tag_value(tag: Column) -> Column:
    """Return the text after the first ``=``, or null if the tag has no ``=``."""
    return F.get(F.split(tag, "=", 2), 1)


def normalize_tags(tags: Column | str) -> Column:
    """Lowercase and deduplicate tags."""
    return F.array_distinct(F.transform(tags, lambda tag: F.lower(tag)))


def tag_owners(tags: Column | str, prefix: str = OWNER_PREFIX) -> Column:
    """Extract the distinct, lowercased owners from an array of tags."""
    prefix = prefix.lower()
    matches = F.filter(
        normalize_tags(tags), lambda tag: tag.startswith(prefix) & (tag != prefix)
    )
    return F.transform(matches, lambda tag: F.substr(tag, F.lit(len(prefix) + 1)))
