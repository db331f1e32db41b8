"""Column expressions for common inventory fields: links, provider and provider attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cloud display name prefixes, in match order.
PROVIDERS = ("azurerm", "azure", "aws", "ec2", "google")
OTHER_PROVIDER = "other"

# Report placeholders for failed lookups and for values that do not apply.
UNKNOWN = "Unknown"
NOT_APPLICABLE = "N/A"

ATTRIBUTES = "cloud_specific_attributes"


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def is_true(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def equals_ignoring_case(text: Column | str, expected: str) -> Column:
    """Return whether the text equals ``expected``, ignoring case; false for null."""
    return F.lower(text).eqNullSafe(expected.lower())


def entry_count(collection: Column | str) -> Column:
    """Return the size of an array or map, or 0 for null."""
    return F.greatest(F.size(collection), F.lit(0))


def get_link_href(rel: str, links: Column | str = "links") -> Column:
    """Return the href of the first link matching ``rel``, or null if it is missing or empty."""
    matches = F.filter(links, lambda link: F.lower(link["rel"]) == rel)
    return F.get(
        F.transform(matches, lambda link: F.when(link["href"] != "", link["href"])), 0
    )


def classify_provider(display_name: Column | str) -> Column:
    """Infer a cloud's provider from its display name prefix."""
    name = F.lower(display_name)
    matches = [F.when(name.startswith(provider), provider) for provider in PROVIDERS]
    return F.coalesce(*matches, F.lit(OTHER_PROVIDER))


def get_provider_attribute(key: str) -> Column:
    """Return the provider attribute for ``key``, or null if it is missing."""
    return F.try_element_at(ATTRIBUTES, F.lit(key))


def attributes_json() -> Column:
    """Serialize the provider attributes as a JSON object with sorted keys."""
    sorted_attributes = F.map_from_entries(F.sort_array(F.map_entries(ATTRIBUTES)))
    return F.coalesce(F.to_json(sorted_attributes), F.lit("{}"))


def join_addresses(addresses: Column | str) -> Column:
    """Join IP addresses with spaces, preserving their order."""
    return F.concat_ws(" ", addresses)


def url_host(url: Column | str) -> Column:
    """Extract the host from an account's API URL. Non-URL strings pass through."""
    return F.substring_index(F.replace(url, F.lit("https://")), "/", 1)
