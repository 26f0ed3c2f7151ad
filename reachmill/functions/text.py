"""Strict parsing of manually entered strings. Input is not trimmed, and malformed values parse to null."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

# Limit category ids to nine digits so that they always fit in a 32-bit integer.
CATEGORY_PATTERN = "[0-9]{1,9}"


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`. Unlike `$`, the end anchor rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_if(text: Column, pattern: str, data_type: str) -> Column:
    """Cast the string to `data_type`, returning null if it does not match `pattern` or the cast fails."""
    return when(full_match(text, pattern), text.try_cast(data_type))


def parse_category(text: Column) -> Column:
    """Parse a category id, allowing leading zeros."""
    return parse_if(text, CATEGORY_PATTERN, "int")


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return parse_if(text, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")


def is_non_empty(text: Column) -> Column:
    """Check that the string is neither null nor empty."""
    return text.isNotNull() & (text != "")


def strip_extension(name: Column) -> Column:
    """Remove the last extension from a file name. Leading dots do not start an extension."""
    return regexp_replace(name, r"(?s)\A(\.*[^.].*)\.[^.]*\z", "$1")


def site_of(hostname: Column) -> Column:
    """Strip a leading `www` or `www<digits>` label from the hostname if at least two labels remain."""
    stripped_hostname = regexp_replace(hostname, r"\Awww[0-9]*\.(?=[^.]*\.)", "")
    return when(hostname.startswith("www"), stripped_hostname).otherwise(hostname)
