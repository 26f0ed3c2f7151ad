"""Column expressions for hashed ids, browser ids and the deterministic train/test split."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    crc32,
    lit,
    pmod,
    substring_index,
    when,
    xxhash64,
)

from reachmill.functions.text import parse_if

TRAIN_PERCENT = 80


def hashed_id(browser_id: Column) -> Column:
    """Return a signed 64-bit hash of the raw id as a decimal string. The hash is deterministic across runs."""
    return xxhash64(browser_id).cast("string")


def parse_mapped_browser_id(mapped_to: Column) -> Column:
    """Extract the browser id, the first `|`-delimited field, from an identity map value."""
    return substring_index(mapped_to, "|", 1)


def split_bucket(user_id: Column) -> Column:
    """Assign a bucket from 0 to 99: the id modulo 100 if it is a 64-bit integer, else its CRC-32 modulo 100."""
    numeric_id = parse_if(user_id, "-?[0-9]+", "bigint")
    return pmod(coalesce(numeric_id, crc32(user_id.cast("binary"))), lit(100)).cast(
        "int"
    )


def split_side(bucket: Column, train_percent: int = TRAIN_PERCENT) -> Column:
    """Return 'train' for buckets below `train_percent`, else 'test'."""
    return when(bucket < train_percent, "train").otherwise("test")
