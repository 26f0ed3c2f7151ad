"""Exact duplicates, found by combining equal texts locally, then per salt, then globally.

Every stage groups by the full content beside its digest, so a digest collision cannot merge two texts.
Only built-in functions are used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    lit,
    pmod,
    regexp_replace,
    sha2,
    when,
    xxhash64,
)

from reachmill.llm.rows import (
    broadcast_or_salted_join,
    select_kept_documents,
    row_key,
    dedup_sort_key,
)
from reachmill.operators.scaling import lookup
from reachmill.scratch import checkpoint

# A digest is salted from this many copies on. One beyond the most frequent 10,000 holds under 0.01% of the rows.
HOT_DIGEST_MIN_COPIES = 16
MAX_SALTED_DIGESTS = 10_000

# Any run of ASCII white space other than a single space, which needs no replacing.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def collapse_spaces(text: Column) -> Column:
    """The text with one space for each run of ASCII white space. Null counts as empty."""
    return regexp_replace(coalesce(text, lit("")), IRREGULAR_WHITESPACE_PATTERN, " ")


def sha256(content: Column) -> Column:
    """The lowercase hex SHA-256 of a text in UTF-8."""
    return sha2(content, 256)


def find_copies(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = collapse_spaces,
    digest: Callable[[Column], Column] = sha256,
    salts: int = 64,
) -> DataFrame:
    """One row per input row: `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `row_key`.

    Of the rows whose normalised texts are equal, the one with the smallest id is kept. Null and empty texts
    are equal to each other, and texts of any length are compared whole. A null id loses to every other. Rows
    that repeat both id and text all count towards the group and share one verdict. Other columns are ignored,
    and no rows give no rows.
    """
    contents = docs.select(
        "doc_id", row_key().alias("row_key"), normalize(col("text")).alias("content")
    )
    contents = contents.withColumn("digest", digest(col("content")))
    members = checkpoint(contents.drop("content"))
    groups = checkpoint(
        _aggregate_duplicate_groups(contents, _find_hot_digests(members), salts)
    )

    rivals = groups.filter(col("contested")).select("digest", "contested").distinct()
    if rivals.isEmpty():
        members = members.withColumn("match", col("digest"))
        groups = groups.withColumn("match", col("digest"))
    else:
        members, groups = _resolve_digest_collisions(contents, groups, rivals)
    return lookup(
        members, groups.select("match", "winner", "group_size"), "match"
    ).select(
        "doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("row_key") == col("winner.row_key")).alias("kept"),
        "digest",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that `find_copies` keeps, with all their columns. Of repeated rows, one stays."""
    return select_kept_documents(docs, find_copies(docs))


def _find_hot_digests(members: DataFrame) -> DataFrame:
    counts = (
        members.groupBy("digest").count().filter(col("count") >= HOT_DIGEST_MIN_COPIES)
    )
    frequent = counts.orderBy(desc("count"), "digest").limit(MAX_SALTED_DIGESTS)
    return broadcast(frequent.select("digest", lit(True).alias("salted")))


def _aggregate_duplicate_groups(
    contents: DataFrame, frequent: DataFrame, salts: int
) -> DataFrame:
    """Each distinct content's `digest`, `winner` and `group_size`, and whether its digest is `contested`.

    The map side of the first aggregate is the local stage. A digest with a single salt is settled by that
    aggregate, so its content need not cross the second shuffle.
    """
    salt = when(col("salted"), pmod(xxhash64("row_key"), lit(salts))).alias("salt")
    salt_winners = (
        contents.join(frequent, "digest", "left")
        .groupBy("digest", salt, "content")
        .agg(F.min(dedup_sort_key()).alias("winner"), count("*").alias("group_size"))
    )
    settled = col("salt").isNull()
    winners = salt_winners.groupBy(
        "digest",
        when(~settled, col("content")).alias("open"),
        when(settled, col("winner")).alias("settled"),
    ).agg(F.min("winner").alias("winner"), F.sum("group_size").alias("group_size"))
    contested = count("*").over(Window.partitionBy("digest")) > 1
    return winners.select(
        "digest", "winner", "group_size", contested.alias("contested")
    )


def _resolve_digest_collisions(
    contents: DataFrame, groups: DataFrame, rivals: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Members and groups with a `match` key that holds the content wherever different texts share a digest."""
    marked = broadcast_or_salted_join(
        contents, rivals, "digest", "left", salt_by=["row_key"]
    )
    match = concat_ws(":", "digest", when(col("contested"), col("content")))
    members = checkpoint(
        marked.select("doc_id", "row_key", "digest", match.alias("match"))
    )
    matches = members.select("row_key", "match").distinct()
    return members, groups.withColumn("row_key", col("winner.row_key")).join(
        matches, "row_key"
    )
