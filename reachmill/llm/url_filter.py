"""Allowing and blocking URLs by rules and a domain blocklist, with built-in functions only.

A URL is turned into the few keys under which the lists could name it. One Bloom cascade over all such keys of
the corpus then finds the listed ones exactly, so the pages are judged where they lie, without a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from reachmill.llm.bloom_cascade import build_cascade
from reachmill.llm.rows import ascii_lower
from reachmill.operators.scaling import MAX_BROADCAST_BYTES, collect_bounded, lookup
from reachmill.scratch import checkpoint

ALLOW = "allow"
BLOCK = "block"
BLOCKLISTED = "blocklisted"

# After the first `://`, the host runs up to a path, query or fragment, and the path up to a query or fragment.
URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    max_cascade_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """The pages with their `url`'s `host`, `path`, winning `rule`, `verdict` and whether it is `blocklisted`.

    A rule has a `host`, a `path` and the `verdict` allow or block. It fits its host and all subdomains if the
    URL's path starts with its own. The longest rule wins, then the longer host, then block. Without a rule, a URL
    is blocked if the blocklist has its host or a parent as a `domain`. Lists whose cascade would exceed
    `max_cascade_bytes` are joined instead, with the same result.

    Hosts have A-Z in lower case, and paths are compared as they are. A null URL, or one without `://`, has an empty
    host and path and is allowed. List entries without a host, with another verdict, or with a path that does not
    begin with a slash fit nothing; a null path is empty. Repeated pages stay, repeated entries count once, and
    any table may be empty. Columns of the five names are replaced.
    """
    entries = checkpoint(_build_lookup_entries(rules, blocklist))
    shapes = collect_bounded(entries.select("kind", "labels", "path_length").distinct())
    url = coalesce("url", lit(""))
    added = ("host", "path", "rule", "verdict", "blocklisted")
    located = pages.drop(*added).select(
        struct("*").alias("page"),
        ascii_lower(regexp_extract(url, URL_PARTS_PATTERN, 1)).alias("host"),
        regexp_extract(url, URL_PARTS_PATTERN, 2).alias("path"),
    )
    keys = [
        _lookup_key(
            lit(kind),
            substring_index("host", ".", -labels),
            substring("path", 1, path_length),
        )
        for kind, labels, path_length in sorted(shapes)
    ]
    keyed = located.withColumn("keys", array(*keys).cast("array<string>"))

    cascade = build_cascade(
        entries, keyed.select(explode("keys").alias("key")), max_cascade_bytes
    )
    judged = (
        keyed.withColumn("hits", F.filter("keys", cascade.contains))
        if cascade
        else _join_matching_keys(keyed, entries)
    )
    on_blocklist = exists("hits", lambda key: key.startswith(BLOCKLISTED))
    best = array_max(
        transform(
            F.filter("hits", lambda key: ~key.startswith(BLOCKLISTED)), _rule_precedence
        )
    )
    return judged.withColumns({"best": best, "blocklisted": on_blocklist}).select(
        "page.*",
        "host",
        "path",
        "best.rule",
        coalesce(
            "best.verdict", when(col("blocklisted"), BLOCK).otherwise(ALLOW)
        ).alias("verdict"),
        "blocklisted",
    )


def _lookup_key(kind: Column, host: Column, path: Column) -> Column:
    return concat(kind, lit(" "), host, path)


def _rule_precedence(key: Column) -> Column:
    verdict = split(key, " ", 2)[0]
    rule = split(key, " ", 2)[1]
    host_length = length(substring_index(rule, "/", 1))
    return struct(
        length(rule), host_length, verdict.alias("verdict"), rule.alias("rule")
    )


def _build_lookup_entries(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    """The `key` of each usable entry of both lists, with its `kind` and how much of a URL it looks at."""
    ruled = rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        col("verdict").alias("kind"), "host", "path"
    )
    both = ruled.union(blocklist.select(lit(BLOCKLISTED), "domain", lit("")))
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    return both.filter(
        host.rlike("^[^/]+$") & ((path == "") | path.startswith("/"))
    ).select(
        "kind",
        size(split(host, r"\.")).alias("labels"),
        length(path).alias("path_length"),
        _lookup_key(col("kind"), host, path).alias("key"),
    )


def _join_matching_keys(keyed: DataFrame, entries: DataFrame) -> DataFrame:
    """The listed keys of each page as `hits`, by salted joins."""
    addressed = keyed.withColumn("address", concat("host", "path"))
    asked = addressed.select("address", explode("keys").alias("key")).distinct()
    listed = lookup(
        asked, entries.select("key").distinct(), "key", "left_semi", salt_by=["address"]
    )
    hits = listed.groupBy("address").agg(collect_list("key").alias("hits"))
    return lookup(addressed, hits, "address", "left").withColumn(
        "hits", coalesce("hits", array())
    )
