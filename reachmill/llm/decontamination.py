"""Finding benchmark passages in documents by a prefix-filtered set join, with built-in functions only.

A window of a benchmark item is the set of its shingles, each with its offset. A document must contain all of
them, so the necessary prefix is one shingle: the one that is rarest in the corpus. Its occurrences are the
candidates, which must leave room for the window before and after them, and are then verified shingle by
shingle. Shingles are compared as text, not as hashes. The documents are read once and never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    forall,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from reachmill.llm.bloom_cascade import BloomFilter
from reachmill.llm.rows import (
    ascii_lower,
    broadcast_or_salted_join,
    filter_by_row_key,
    row_key,
    materialize_and_check_size,
)
from reachmill.operators.scaling import MAX_BROADCAST_BYTES, lookup
from reachmill.scratch import checkpoint

# In a lower-cased text, words are made of anything but ASCII controls, spaces and punctuation.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The bound of the filter that stands in for a benchmark too large to broadcast. With four million shingles it
# lets through one stranger in two thousand, and with ten million one in twenty-five.
MAX_BLOOM_FILTER_BYTES = 8 * 1024 * 1024


def tokenize_words(text: Column) -> Column:
    """The words of a text, with A-Z in lower case. A null text has none."""
    return regexp_extract_all(
        ascii_lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0
    )


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """One row per input row: `doc_id`, `n_words`, `n_hit`, the sorted string `item_ids`, and `row_key`.

    A window is `window_words` consecutive words of an item, or the whole of a shorter item. `n_hit` counts the
    document's words inside any occurrence of a window, and `item_ids` names the items that those come from.
    `shingle_words` and the broadcast limit change the work only, never the result.

    Null and wordless texts match nothing on either side, and texts of any length are searched whole. An item
    with a null id hits words but is not named, and items that share an id are named once. Rows are told apart
    by id and text, so null and repeated ids are fine. Other columns are ignored, and either table may be empty.
    """
    if not 1 <= shingle_words <= window_words:
        raise ValueError("a shingle must have from one word to as many as a window")
    windows = checkpoint(
        _build_benchmark_windows(benchmark, window_words, shingle_words)
    )
    widths = [
        row[0]
        for row in windows.select(least("length", lit(shingle_words)))
        .distinct()
        .collect()
    ]
    shingles = _explode_document_shingles(docs, sorted(widths) or [shingle_words])
    found = checkpoint(_prefilter_shingles(shingles, windows, max_broadcast_bytes))
    occurrences = found.filter("listed").select(
        "row_key", "n_words", "position", "shingle"
    )

    in_order = Window.partitionBy("row_key").orderBy("position")
    around = in_order.rangeBetween(
        shingle_words - window_words, window_words - shingle_words
    )
    probes = occurrences.distinct().withColumn(
        "nearby", collect_list(struct("position", "shingle")).over(around)
    )
    prefixes = _select_rarest_shingles(windows, occurrences)
    candidates = broadcast_or_salted_join(
        probes,
        prefixes,
        "shingle",
        salt_by=["row_key", "position"],
        max_bytes=max_broadcast_bytes,
    )
    passages = (
        _verify_candidates(candidates)
        .groupBy("row_key")
        .agg(
            size(array_distinct(flatten(collect_set("covered")))).alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return lookup(
        found.filter("opens").select("doc_id", "row_key", "n_words"),
        passages,
        "row_key",
        "left",
    ).select(
        "doc_id",
        col("n_words").cast("long"),
        coalesce("n_hit", lit(0)).cast("long").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        "row_key",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """The rows, unchanged, in which `find_benchmark_passages` hits no word.

    The items' ids are left out, so a window that many items share, such as an instruction, is searched once.
    """
    unnamed = benchmark.select(lit(None).alias("item_id"), "text")
    hit = find_benchmark_overlap(
        docs, unnamed, window_words, min(window_words, 5)
    ).filter(col("n_hit") > 0)
    return filter_by_row_key(docs, hit.select("row_key").distinct(), "left_anti")


def _shingle_at(words: Column, position: Column, width: Column) -> Column:
    return concat_ws(" ", F.slice(words, position + 1, width))


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Each item's distinct windows: their `length` in words and their `shingles` in order."""
    items = benchmark.select(
        col("item_id").cast("string"), tokenize_words(col("text")).alias("words")
    )
    words = col("words")
    length = least(size("words"), lit(window_words))
    width = least(length, lit(shingle_words))
    starts = items.filter(size("words") > 0).withColumn(
        "start", explode(sequence(lit(0), size("words") - length))
    )
    positions = sequence(col("start"), col("start") + length - width)
    shingles = transform(
        positions, lambda position: _shingle_at(words, position, width)
    )
    return starts.select(
        "item_id", length.alias("length"), shingles.alias("shingles")
    ).distinct()


def _explode_document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """A row for every position and width. Exactly one row `opens` each document, even a wordless one."""
    words = col("words")
    position = col("position")
    width = col("width")
    # Behind a generator, the key and the words are computed once per document instead of once per position.
    document = struct(
        row_key().alias("row_key"), tokenize_words(col("text")).alias("words")
    )
    return (
        docs.select("doc_id", inline(array(document)))
        .withColumn("width", explode(lit(widths)))
        .withColumn(
            "position", explode(sequence(lit(0), greatest(size(words) - width, lit(0))))
        )
        .select(
            "doc_id",
            "row_key",
            size(words).alias("n_words"),
            "position",
            when(size(words) >= width, _shingle_at(words, position, width))
            .otherwise("")
            .alias("shingle"),
            ((position == 0) & (width == widths[0])).alias("opens"),
        )
    )


def _prefilter_shingles(
    shingles: DataFrame, windows: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """The documents' shingles that are `listed` in some window, and the row that opens each document.

    If the windows have too many shingles to broadcast, a Bloom filter of them keeps most of the corpus out of
    the shuffle. It never rejects a listed shingle, and the join then sorts out the strangers that it admits.
    """
    listed = windows.select(
        explode("shingles").alias("shingle"), lit(True).alias("listed")
    ).distinct()
    listed, is_small = materialize_and_check_size(listed, max_broadcast_bytes)
    if is_small:
        marked = shingles.join(broadcast(listed), "shingle", "left")
    else:
        sieve = BloomFilter.within(
            listed.select(col("shingle").alias("key")), MAX_BLOOM_FILTER_BYTES
        )
        likely = checkpoint(
            shingles.filter(col("opens") | sieve.admits(col("shingle")))
        )
        marked = lookup(
            likely, listed, "shingle", "left", salt_by=["row_key", "position"]
        )
    return marked.filter(col("listed") | col("opens"))


def _select_rarest_shingles(windows: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Each window with its rarest `shingle` and that one's `offset`, unless the corpus lacks it altogether."""
    counts = occurrences.groupBy("shingle").count()
    members = windows.select(
        "*", posexplode("shingles").alias("offset", "shingle")
    ).join(counts, "shingle", "left")
    rarest = F.min(
        struct(coalesce("count", lit(0)).alias("count"), "shingle", "offset")
    )
    ranked = members.groupBy("item_id", "length", "shingles").agg(
        rarest.alias("rarest")
    )
    return ranked.filter(col("rarest.count") > 0).select(
        "item_id", "length", "shingles", "rarest.shingle", "rarest.offset"
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """The candidates whose window fits into the document and is all there, with the positions it has `covered`."""
    start = col("position") - col("offset")
    length = col("length")
    wanted = transform(
        "shingles",
        lambda shingle, offset: struct(
            (start + offset).alias("position"), shingle.alias("shingle")
        ),
    )
    return (
        candidates.filter(
            (length <= col("n_words")) & start.between(0, col("n_words") - length)
        )
        .filter(forall(wanted, lambda member: array_contains("nearby", member)))
        .select(
            "row_key", "item_id", sequence(start, start + length - 1).alias("covered")
        )
    )
