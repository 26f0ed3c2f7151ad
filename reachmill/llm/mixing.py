"""Source mixing to target weights using Poisson resampling."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    create_map,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from reachmill.defaults import SEED
from reachmill.llm.rows import (
    broadcast_or_salted_join,
    unique_column_name,
    with_distribution_hash,
)
from reachmill.operators.scaling import get_shuffle_parallelism
from reachmill.scratch import checkpoint

# Bits per uniform sample: the most that a double can represent exactly.
UNIFORM_SAMPLE_BITS = 53


@dataclass(frozen=True)
class MixtureSpec:
    """Target composition of a mixed corpus.

    A source's target share of the text bytes is proportional to `weight * size ** size_exponent`. An exponent of
    0 uses the weights as given, 1 keeps the natural proportions, and values in between upsample small sources.
    Sources missing from `weights` use `default_weight`. The expected output size is `epochs` times the corpus
    size.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0
    size_exponent: float = 0.0
    epochs: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= value < float("inf")
            for value in (*self.weights.values(), self.default_weight, self.epochs)
        ):
            raise ValueError("weights and epochs must be finite and not negative")


def compute_sampling_rates(docs: DataFrame, mixture: MixtureSpec) -> DataFrame:
    """Return each source's `size` in text bytes, `target_share` and sampling `rate` (mean copies per document)."""
    text_bytes = coalesce(F.sum(octet_length("text")), lit(0))
    source_sizes = checkpoint(docs.groupBy("source").agg(text_bytes.alias("size")))
    weight_map = create_map(
        *(
            lit(item)
            for name, value in mixture.weights.items()
            for item in (name, float(value))
        )
    )
    weight = coalesce(
        weight_map.cast("map<string,double>")[col("source")],
        lit(float(mixture.default_weight)),
    )
    scaled_weight = when(
        col("size") > 0, weight * F.pow("size", mixture.size_exponent)
    ).otherwise(0.0)
    total_size, total_weight = source_sizes.agg(
        F.sum("size"), F.sum(scaled_weight.cast("decimal(38,12)")).cast("double")
    ).first()
    share = scaled_weight / (total_weight or 1.0)
    rate = try_divide(share * mixture.epochs * (total_size or 0), col("size"))
    return source_sizes.withColumns(
        {"target_share": share, "rate": coalesce(rate, lit(0.0))}
    )


def poisson_cdf_table(rate: Column) -> Column:
    """Build a Poisson CDF lookup table, where `cumulative[i]` is the probability of at most `least + i` events.

    The table covers over ten standard deviations on each side of the mean; no 53-bit sample can fall outside it.
    Terms are computed by recurrence and normalized at the end, because `exp(-rate)` underflows for large rates.
    """
    half_width = 10 * sqrt(rate) + 20
    min_count = greatest(floor(rate - half_width), lit(0))

    def add_term(acc: Column, count: Column) -> Column:
        term = acc["term"] * rate / count
        sums = array_append(acc["sums"], element_at(acc["sums"], -1) + term)
        return struct(term.alias("term"), sums.alias("sums"))

    def normalize(acc: Column) -> Column:
        return transform(
            acc["sums"], lambda partial_sum: partial_sum / element_at(acc["sums"], -1)
        )

    initial = struct(lit(1.0).alias("term"), array(lit(1.0)).alias("sums"))
    cumulative = aggregate(
        sequence(min_count + 1, ceil(rate + half_width)), initial, add_term, normalize
    )
    return struct(min_count.alias("least"), cumulative.alias("cumulative"))


def poisson_inverse_cdf(cdf_table: Column, uniform: Column) -> Column:
    """Return the smallest count whose cumulative probability exceeds a uniform sample from [0, 1)."""
    return cdf_table["least"] + size(
        F.filter(cdf_table["cumulative"], lambda probability: probability <= uniform)
    )


def mix_sources(
    docs: DataFrame, mixture: MixtureSpec = MixtureSpec(), seed: int = SEED
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times at its source's rate, and shuffle the copies.

    Adds `target_share`, `rate`, `n_copies`, `copy` (zero-based) and `shuffle_key`, overwriting existing columns
    with those names. The output is sorted by `shuffle_key` within and across partitions. Copy counts and order
    depend only on the seed and each document's distribution hash (see `with_distribution_hash`), so they are
    stable across task retries, and copies of a hot source or id are distributed evenly.

    A null source is treated as a regular source with the default weight. Null and empty texts have size 0 and
    are sampled at their source's rate; a source with no text at all is dropped. A document with a null id is
    sampled by its text hash. Rows with the same id and text get the same sample, unless the id is a hot key.
    Empty input produces empty output.
    """

    def seeded_hash(*salt: Column) -> Column:
        return shiftrightunsigned(
            xxhash64(lit(seed), "lot", *salt), 64 - UNIFORM_SAMPLE_BITS
        )

    source_key = to_json(array("source")).alias("source_key")
    rates = compute_sampling_rates(docs, mixture).select(
        source_key,
        "target_share",
        "rate",
        poisson_cdf_table(col("rate")).alias("table"),
    )
    added_cols = ("target_share", "rate", "n_copies", "copy", "shuffle_key")
    hash_col = unique_column_name(docs, "lot")
    keyed_docs = with_distribution_hash(docs.drop(*added_cols), hash_col).select(
        source_key, col(hash_col).alias("lot"), struct("*").alias("doc")
    )
    copies = (
        broadcast_or_salted_join(
            keyed_docs.withColumn("uniform", seeded_hash() / 2**UNIFORM_SAMPLE_BITS),
            rates,
            "source_key",
            salt_by=["uniform"],
        )
        .withColumn("n_copies", poisson_inverse_cdf(col("table"), col("uniform")))
        .withColumn(
            "copy",
            explode(when(col("n_copies") > 0, sequence(lit(0), col("n_copies") - 1))),
        )
        .withColumn("shuffle_key", seeded_hash(col("copy")))
        .select("doc.*", *added_cols)
        .drop(hash_col)
    )
    # The keys are uniform, so equal-width range partitions give a global sort without `orderBy`'s sampling pass.
    num_partitions = get_shuffle_parallelism(docs.sparkSession)
    partition_id = least(
        (col("shuffle_key") / 2**UNIFORM_SAMPLE_BITS * num_partitions).cast("int"),
        lit(num_partitions - 1),
    )
    return copies.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
