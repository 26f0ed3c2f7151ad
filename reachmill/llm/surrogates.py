"""Generate unique, format-preserving surrogates for PII entities from a secret key."""

import hmac
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    format_string,
    left,
    length,
    lit,
    lower,
    min_by,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    sha2,
    split,
    str_to_map,
    struct,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from reachmill.errors import ReachmillError
from reachmill.llm.pii_patterns import (
    ALPHABETS,
    CARD,
    GIVEN_NAMES,
    HEX_ALPHABETS,
    IBAN,
    IPV4,
    PII_TYPES,
    NAME,
)
from reachmill.scratch import checkpoint

ATTEMPTS_PER_ROUND = 4

# After this many rounds of collisions a format is considered exhausted, and each further round adds a character.
FORMAT_PRESERVING_ROUNDS = 3
MAX_ROUNDS = 20


def assign_surrogates(entities: DataFrame, secret_key: str) -> DataFrame:
    """Assign a unique `surrogate` to each distinct `kind` and `identity`.

    Candidates come from a keyed hash. A candidate is rejected, and the next one tried, if it matches a real entity
    in the corpus, is already assigned, or is claimed by another entity with higher priority. Known given names
    need no collision check: the key maps them one-to-one to other names of the same gender and script.
    """
    entities = checkpoint(entities.select("kind", "identity").distinct())
    given_name_map = _build_given_name_map(secret_key)
    mapped = entities.withColumn(
        "surrogate", when(col("kind") == NAME.name, given_name_map[col("identity")])
    )
    assigned = mapped.dropna()
    pending = mapped.filter(col("surrogate").isNull())
    real_values = entities.select("kind", col("identity").alias("surrogate"))
    for round_number in range(MAX_ROUNDS):
        if pending.isEmpty():
            return assigned
        reserved = real_values.union(assigned.select("kind", "surrogate"))
        available = _generate_candidates(pending, secret_key, round_number).join(
            reserved, ["kind", "surrogate"], "left_anti"
        )
        newly_assigned = (
            available.groupBy("kind", "surrogate")
            .agg(F.min(struct("attempt", "identity")).alias("claim"))
            .filter(given_name_map[col("surrogate")].isNull())
            .groupBy("kind", col("claim.identity").alias("identity"))
            .agg(min_by("surrogate", "claim.attempt").alias("surrogate"))
        )
        assigned = checkpoint(assigned.union(newly_assigned))
        pending = entities.join(assigned, ["kind", "identity"], "left_anti")
    raise ReachmillError(
        "the corpus holds more entities of one shape than there are surrogates for it"
    )


def _build_given_name_map(secret_key: str) -> Column:
    """Build a map column holding a keyed cyclic permutation of the known given names of each gender and script."""
    pairs = []
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(secret_key.encode(), name.encode(), "sha256"),
        )
        pairs += map(":".join, zip(shuffled, shuffled[1:] + shuffled[:1]))
    return str_to_map(lit(",".join(pairs)))


def _generate_candidates(
    pending: DataFrame, secret_key: str, round_number: int
) -> DataFrame:
    """Generate one round of `surrogate` candidates for each pending entity."""
    kind = col("kind")
    identity = col("identity")
    extra_chars = max(round_number - FORMAT_PRESERVING_ROUNDS + 1, 0)
    attempts = range(
        round_number * ATTEMPTS_PER_ROUND, (round_number + 1) * ATTEMPTS_PER_ROUND
    )

    def extract_affix(patterns: dict[str, str]) -> Column:
        matches = (
            when(kind == name, regexp_extract(identity, pattern, 0))
            for name, pattern in patterns.items()
        )
        return coalesce(*matches, lit(""))

    def seeded_randint(index: Column, upper_bound: Column) -> Column:
        return pmod(xxhash64("seed", index), upper_bound).cast("int")

    def replace_character(character: Column, index: Column) -> Column:
        lowercase = lower(character)
        alphabet = when(
            col("is_hex"), _replacement_alphabet(lowercase, HEX_ALPHABETS)
        ).otherwise(_replacement_alphabet(lowercase, ALPHABETS))
        replacement = substring(
            alphabet, seeded_randint(index, length(alphabet)) + 1, 1
        )
        return when(character == lowercase, replacement).otherwise(upper(replacement))

    body = substring(
        identity, length("head") + 1, length(identity) - length("head") - length("tail")
    )
    padded_body = regexp_replace(
        body, r"^(\P{Alnum}*?)([\p{L}\p{N}])", "$1" + "$2" * (extra_chars + 1)
    )
    scrambled = concat(
        "head",
        array_join(transform(split(padded_body, ""), replace_character), ""),
        "tail",
    )
    # Use the private 10.0.0.0/8 range until it is considered exhausted.
    first_octet = seeded_randint(lit(0), lit(223)) + 1 if extra_chars else lit(10)
    ip_address = concat_ws(
        ".", first_octet, *(seeded_randint(lit(octet), lit(256)) for octet in (1, 2, 3))
    )
    surrogate = (
        when(kind == IPV4.name, ip_address)
        .when(kind == CARD.name, _with_luhn_digit(col("scrambled")))
        .when(kind == IBAN.name, _with_iban_check_digits(col("scrambled")))
        .otherwise(col("scrambled"))
    )
    candidates = (
        pending.select(
            kind,
            identity,
            extract_affix(
                {
                    pii_type.name: f"^(?:{pii_type.head})"
                    for pii_type in PII_TYPES
                    if pii_type.head
                }
            ).alias("head"),
            extract_affix(
                {
                    pii_type.name: f"(?:{pii_type.tail})$"
                    for pii_type in PII_TYPES
                    if pii_type.tail
                }
            ).alias("tail"),
            ((kind != NAME.name) & identity.rlike(r"^[\p{XDigit}:]+$")).alias("is_hex"),
            explode(lit(list(attempts))).alias("attempt"),
        )
        .withColumn(
            "seed",
            sha2(concat_ws("\n", lit(secret_key), kind, "attempt", identity), 384),
        )
        .withColumn("scrambled", scrambled)
        .select(kind, identity, "attempt", surrogate.alias("surrogate"))
    )
    return checkpoint(candidates)


def _replacement_alphabet(
    character: Column, alphabets: Sequence[tuple[str, str]]
) -> Column:
    """Return the characters that may replace `character`. Punctuation maps only to itself."""
    return reduce(
        lambda acc, entry: when(character.rlike(entry[0]), entry[1]).otherwise(acc),
        reversed(alphabets),
        character,
    )


def _with_luhn_digit(number: Column) -> Column:
    """Replace the last digit of the number with a valid Luhn check digit."""
    payload = left(number, length(number) - 1)

    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = aggregate(
        transform(split(reverse(payload), ""), luhn_value),
        lit(0),
        lambda acc, x: acc + x,
    )
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _with_iban_check_digits(iban: Column) -> Column:
    """Replace the third and fourth characters of the IBAN with valid mod-97 check digits."""
    country_code = left(iban, lit(2))
    bban = substr(iban, lit(5))

    def update_remainder(acc: Column, character: Column) -> Column:
        return concat(acc.cast("string"), conv(character, 36, 10)).cast("int") % 97

    remainder = aggregate(
        split(concat(bban, country_code, lit("00")), ""), lit(0), update_remainder
    )
    return concat(country_code, format_string("%02d", 98 - remainder), bban)
