"""Replacing personal data in texts with surrogates, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    flatten,
    initcap,
    length,
    lit,
    lower,
    overlay,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from reachmill.llm.pii_patterns import (
    STRUCTURED_PII_TYPES,
    PII_TYPES,
    NAME,
    SECRET,
    TITLE_PATTERN,
    WORD_END,
    WORD_START,
)
from reachmill.llm.rows import broadcast_or_salted_join, row_key
from reachmill.llm.surrogates import assign_surrogates
from reachmill.operators.scaling import lookup
from reachmill.scratch import checkpoint

FORMATTED_PII_TYPES = [kind.name for kind in PII_TYPES if kind.formatted]


def pseudonymize_pii(docs: DataFrame, key: str) -> DataFrame:
    """The documents with surrogates in their `text`, their number `n_replaced`, and their sorted `pii_kinds`.

    E-mail and IP addresses, card, account, social security and phone numbers, secrets and people's names are
    replaced; the rest of the text stays as it is. A surrogate keeps the type, layout, case and script of its
    entity, a name's gender, and valid check digits. Throughout the corpus one entity has one surrogate, in
    whatever layout it is written, and different entities have different ones. A name that was found in full is
    also replaced where its parts stand alone in that document. The result depends on the `key`, which shows in
    query plans, and the checkpoints hold the entities, so both need the protection of the raw corpus.

    A null text stays null, with nothing replaced. Texts of any length are searched whole. Rows are told apart by
    id and text, so null ids and repeated rows stay as they are. Columns of the two added names are replaced, and
    no rows give no rows.
    """
    found = checkpoint(_detect_mentions(docs))
    mentions = _normalize_mentions(found)
    surrogates = assign_surrogates(mentions, key).select(_entity_key(), "surrogate")
    replaced = lookup(
        mentions.select("*", _entity_key()), surrogates, "entity", salt_by=["row_key"]
    )
    edits = replaced.groupBy("row_key").agg(
        sort_array(collect_list(struct("place", _format_surrogate().alias("text"))))[
            "text"
        ].alias("replacements"),
        sort_array(collect_set("kind")).alias("kinds"),
        collect_set(when(col("kind") == NAME.name, col("mention"))).alias("names"),
    )

    own = docs.drop("n_replaced", "pii_kinds")
    wrapped = own.select(row_key().alias("row_key"), struct("*").alias("doc"))
    text = col("doc.text")
    gaps = split(text, _build_mention_pattern(col("names")))
    rewritten = array_join(
        zip_with(gaps, "replacements", lambda gap, new: concat_ws("", gap, new)), ""
    )
    return (
        broadcast_or_salted_join(wrapped, edits, "row_key", "left")
        .withColumn(
            "doc",
            col("doc").withField(
                "text", when(col("kinds").isNull(), text).otherwise(rewritten)
            ),
        )
        .select(
            "doc.*",
            coalesce(array_size("replacements"), lit(0))
            .cast("long")
            .alias("n_replaced"),
            coalesce("kinds", array()).alias("pii_kinds"),
        )
    )


def _build_mention_pattern(names: Column) -> Column:
    """The pattern of everything to replace in a document that speaks of these names, longer names first."""
    by_form = "|".join(kind.pattern for kind in (*STRUCTURED_PII_TYPES, SECRET))
    choices = concat_ws("|", lit(by_form), sort_array(names, asc=False))
    return concat(lit(f"{WORD_START}(?:"), choices, lit(f"){WORD_END}"))


def _detect_mentions(docs: DataFrame) -> DataFrame:
    """Each `mention` with its `kind` and its `place` among those of the document with that `row_key`."""
    people = regexp_extract_all("text", lit(f"{WORD_START}{NAME.pattern}{WORD_END}"), 0)
    words = transform(
        people,
        lambda person: split(regexp_replace(person, f"^(?:{TITLE_PATTERN})+", ""), " "),
    )
    names = F.filter(array_distinct(flatten(words)), lambda word: ~word.endswith("."))
    mentions = regexp_extract_all("text", _build_mention_pattern(col("names")), 0)
    mention = col("mention")
    kind = coalesce(
        *(
            when(mention.rlike(f"^(?:{one.pattern})$"), one.name)
            for one in STRUCTURED_PII_TYPES
        ),
        when(array_contains("names", mention), NAME.name).otherwise(SECRET.name),
    )
    return (
        docs.select(row_key().alias("row_key"), "text", names.alias("names"))
        .select("row_key", "names", posexplode(mentions).alias("place", "mention"))
        .select("row_key", "place", "mention", kind.alias("kind"))
        .distinct()
    )


def _normalize_mentions(found: DataFrame) -> DataFrame:
    """The mentions with the `identity` that all spellings of an entity share."""
    kind, mention = col("kind"), col("mention")
    identity = (
        when(kind.isin(FORMATTED_PII_TYPES), regexp_replace(mention, r"[ .()-]", ""))
        .when(kind == SECRET.name, mention)
        .otherwise(lower(mention))
    )
    return found.withColumn("identity", identity)


def _entity_key() -> Column:
    return concat_ws(" ", "kind", "identity").alias("entity")


def _format_surrogate() -> Column:
    """The surrogate with the punctuation and the case of the mention that it replaces."""
    kind = col("kind")
    mention = col("mention")
    surrogate = col("surrogate")

    def punctuate(number: Column, index: Column) -> Column:
        character = substring(mention, index, 1)
        return when(
            character.rlike("[ .()-]"), overlay(number, character, index, 0)
        ).otherwise(number)

    return (
        when(
            kind.isin(FORMATTED_PII_TYPES),
            aggregate(sequence(lit(1), length(mention)), surrogate, punctuate),
        )
        .when(
            kind == NAME.name,
            array_join(transform(split(surrogate, "(?<=[-'’])"), initcap), ""),
        )
        .when(mention == upper(mention), upper(surrogate))
        .otherwise(surrogate)
    )
