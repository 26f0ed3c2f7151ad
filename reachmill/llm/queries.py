"""Named queries that run each corpus operator with its production settings on a directory of Parquet tables."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    crc32,
    explode,
    inline,
    length,
    lit,
    sha2,
    size,
    struct,
)

from reachmill.llm.decontamination import find_benchmark_overlap
from reachmill.llm.exact_dedup import find_copies
from reachmill.llm.html.extraction import extract_main_text, fit_node_model
from reachmill.llm.jaccard_join import link_near_duplicates
from reachmill.llm.language_id import identify_languages, train_language_profiles
from reachmill.llm.lm_scoring import score_texts
from reachmill.llm.mixing import MixtureSpec, mix_sources
from reachmill.llm.pii import pseudonymize_pii
from reachmill.llm.rows import repartition_small_input
from reachmill.llm.shingles import SimilaritySpec
from reachmill.llm.token_counts import count_tokens, resolve_tokenizer_path
from reachmill.llm.url_filter import ALLOW, BLOCK, apply_url_rules

log = logging.getLogger(__name__)

# Shares are proportional to the square root of source size, so that one large source does not dominate the mix.
TEMPERED_MIXTURE = MixtureSpec(size_exponent=0.5)

VOCABULARY_FILE = "piece_bpe_32k.model"

# Crawl policy: (host, path, verdict) rules, plus sites to blocklist under each parent domain.
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
UNWANTED_SITES = (
    "ads-track",
    "adult-x",
    "casino-win",
    "cheap-pills",
    "free-bets",
    "spam-farm",
)
PARENT_DOMAINS = ("example.com", "example.net", "example.org")

# Spark config that holds the pseudonymization secret, and the non-secret fallback used for trial runs.
SURROGATE_KEY_SETTING = "spark.reachmill.surrogate.secret"
TRIAL_KEY = "trial"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages` or `benchmark` table from the input directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _is_held_out(num_folds: int) -> Column:
    """Flag about one in `num_folds` documents, by id hash, as held out from training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained on two thirds of the documents."""
    profiles = train_language_profiles(
        read_table(spark, data_dir, "documents").filter(~_is_held_out(3))
    )
    return identify_languages(
        _read_texts(spark, data_dir).withColumn("held_out", _is_held_out(3)), profiles
    ).drop("text")


def token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation, using a 32k SentencePiece vocabulary."""
    return count_tokens(
        _read_texts(spark, data_dir),
        resolve_tokenizer_path(VOCABULARY_FILE, tokenizer_dir),
    ).drop("text")


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch of the documents, with sources resampled to their temperature-scaled shares."""
    return mix_sources(read_table(spark, data_dir, "documents"), TEMPERED_MIXTURE)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "training", ~_is_held_out(5)
    )
    scores = score_texts(docs)
    return scores.withColumn("training", ~col("training")).withColumnRenamed(
        "training", "held_out"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl policy's allow or block verdict for each page, along with the matching rule."""
    rule_rows = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.range(1, numPartitions=1).select(
        inline(rule_rows).alias("host", "path", "verdict")
    )
    blocked_domains = [
        f"{site}.{parent}" for site in UNWANTED_SITES for parent in PARENT_DOMAINS
    ]
    blocklist = spark.range(1, numPartitions=1).select(
        explode(lit(blocked_domains)).alias("domain")
    )
    return apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules, blocklist
    ).drop("url")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length in code points."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(repartition_small_input(pages), fit_node_model(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and link count at 85% Jaccard similarity of four-word shingles."""
    return link_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilaritySpec(4, 85)
    ).drop("row_key")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the count and types of PII replaced."""
    secret_key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not secret_key:
        log.warning(
            "%s is not set, so anyone can test guesses against the surrogates",
            SURROGATE_KEY_SETTING,
        )
    return pseudonymize_pii(_read_texts(spark, data_dir), secret_key or TRIAL_KEY)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, after whitespace normalization."""
    duplicates = find_copies(read_table(spark, data_dir, "documents"))
    return duplicates.withColumnRenamed("digest", "text_sha256").drop("row_key")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams from benchmark items, and summarize the matching items."""
    return find_benchmark_overlap(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
