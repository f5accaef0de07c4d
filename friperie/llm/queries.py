"""Predefined queries that apply each corpus operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from friperie.llm.decontamination import find_benchmark_matches, flag_contaminated
from friperie.llm.frames import assign_fold
from friperie.llm.hidden_markov import score_corpus
from friperie.llm.line_quality import (
    evaluate_quality,
    find_common_lines,
    train_line_model,
    weak_line_labels,
)
from friperie.llm.mixing import mix_sources, tempered_weights
from friperie.llm.near_duplicates import find_duplicate_groups
from friperie.llm.secret_ledger import BASE_RULES, SecretLedger, format_spans
from friperie.llm.sharding import assign_shards, shard_for_key
from friperie.llm.style_tree import extract_main_text
from friperie.llm.tables import read_corpus_table
from friperie.llm.token_counts import count_tokens, load_tokenizer
from friperie.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from friperie.sources.scratch import create_scratch_folder

SHARDS = 8
CONTEXT_TOKENS = 1_024
HELD_OUT_FOLD = 2
TOXICITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard with nine.

    `size` (UTF-8 bytes plus a separator) and `text_crc32` let a reader verify a written shard.
    `law` names the sharding strategy, 'key': assignment depends only on the id and the shard count.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    manifest = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(manifest, SHARDS).withColumn(
        "grown_shard", shard_for_key("doc_id", SHARDS + 1)
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that share 75% of their five-word shingles, and mark which to keep."""
    return find_duplicate_groups(read_corpus_table(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with numbers and names changed."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    matches = find_benchmark_matches(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flag_contaminated(docs.select("doc_id"), matches)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Position each document in an evenly interleaved mixture that downweights large sources."""
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, tempered_weights(docs))


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out one of four folds."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    labels = labels.filter(assign_fold("doc_id", TOXICITY_FOLDS) != HELD_OUT_FOLD)
    return train_toxicity(read_corpus_table(spark, sf_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out fold's labels."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    held_out = (assign_fold("doc_id", TOXICITY_FOLDS) == HELD_OUT_FOLD).alias(
        "held_out"
    )
    return score_toxicity(docs, toxicity_model(spark, sf_dir)).select(
        "doc_id", held_out, "score", "predicted", "toxic_loglik", "ordinary_loglik"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a hidden Markov model and a unigram model.

    Both models are trained with one of seven folds held out.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    return score_corpus(
        docs, assign_fold("doc_id", LANGUAGE_MODEL_FOLDS) != HELD_OUT_FOLD
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, content line ratio and filter result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    labels = read_corpus_table(spark, sf_dir, "labels")
    common_lines = find_common_lines(docs)
    model = train_line_model(
        weak_line_labels(docs, labels, stock=common_lines), stock=common_lines
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    boilerplate_count = (
        size("boilerplate_lines").cast("bigint").alias("n_boilerplate_lines")
    )
    return evaluate_quality(docs, model, stock=common_lines).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "n_lines",
        boilerplate_count,
        "content_share",
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads and other boilerplate."""
    return extract_main_text(read_corpus_table(spark, sf_dir, "pages"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag context window overflows."""
    docs_with_counts = count_tokens(
        read_corpus_table(spark, sf_dir, "documents"), load_tokenizer()
    )
    return docs_with_counts.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Locate credentials in each document by scanning with a new ledger.

    Assignments, access keys and long hexadecimal strings are counted, and their spans are hashed
    into `base_sha256`. `spans` lists those findings along with the findings of all other rules.
    """
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    scan_results = SecretLedger(spark, create_scratch_folder(spark, "ledger")).scan(
        docs
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    return scan_results.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )
