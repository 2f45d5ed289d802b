"""Predefined queries that take ``(spark, tables_dir)`` and each apply one corpus operator to a whole table."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm.bpe import Vocabulary, encode_documents
from reelwright.llm.chunk_dedup import find_exact_duplicates
from reelwright.llm.corpus import text_bytes
from reelwright.llm.decontamination import find_contamination
from reelwright.llm.html_extraction import extract_main_text
from reelwright.llm.kneser_ney import classify_quality, train_ngram_model
from reelwright.llm.language_id import identify_languages, train_language_model
from reelwright.llm.quality_rules import BASE_RULES, apply_quality_rules
from reelwright.llm.sharding import assign_shards
from reelwright.llm.simhash import near_duplicates
from reelwright.llm.suffix_dedup import remove_repeated_passages
from reelwright.llm.tables import read_corpus_table
from reelwright.llm.token_alignment import (
    align_tokenizers,
    count_links,
    groups_digest,
    score_links,
)
from reelwright.llm.tokenizer_files import (
    ByteLevelTokenizer,
    SentencePieceTokenizer,
    Tokenizer,
)
from reelwright.runtime.staging import materialize

# Hold out one in five documents from training to evaluate the language model.
_HOLDOUT_CONDITION = "coalesce(crc32(string(doc_id)) % 5 = 0, true)"
_MAX_BROADCAST_IDS = 2_000_000


def load_standard_vocabulary(directory: str | None = None) -> Vocabulary:
    """Load the 50,257-token byte-level vocabulary from ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return Vocabulary(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def load_standard_tokenizers(
    directory: str | None = None,
) -> tuple[Tokenizer, Tokenizer]:
    """Load the standard byte-level tokenizer and the 32,000-piece SentencePiece model for token alignment."""
    directory = directory or os.environ["TOKENIZER_DIR"]
    return ByteLevelTokenizer(f"{directory}/byte_bpe_50k.json"), SentencePieceTokenizer(
        f"{directory}/piece_bpe_32k.model"
    )


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return encode_documents(
        docs, load_standard_vocabulary(), with_decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(btrim(to_json(token_ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag, from a model trained on those labelled good and non-toxic."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    train_ids = (
        read_corpus_table(spark, tables_dir, "labels")
        .filter("quality = 1 AND toxic = 0")
        .select("doc_id")
    )
    train_ids = (
        F.broadcast(train_ids)
        if train_ids.count() <= _MAX_BROADCAST_IDS
        else train_ids.distinct()
    )
    return classify_quality(
        docs, train_ngram_model(docs.join(train_ids, "doc_id", "left_semi"))
    )


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(
        read_corpus_table(spark, tables_dir, "documents")
    ).drop("row_key")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's predicted language and holdout flag. Documents with a null id are always held out."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(f"NOT {_HOLDOUT_CONDITION}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{_HOLDOUT_CONDITION} AS held_out", "lang_pred", "score", "ambiguous"
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of roughly equal byte size."""
    assignments = assign_shards(
        read_corpus_table(spark, tables_dir, "documents"),
        16,
        text_crc32=F.crc32(text_bytes()),
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its connected component at Hamming distance <= 3."""
    groups = near_duplicates(
        read_corpus_table(spark, tables_dir, "documents"), shingle_words=3, distance=3
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the article text from each page."""
    extracted = extract_main_text(read_corpus_table(spark, tables_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the benchmark items quoted in each document."""
    docs, benchmark = (
        read_corpus_table(spark, tables_dir, name)
        for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return how much of each document duplicates 50+ byte passages of an earlier one, and a digest of the rest."""
    return remove_repeated_passages(
        read_corpus_table(spark, tables_dir, "documents"), length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align two tokenizations of each document and score the alignment links by corpus frequency."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    aligned = materialize(
        align_tokenizers(docs, *load_standard_tokenizers()), "alignments"
    )
    count_cols = {name: F.col(name) for name in ("n_a", "n_b", "n_groups")}
    scored = score_links(
        aligned, count_links(aligned), **count_cols, groups_sha256=groups_digest()
    )
    return scored.select(
        "doc_id", *count_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's main metrics, its failed rules, and flags for failing a base rule and passing all."""
    results = apply_quality_rules(read_corpus_table(spark, tables_dir, "documents"))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return results.select("doc_id", *metric_cols, base_failed, "kept", failed_rules)
