"""Convert raw documents to training tokens: language filter, exact and near deduplication, decontamination, BPE.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
full output of the previous stage. The first four stages filter rows and preserve all columns.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm.bpe import encode_documents
from reelwright.llm.chunk_dedup import drop_exact_duplicates
from reelwright.llm.decontamination import drop_contaminated
from reelwright.llm.language_id import (
    LanguageModel,
    drop_unidentified,
    train_language_model,
)
from reelwright.llm.queries import load_standard_vocabulary
from reelwright.llm.simhash import drop_near_duplicates
from reelwright.llm.tables import read_corpus_table
from reelwright.runtime.session import create_session_builder
from reelwright.runtime.staging import materialize


def keep_identified_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents with no letters or an ambiguous language, using ``model`` or one trained on their labels.

    Null and empty texts are dropped, as are ties between two languages. If no row has a ``lang``, every text with a
    letter is kept. Texts are never truncated, ids may be null, duplicate rows get the same result, extra columns of
    any name pass through, and empty input gives empty output.
    """
    return drop_unidentified(docs, model or train_language_model(docs))


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that are equal ignoring whitespace, keeping the longest and breaking ties by smallest id.

    Null, empty and blank texts form one group, null ids sort last, and one copy of duplicate rows is kept. Texts are
    never truncated, extra columns of any name pass through, and empty input gives empty output.
    """
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of SimHash fingerprints (three-word shingles) linked within Hamming distance 3.

    The smallest id is kept, null ids sort last, and one copy of duplicate rows is kept. Null and empty texts have
    fingerprint 0. Texts are never truncated, extra columns of any name pass through, and empty input gives empty
    output.
    """
    return drop_near_duplicates(docs, shingle_words=3, distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, or a full passage from a long item.

    An item shorter than eight words matches only if it makes up half of the document. Null and empty texts match
    nothing, and texts are never truncated. Each row is evaluated on its text alone, so there are no ties, ids may be
    null and duplicate rows get the same result. Extra columns of any name pass through, and no rows are dropped if
    either table is empty.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, ``token_ids`` and ``n_tokens``.

    Null and empty texts have no tokens, texts are never truncated, and equal-rank merges are applied leftmost first.
    Each input row produces one output row, even if its id is null or duplicated. Other columns are dropped, and empty
    input gives empty output.
    """
    return encode_documents(docs, load_standard_vocabulary()).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_one_of_equal_texts),
    ("simhash_near_dedup", keep_one_of_similar_texts),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    options = parser.parse_args(argv)
    run(
        create_session_builder("corpus-pipeline").getOrCreate(), options.tables
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
