"""Prepare a corpus of documents for training: from raw rows to token ids.

Each stage takes all documents that the stage before it kept, and its result is
written before the next one starts.  All stages but the last return documents with
the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressroom.llm import exact_dedup, language, mixing, segmentation, simhash
from pressroom.llm.tables import read_table, tokenizer_file
from pressroom.session import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts that are in none of the languages of the labelled documents, as all evidence has it."""
    model = language.fit_trigrams(docs, "doc_id", "text", "lang")
    found = language.identify(language.document_evidence(docs).select("doc_id", "text", "declared", "host", "suffix"), model)
    rejected = found.where("not accepted").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    dropped = simhash.near_duplicates(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take documents until each source has its share of the words; some are repeated."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the piece ids of each text's best segmentation as ``ids``.

    ``scores`` has those of the next best ones as well, and ``exact`` tells whether the ids
    spell the text.
    """
    found = segmentation.encode_and_decode(docs, tokenizer_file(segmentation.MODEL), docs.columns)
    return found.drop("n_pieces", "other_ids", "decoded_sha256")


STAGES = [
    ("known languages", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("piece ids", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, base_dir)
