"""Turning a table of documents into tokens for training, stage by stage.

Toxic documents go, near-duplicates are reduced to one document each, documents that hold
benchmark questions go, secrets are replaced, and what remains is tokenized. Each stage takes
the documents that the one before it has kept; all but the last return the same columns.
Null and empty texts pass every filter as texts without words, and share one near-duplicate
group. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.llm.bpe import tokenize
from tabrisk.llm.decontamination import drop_contaminated
from tabrisk.llm.jobs import tokenizer_path
from tabrisk.llm.secrets import without_secrets
from tabrisk.llm.simhash import keep_one_per_group
from tabrisk.llm.toxicity import drop_toxic
from tabrisk.session import materialize, read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the scorer, fitted on the labelled ones, does not call toxic."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return keep_one_per_group(docs)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark questions."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced."""
    return without_secrets(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, their number, and the text they decode to."""
    return tokenize(docs, tokenizer_path()).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("remove_toxic", remove_toxic),
    ("remove_near_duplicates", remove_near_duplicates),
    ("remove_benchmark_texts", remove_benchmark_texts),
    ("replace_secrets", replace_secrets),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each one's result is written before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
