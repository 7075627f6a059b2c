"""Jobs over whole tables of text: each takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tabrisk.llm.bpe import token_digests
from tabrisk.llm.decontamination import contaminated_documents
from tabrisk.llm.html_text import page_texts
from tabrisk.llm.language import document_languages
from tabrisk.llm.quality import quality_verdicts
from tabrisk.llm.secrets import secret_report
from tabrisk.llm.set_join import similar_documents
from tabrisk.llm.simhash import fingerprint_components
from tabrisk.llm.toxicity import toxicity_scores
from tabrisk.session import read_table

TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near-duplicates."""
    return fingerprint_components(read_table(spark, data_dir, "documents"))


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones."""
    return document_languages(read_table(spark, data_dir, "documents"))


def page_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without menus, adverts and markup."""
    return page_texts(read_table(spark, data_dir, "pages"))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts of every document, and whether it is good enough to keep."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of passwords, keys and other secrets in every document."""
    return secret_report(read_table(spark, data_dir, "documents"))


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, possibly with other numbers or names."""
    return contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def tokenization_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its tokens and of their decoding."""
    return token_digests(read_table(spark, data_dir, "documents"), tokenizer_path(tokenizer_dir))


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share most of their word runs, grouped, with one of each group marked as kept."""
    return similar_documents(read_table(spark, data_dir, "documents"))
