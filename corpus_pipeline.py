"""From raw documents to files of token ids for training.

Each stage takes the session, the documents that the stage before it kept and
the folder of the other tables. All stages but the last return documents with
the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from farebox.llm.benchmark_leaks import without_leaks
from farebox.llm.id_files import encoded_documents
from farebox.llm.near_copies import without_near_copies
from farebox.llm.source_mix import mixed_documents
from farebox.llm.toxicity import without_toxic
from farebox.session import configure, materialize, scratch_path, ship_package


def _ready(spark: SparkSession) -> SparkSession:
    ship_package(configure(spark))
    return spark


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below one half for toxicity; all labels teach the score."""
    return without_toxic(docs, _ready(spark).read.parquet(f"{folder}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    _ready(spark)
    return without_near_copies(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return without_leaks(docs, _ready(spark).read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that each source meets its target share."""
    _ready(spark)
    return mixed_documents(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Files of token ids in the shared folder, and where each document lies in them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encoded_documents(docs, scratch_path(_ready(spark), "token-ids"), tokenizer)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("benchmark", drop_benchmark),
    ("mix", mix),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is stored and read again by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
