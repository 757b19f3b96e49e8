"""From raw documents to training tokens: five stages, each written before the next one reads it.

``run(spark, tables_dir)`` applies the stages to ``<tables_dir>/documents.parquet``.  Each stage takes
the session, the documents that the stage before kept, and the folder of tables (labels and benchmark).
All but the last return the columns they were given.  Extra columns pass through unchanged, whatever their names.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditreg.llm import bpe, decontamination, line_dedup, quality, simhash
from creditreg.llm.jobs import VOCABULARY_FILE
from creditreg.session import new_work_dir


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
DOCUMENT_COLUMNS = {"doc_id", "text", "lang", "source", "n_chars"}


def same_columns(stage: Stage) -> Stage:
    """Let ``stage`` return the columns it was given.

    Extra columns have neutral names meanwhile, so that none is replaced by a column that an operator adds.
    """
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        names = [c if c in DOCUMENT_COLUMNS else f"extra_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), tables_dir).select(*names).toDF(*docs.columns)
    return run_stage


@same_columns
def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the co-trained quality classifier accepts."""
    model = quality.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality.score(docs, model).where("quality_score >= 0.5")


@same_columns
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, without the lines that 10 or more documents share; ``n_chars`` follows the text."""
    kept = line_dedup.drop_lines(docs, line_dedup.keep_bitmaps(docs, min_docs=10, keep_first=False))
    return kept.withColumn("n_chars", F.char_length("text").cast("long"))


@same_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group within 2 SimHash bits.

    Documents without an id stay; rows that share an id stay or go together.
    """
    copies = (simhash.near_duplicates(docs, shingle_words=3, max_bits=2)
              .where("doc_id <> component_id").select("doc_id").distinct())
    return docs.join(copies.hint("shuffle_hash"), "doc_id", "left_anti")


@same_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth of the words repeats benchmark passages of 13 words."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontamination.find_benchmark_passages(docs, benchmark, window=13)
    return found.where(~decontamination.is_contaminated())


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as token ids and byte offsets instead of text, for the vocabulary in ``TOKENIZER_DIR``."""
    return bpe.encode(docs, bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages; each result is a Parquet table in the session's shared checkpoint folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{k}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
