"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. All stages but
the last return the columns of ``docs``. ``run`` applies them one after the other,
each to the stored result of the one before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from procurespark.llm import exact_duplicates, language, near_duplicates, packing, personal_data
from procurespark.llm.frames import stored
from procurespark.sources.raw import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are far from every language learned from the labelled ones."""
    return language.drop_unknown(docs, language.fit(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80 per cent shared runs of five words."""
    return near_duplicates.drop_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data, and words that give it away, in the texts."""
    return personal_data.sanitise(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and place their pieces in training sequences, at most 64 in each."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), max_documents=64)


STAGES = [
    ("keep known languages", keep_known_languages),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("replace personal data", replace_personal_data),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read again before the next stage."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
