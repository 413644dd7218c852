"""From raw documents to encoded training text, in five stages.

1. ``quality``: documents predicted to be of poor quality go.
2. ``near_copies``: one document of each group of near-duplicates stays.
3. ``personal_data``: e-mail addresses, IP addresses, card and phone numbers in
   the texts are masked.
4. ``source_mix``: documents are taken as often as the target weights of their
   sources ask for.
5. ``encoding``: texts become subword ids, with what the ids decode to.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  All but the
last return the columns of ``documents``.  Stages are written as Parquet and read
again, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spreadlab.llm.graphs import stored
from spreadlab.llm.near_documents import without_near_copies
from spreadlab.llm.personal_data import mask_personal_data
from spreadlab.llm.piece_encoding import encode_documents
from spreadlab.llm.quality_model import without_poor_texts
from spreadlab.llm.source_mix import mix_documents
from spreadlab.session import work_dir
from spreadlab.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text scores well; the labels table teaches the classifier."""
    return without_poor_texts(docs, read_table(spark, folder, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_copies(docs)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts masked."""
    return mask_personal_data(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mix_documents(docs)


def encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Ids, piece ends and decoded text of every document."""
    return encode_documents(docs)


STAGES = [
    ("quality", quality),
    ("near_copies", near_copies),
    ("personal_data", personal_data),
    ("source_mix", source_mix),
    ("encoding", encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    out = work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"{out}/{name}")
    return docs
