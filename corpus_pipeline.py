"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, written as Parquet. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.line_dedup import remove_common_lines
from orderlens.llm.packing import pack_documents
from orderlens.llm.passage_dedup import remove_passages
from orderlens.llm.quality_rules import keep_good
from orderlens.llm.similarity_join import link_similar
from orderlens.llm.subwords import tokenizer_file
from orderlens.llm.workspace import DOCUMENT_COLUMNS, table, written


def _with_text(df: DataFrame, text: str) -> DataFrame:
    """The columns of documents, with a new text and its length."""
    changed = df.withColumn("text", F.col(text)).withColumn("n_chars", F.length("text").cast("long"))
    return changed.select(DOCUMENT_COLUMNS)


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the learned quality rules reject."""
    return keep_good(docs.select(DOCUMENT_COLUMNS), table(spark, sf_dir, "labels"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that many sites share; documents stay, also emptied ones."""
    return _with_text(remove_common_lines(docs.select(DOCUMENT_COLUMNS)), "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-copies keep the document with the smallest id."""
    copies = link_similar(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.select(DOCUMENT_COLUMNS).join(copies, "doc_id", "left_anti")


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages of 100 bytes or more that occur earlier in the corpus."""
    rest = remove_passages(docs, carry=("lang", "source"))
    return _with_text(rest, "rest")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them, with their token ids, in sequences of 4,096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("quality rules", reject_poor),
    ("line dedup", remove_boilerplate),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", remove_repeats),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
