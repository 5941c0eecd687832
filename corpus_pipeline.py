"""A training corpus from raw documents, in stages that each write their result.

Run it with ``run(spark, tables_dir)``; ``tables_dir`` holds ``documents`` (doc_id,
text, lang, source, n_chars) and ``labels`` (doc_id, quality).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrscope.llm import languages, near_duplicates, packing, passages, quality
from cdrscope.llm.anchors import with_text_ids
from cdrscope.llm.tables import prepare, read
from cdrscope.llm.text import ASCII_BLANKS
from cdrscope.llm.tokenizing import vocabulary
from cdrscope.session import checkpoint_root

# Share of a text's words that must be in its main language.
MAIN_LANGUAGE = 0.5


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents with a main language and set ``lang`` to it."""
    prepare(spark)
    model = languages.train(docs.where(~languages.held_out()))
    found = languages.identify(docs, model)
    return (found.where((F.col("lang_pred") != languages.UNKNOWN) & (F.col("score") >= MAIN_LANGUAGE))
            .withColumn("lang", F.col("lang_pred")).select(*docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the quality classifier, fitted on the labels at hand, accepts."""
    prepare(spark)
    model = quality.train(docs, read(spark, tables_dir, "labels"))
    return quality.score_quality(docs, model).where("predicted = 1").select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near duplicates.

    Classes are told apart by their texts, so ids may be null or repeated.  Documents
    without words are classes of their own.
    """
    prepare(spark)
    first = (near_duplicates.similar_texts(docs).where("root is not null").groupBy("root")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")).alias("first"))
             .select(F.col("first.doc_id").alias("first_id"), F.col("first.text_id").alias("first_text")))
    named = with_text_ids(docs, carried=docs.columns).where("n_words > 0")
    kept = (named.join(first, (F.col("text_id") == F.col("first_text")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
            .dropDuplicates(["text_id"]).select("row.*"))
    return kept.union(docs.where(F.coalesce(F.btrim("text", F.lit(ASCII_BLANKS.decode())), F.lit("")) == ""))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that occur more than once; texts without any stay as they are."""
    prepare(spark)
    cleaned = passages.remove_repeats(docs, carried=docs.columns)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.text"))
    return (cleaned.select("row.*", text.alias("cleaned")).withColumn("text", F.col("cleaned"))
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    prepare(spark)
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("language ID", identify_languages),
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_each_class),
    ("substring dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next reads it."""
    folder = f"{checkpoint_root(spark, tables_dir).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
