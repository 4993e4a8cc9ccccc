"""From raw documents to training sequences, in five stages.

Each stage is a function of (spark, docs, folder of tables) and works on all rows that the
one before it kept. `run` writes every stage's result to the session's shared checkpoint
folder and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.llm import languages, mixing, near_copies, packing, passages
from recordloom.session import ensure_checkpoint_dir, shared_dir


#: A text's language is certain if it has this share of the text, and the text this many characters.
SURE_SHARE, SURE_LENGTH = 0.9, 200


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any language; name the language where it is missing or wrong.

    Only null texts and texts without a letter are dropped. Languages are learned from the
    documents that name theirs. A certain finding replaces another name; an uncertain one
    only fills a gap. If no document names its language, `lang` stays null.
    """
    model = languages.fit(docs)
    if not model[0]:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = languages.identify(docs, model)
    sure = (F.col("score") >= SURE_SHARE) & (F.length("text") >= SURE_LENGTH)
    lang = F.when(sure, F.col("lang_pred")).otherwise(F.coalesce("lang", "lang_pred")).alias("lang")
    return found.filter(F.col("lang_pred") != languages.UNKNOWN).select(*[lang if name == "lang" else name for name in docs.columns])


def with_row_ids(docs: DataFrame) -> DataFrame:
    """`docs` with _row, a number that each row has alone, in the order of doc_id.

    It is doc_id itself unless rows share one or have none, as when a file was loaded twice.
    Only then are the rows sorted and kept in a checkpoint, so that their numbers stay.
    """
    if docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    order = [F.col("doc_id").asc_nulls_last(), F.col("_row")]
    placed = docs.withColumn("_row", F.monotonically_increasing_id())
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()).checkpoint()


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    rows = with_row_ids(docs)
    others = near_copies.near_copies(rows, percent=80, id_column="_row").filter(~F.col("kept"))
    return rows.join(others.select("_row"), "_row", "left_anti").select(docs.columns)


def passages_once(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document holds, and drop documents of which nothing is left."""
    cut = passages.remove_repeats(with_row_ids(docs), window=50, layout=True, id_column="_row").filter("n_removed = 0 or n_removed < n_words")
    return cut.withColumns({"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat small sources up to one and a half times, and put all documents in the order of the mixture."""
    mixture = mixing.mix(docs, max_repeats=1.5)
    return mixture.repartitionByRange("position").sortWithinPartitions("position").select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of at most 4096 tokens, none of which crosses documents."""
    return packing.pack(docs)


STAGES = [
    ("language", known_languages),
    ("near copies", one_of_each_group),
    ("repeated passages", passages_once),
    ("source mixture", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequences of the folder's documents."""
    ensure_checkpoint_dir(spark)
    base = f"{shared_dir(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
