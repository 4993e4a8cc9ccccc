"""Jobs over a folder of tables: each takes (spark, folder) and returns the whole result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.llm import byte_pairs, fingerprints, languages, licences, mixing, near_copies, nearest, packing, passages, sharding, urls
from recordloom.llm.neighbours import with_next

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces of binary length, with a checksum of their token ids."""
    return packing.pack(table(spark, folder, "documents")).drop("ids")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a mixture in which small sources are repeated up to twice, without their texts."""
    return mixing.mix(table(spark, folder, "documents"), max_repeats=2.0).drop("text")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by the longest rule that fits it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(table(spark, folder, "pages"), rules)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; held_out marks the others."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = languages.fit(docs.filter(~held_out))
    found = languages.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_shares")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a copy that ends in the next document's text, with their likeness."""
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.length("text")
    cut = F.floor(size / 3).cast("int")
    paired = with_next(docs.withColumn("print", fingerprints.fingerprint(F.col("text"))), "doc_id", F.struct("text", "print"), "next")
    edited = F.concat(F.col("text").substr(F.lit(1), size - cut), F.coalesce(F.col("next.text").substr(F.lit(1), cut), F.lit("")))
    changed = paired.withColumn("edited", edited).withColumn("edited_print", fingerprints.fingerprint(F.col("edited")))
    return changed.select(
        "doc_id",
        size.cast("long").alias("n_chars"),
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("print")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_print")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        F.coalesce(fingerprints.likeness(F.col("print"), F.col("next.print")), F.lit(0.0)).alias("near_next"),
    )


def scan_document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or states."""
    return licences.scan_licences(table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of equal row count that can be pruned by source, language and size."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id",
        "source",
        "lang",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    sharded = sharding.shard(rows.checkpoint(), ["source", "lang", "size"], shards=40)
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
        "lang",
        "hilbert",
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one holds."""
    cut = passages.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"), window=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"), "removed")


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their five-word shingles, and the one to keep of each."""
    return near_copies.near_copies(table(spark, folder, "documents"), percent=85)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = table(spark, folder, "embeddings")
    return nearest.search(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's byte-level tokens, as a count and a checksum, and a checksum of what they decode to."""
    encoded = byte_pairs.encode(table(spark, folder, "documents"))
    return byte_pairs.decode(encoded).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
