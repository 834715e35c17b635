"""Ready-to-run text jobs over a folder of tables (``{root}/{name}.parquet``).

Each function takes a Spark session and the folder and returns one table about
all documents, embeddings or conversations in it. They apply the operators of
this package with their production settings and reduce the outcome to compact
columns: counts, positions and digests instead of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oleaje.llm import (chat, decontaminate, exact_dedup, fingerprints, language_model, packing, personal_data, phrases, quality, simhash,
                        top_k, toxicity, vector_codes)
from oleaje.llm.samples import held_out
from oleaje.tables import read_table
from oleaje.workspace import cut_lineage


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document piece in sequences of 1,024 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in how many of its items."""
    found = decontaminate.with_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), "c")
    return found.select(
        "doc_id", F.col("c.n_words").cast("long").alias("n_words"), F.col("c.n_hit").cast("long").alias("n_hit"),
        F.size("c.items").cast("long").alias("n_items"), F.sha2(F.array_join("c.items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated("c").alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality score by a network fitted on the labelled documents outside the held-out fold."""
    docs = read_table(spark, root, "documents")
    model = quality.train_quality(docs, read_table(spark, root, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: pattern matches by kind, and all spans as ``kind:start:end``."""
    docs = read_table(spark, root, "documents")
    found = docs.select("doc_id", personal_data.find_personal_data("text", personal_data.train_spans(docs)).alias("s"))
    matched = F.filter("s", lambda x: x["pattern"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(s, x -> x.pattern AND x.kind = '{k}')) AS long)").alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(joined(matched), 256).alias("base_sha256"), joined(F.col("s")).alias("spans"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity score by a machine fitted on the labelled documents outside the held-out fold."""
    docs = read_table(spark, root, "documents")
    model = toxicity.train_toxicity(docs, read_table(spark, root, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity.toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    vectors = top_k.whole_vectors(read_table(spark, root, "embeddings"))
    return top_k.top_k(vectors.filter("id % 20 = 0"), vectors, 20)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of every conversation, read back from the training sequences that it was formatted into."""
    conversations = cut_lineage(chat.formatted_turns(turns))
    found = chat.read_back(chat.prefix_tree_sequences(conversations))
    return chat.match_conversations(conversations, found).withColumnRenamed("conversation", "conv_id")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's log10 probability under a suffix tree and a unigram model learned from nine tenths of them."""
    return language_model.score_texts(read_table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once passages of 50 bytes found in earlier documents are removed."""
    left = exact_dedup.remove_repeated_passages(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_codes_of_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """A 16-byte code for every embedding, with its error."""
    return vector_codes.compressed_vectors(read_table(spark, root, "embeddings"))


def frequent_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, root, "documents"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's fingerprint and of the one it has after an edit, with their likeness."""
    found = fingerprints.fingerprints_under_edit(read_table(spark, root, "documents"))
    digest = lambda c: F.sha2(F.array_join(c, ","), 256)
    return found.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        digest("fingerprint").alias("fingerprint"), digest("edited_fingerprint").alias("edited_fingerprint"),
        fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprints.likeness("fingerprint", "next_fingerprint").alias("near_next"))
