"""One runnable job per operator: functions of ``(spark, folder)``.

``folder`` holds ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings`` as ``<name>.parquet``.  Every job runs over its whole table and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import (
    byte_pairs,
    contamination,
    fingerprints,
    fuzzy_lines,
    importance,
    near_duplicates,
    quality,
    repeated_passages,
    repeated_units,
    shards,
    toxicity,
    web_archive,
    whitening,
)
from cartwheel.llm.model_samples import held_out
from cartwheel.session import fresh_dir
from cartwheel.sources.files import load_table


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``."""
    docs = load_table(spark, folder, "documents")
    scored = quality.score_quality(docs, quality.train(docs, load_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``."""
    docs = load_table(spark, folder, "documents")
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, load_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def encode_documents(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Token counts and digests of every text, encoded and decoded again: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    ``ranks`` is the path of a rank file; by default ``byte_bpe_50k.tiktoken``
    in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    table = byte_pairs.read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_pairs.digests(byte_pairs.encode(load_table(spark, folder, "documents"), table), table)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80% of their two-word shingles: ``doc_id, n_shingles, component_id, kept``."""
    return near_duplicates.near_duplicates(load_table(spark, folder, "documents"), width=2, percent=80)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``."""
    found = contamination.contaminated_documents(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that repeat earlier ones: ``doc_id, n_lines, removed_lines, text``."""
    return fuzzy_lines.drop_repeated_lines(load_table(spark, folder, "documents")).select("doc_id", "n_lines", "removed_lines", "text")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and an edited version: see :func:`fingerprints.fingerprint_documents`."""
    return fingerprints.fingerprint_documents(load_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write all pages to WARC archives and read every record back.

    The archives go to ``output``, by default a new folder below the session's
    shared work folder.  Returns ``page_id, payload_bytes, payload_digest,
    record_type, refers_to``.
    """
    pages = load_table(spark, folder, "pages")
    output = output or web_archive.archive_folder(pages)
    return web_archive.read_captures(pages, output, web_archive.write_archive(pages, output))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 100 bytes that occur earlier, cut out: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    cut = repeated_passages.remove_repeated_passages(load_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_units(spark: SparkSession, folder: str) -> DataFrame:
    """Sentences and lines that occurred before, cut out: ``doc_id, text, n_removed, removed``."""
    return repeated_units.remove_repeated_units(load_table(spark, folder, "documents"))


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 5% of the documents drawn for their likeness to ``benchmark``: ``doc_id, n_features, weight, score, rank``."""
    return importance.resample(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on up to 32 uncorrelated components, a row for each.

    Returns ``vec_id, component, n, deviation, whitened, explained, identity_error``.
    """
    table = load_table(spark, folder, "embeddings")
    kinds = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    learnt = whitening.fit(table)
    if learnt is None:
        return spark.createDataFrame([], kinds)
    shares = F.array(*(F.lit(float(x)) for x in learnt.variances / learnt.total_variance))
    rows = whitening.whiten(table, learnt).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(learnt.rows).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(learnt.identity_error).alias("identity_error"),
    )


def shard_documents(spark: SparkSession, folder: str, output: str | None = None, count: int = 8) -> DataFrame:
    """Write all documents to shards of near equal size and list what each holds.

    The shards and the versions of their slot map go to ``output``, by default a new
    folder below the session's shared work folder.  Returns ``doc_id, size,
    text_crc32, law, shard, slot, grown_shard``: ``slot`` is the place in the shard
    and ``virtual_slot`` the slot of the map.
    """
    docs = load_table(spark, folder, "documents")
    output = output or fresh_dir(spark, "shards")
    slot_map = shards.rebalanced(shards.even_map(spark, count), shards.slot_sizes(docs), count)
    slot_map = shards.published(spark, f"{output}/slot-map", shards.publish(slot_map, f"{output}/slot-map"))
    shards.write_shards(docs, slot_map, f"{output}/records")
    index = shards.shard_index(shards.read_shards(spark, f"{output}/records"))
    return index.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), F.col("slot").alias("virtual_slot"),
    )
