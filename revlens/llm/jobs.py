"""Runnable jobs over the corpus tables of a data folder.

Every job takes ``(spark, folder)`` where ``folder`` holds ``documents``, ``benchmark``,
``labels``, ``embeddings`` and ``pages`` as ``<name>.parquet``, works on whole tables with
production settings, and returns one result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (
    decontamination,
    licences,
    line_chunks,
    near_duplicates,
    packing,
    page_text,
    periodic_runs,
    personal_data,
    quality,
    toxicity,
    vectors,
    whitening,
)
from revlens.llm.tables import read_table


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document: the smallest id among its near duplicates, and who stays."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents")
                                                 ).drop("digest")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item found."""
    return decontamination.benchmark_overlaps(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    ).drop("document_key")


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed quarter of the ids, kept from training to measure accuracy."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labelled documents not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality.train_quality_model(
        docs, read_table(spark, folder, "labels").where(~held_out()))
    return (quality.score_quality(docs, model)
            .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                    "predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of permitted lengths."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with passages that an earlier document holds cut out."""
    return line_chunks.remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding."""
    return vectors.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    return personal_data.span_digests(
        personal_data.find_personal_data(read_table(spark, folder, "documents")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    chain = toxicity.train_toxicity_chain(docs, read_table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, chain)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_main_text(read_table(spark, folder, "pages"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return licences.licence_summary(licences.find_licences(read_table(spark, folder, "documents")))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest 32 whitened components of every usable embedding, one row each."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return whitening.component_rows(whitening.whiten_embeddings(vectors))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """The most repetitive run of every document, with digests of all runs and the collapsed text."""
    return periodic_runs.run_digests(periodic_runs.collapse_runs(docs.select("doc_id", "text")))
