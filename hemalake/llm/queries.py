"""Queries that run each operator with its production settings on a directory of tables.

The directory contains ``documents``, plus ``labels`` and ``benchmark`` for some queries. Large outputs are reported
as SHA-256 digests. Tokenizer files are read from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment
variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemalake.llm import bpe, subword_model, toxicity, word_model
from hemalake.llm.decontamination import flag_contamination
from hemalake.llm.documents import text_or_empty
from hemalake.llm.expressions import total, split_words
from hemalake.llm.fill_in_middle import fill_in_middle, restore_text
from hemalake.llm.filter_audit import audit_filters, flag_exact_duplicates
from hemalake.llm.jaccard import group_near_duplicates
from hemalake.llm.language_id import fit_language_model, identify_languages
from hemalake.llm.licenses import scan_licenses
from hemalake.llm.line_dedup import dedup_lines
from hemalake.llm.quality import clean_lines
from hemalake.llm.staging import settle
from hemalake.llm.substring_dedup import remove_repeated_substrings
from hemalake.sources.folders import Folder
from hemalake.sources.tables import read_table, table_path

BPE_FILE = "byte_bpe_50k.json"
SUBWORD_FILE = "piece_bpe_32k.model"
# Minimum split size that Spark uses for file scans.
MIN_SPLIT_BYTES = 4 * 2**20


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small to give every core an input split."""
    docs = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, table_path(data_dir, "documents")).n_bytes()
        < cores * MIN_SPLIT_BYTES
    )
    return docs.repartition(cores) if is_small else docs


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity classifier on the labelled documents, holding out a third of all ids for testing."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~_in_fold(1, of=3))
        .selectExpr("doc_id", "toxic AS label")
    )
    return toxicity.fit_toxicity(
        toxicity.sample_labelled(read_documents(spark, data_dir), labels)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored = toxicity.score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items, and highest-coverage match."""
    flagged = flag_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    best_match = F.get("matches", 0)
    return flagged.select(
        "doc_id",
        "contaminated",
        _array_length(F.col("matches")).alias("n_items"),
        best_match["item_id"].alias("item_id"),
        F.coalesce(best_match["coverage"], F.lit(0.0)).alias("coverage"),
        best_match["changed"].alias("n_changed_slots"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    vocabulary = bpe.read_vocabulary(tokenizer_path(BPE_FILE, tokenizer_dir))
    return bpe.decode_tokens(
        bpe.encode_texts(read_documents(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        _array_length(F.col("token_ids")).alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under the word and subword models, fitted with a 10% holdout."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=10)
    counts = word_model.count_words(docs.filter(~held_out))
    prior = subword_model.read_subword_model(
        tokenizer_path(SUBWORD_FILE, tokenizer_dir)
    )
    model = subword_model.fit_subword_model(prior, counts)
    return word_model.score_by_words(
        subword_model.score_by_subwords(docs, model), counts
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(counts.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.9 between their 3-word shingles."""
    grouped = group_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )
    return grouped.select("doc_id", "n_shingles", "component_id")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing every 400-byte substring that occurs more than once.

    Copied paragraphs are often shorter than that, so passages of over 50 words shared with another document are
    also reported.
    """
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return remove_repeated_substrings(
        read_documents(spark, data_dir), passage_words=51
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        _array_length(F.col("removed_spans")).alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        (F.size("shared_passages") > 0).alias("has_repeated_passage"),
        total(F.col("shared_passages"), lambda span: span["end"] - span["start"]).alias(
            "n_repeated_words"
        ),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, pass/fail flags and counts of removed lines."""
    return clean_lines(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(
            "n_navigation_lines",
            "n_boilerplate_lines",
            "n_punctuation_lines",
            "lost_share",
        ),
        F.sha2("clean_text", 256).alias("clean_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document line deduplication statistics.

    Long lines shared by at least five documents are kept only in the last of those documents.
    """
    deduplicated = dedup_lines(read_documents(spark, data_dir), keep="last")
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, their spans, and the highest coverage of any license."""
    spans = F.transform(
        "licenses",
        lambda match: F.concat_ws(":", match["license"], match["start"], match["end"]),
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        _array_length(F.col("licenses")).alias("n_matches"),
        F.array_join(F.sort_array(F.array_distinct("licenses.license")), ",").alias(
            "license_ids"
        ),
        F.coalesce(F.array_max("licenses.full_coverage"), F.lit(0.0)).alias("coverage"),
        F.array_join(spans, ",").alias("spans"),
        _array_length(F.filter("licenses", lambda match: match["is_notice"])).alias(
            "n_notices"
        ),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and per-language shares, using a model fitted with a 25% holdout."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    shares = F.transform(
        "languages",
        lambda entry: F.concat_ws(":", entry["lang"], F.round(entry["share"], 3)),
    )
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        _array_length(F.col("languages")).alias("n_languages"),
        F.array_join(shares, ",").alias("shares"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, good and toxic documents removed per source for every ordering of five filters.

    A document fails A if it is too short, B if it has too few distinct words, C if it has too many uppercase
    letters, D if it contains markup symbols, and E if it is an exact duplicate of an earlier document.
    """
    text, words = F.col("text"), F.col("words")
    failures = {
        "A": F.size(words) < 200,
        "B": 100 * _array_length(F.array_distinct(words)) < 50 * _array_length(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("bigint")
        > 2 * F.length(text).cast("bigint"),
        "D": text.rlike("[#$%&*|]"),
    }
    texts = read_documents(spark, data_dir).select("doc_id", "source", text_or_empty())
    flagged = texts.withColumn("words", split_words(text)).select(
        "doc_id",
        "source",
        F.unhex(F.sha2(text, 256)).alias("digest"),
        *(failures[key].alias(key) for key in failures),
    )
    label_aggs = F.expr("any(quality = 1) AS good"), F.expr("any(toxic = 1) AS toxic")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(*label_aggs)
    labelled = flag_exact_duplicates(settle(flagged), "digest").join(
        labels.hint("merge"), "doc_id", "left"
    )
    flags = {key: F.col(key) for key in failures} | {"E": F.col("is_later_copy")}
    return audit_filters(
        labelled,
        flags,
        F.col("source"),
        {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")},
    )


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the transformed and restored text."""
    return fill_in_middle(read_documents(spark, data_dir)).select(
        "doc_id",
        F.col("n_units").alias("n"),
        *("form", "prefix_chars", "middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership by the CRC32 of the id, so other tools can reproduce it. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _array_length(array: Column) -> Column:
    return F.size(array).cast("bigint")
