"""Convert raw documents into a tokenized training corpus.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except
the last preserve the input schema. Null and empty texts pass through every stage and produce no tokens,
duplicate rows are deduplicated, and an empty table produces an empty corpus. Texts are never truncated.
Passthrough columns are preserved, including nulls and columns whose names collide with an operator's output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemalake.functions.literals import quoted
from hemalake.llm.bpe import decode_tokens, encode_texts, read_vocabulary
from hemalake.llm.decontamination import flag_contamination
from hemalake.llm.documents import text_or_empty
from hemalake.llm.expressions import WORD_PATTERN
from hemalake.llm.jaccard import drop_near_duplicates
from hemalake.llm.line_dedup import dedup_lines
from hemalake.llm.queries import BPE_FILE, tokenizer_path, toxicity_model
from hemalake.llm.toxicity import score_toxicity
from hemalake.runtime import new_scratch_dir, ensure_min_partitions
from hemalake.session import build_session
from hemalake.sources.folders import glob_escaped
from hemalake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.7 or higher by a toxicity classifier trained on the labeled data in ``sf_dir``."""
    scored_df = score_toxicity(
        _pack_passthrough_columns(docs), toxicity_model(spark, sf_dir)
    )
    return _unpack_passthrough_columns(scored_df.filter("predicted = 0"), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by at least five documents, keeping each line in the last document.

    Documents that lose all their words are dropped. Rows with the same ID count as one document, so all rows
    with the highest ID keep the line.
    """
    deduplicated_df = dedup_lines(_pack_passthrough_columns(docs), keep="last")
    has_dropped_lines = F.col("n_dropped") > 0
    deduplicated_text = F.col("kept_text")
    cleaned_df = deduplicated_df.filter(
        ~has_dropped_lines | deduplicated_text.rlike(WORD_PATTERN)
    )
    cleaned_df = cleaned_df.withColumn(
        "text", F.when(has_dropped_lines, deduplicated_text).otherwise(F.col("text"))
    )
    if "n_chars" in docs.columns:
        updated_struct = F.col("others").withField(
            "n_chars", F.length(deduplicated_text).cast(docs.schema["n_chars"].dataType)
        )
        cleaned_df = cleaned_df.withColumn(
            "others",
            F.when(has_dropped_lines, updated_struct).otherwise(F.col("others")),
        )
    return _unpack_passthrough_columns(cleaned_df, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles).

    Ties on ID are broken by a hash of the text, then by the remaining columns.
    """
    return drop_near_duplicates(
        ensure_min_partitions(docs), shingle_words=5, threshold=0.8
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``, verbatim or with different numbers and names.

    Match thresholds are inclusive. Boilerplate shared by many items, such as instructions, is ignored.
    """
    flagged_df = flag_contamination(
        _pack_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_passthrough_columns(flagged_df.filter("NOT contaminated"), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode documents, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trips``.

    ``round_trips`` is true if the token IDs decode to the original text. When merges within a word have equal
    rank, the leftmost is applied first.
    """
    vocabulary = read_vocabulary(tokenizer_path(BPE_FILE))
    return decode_tokens(
        encode_texts(_pack_passthrough_columns(docs), vocabulary), vocabulary
    ).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded_text") == text_or_empty()).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage is checkpointed as Parquet under its name in ``out_dir`` (default: a new shared scratch directory)
    and read back, so losing an executor only requires recomputing part of one stage.
    """
    out_dir = out_dir or new_scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(glob_escaped(f"{out_dir}/{name}"))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training corpus."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="folder of the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--out", required=True, help="new folder for the output of each stage"
    )
    options = parser.parse_args()
    corpus_df = run(build_session("hemalake corpus"), options.tables, options.out)
    corpus_df.selectExpr(
        "count(*) AS n_documents",
        "sum(n_tokens) AS n_tokens",
        "every(round_trips) AS exact",
    ).show()


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Pack passthrough columns into a struct to avoid name collisions with operator output columns."""
    passthrough_columns = [quoted(name) for name in docs.columns if name != "text"]
    return ensure_min_partitions(docs).select(
        "doc_id", "text", F.struct(*passthrough_columns).alias("others")
    )


def _unpack_passthrough_columns(
    packed_df: DataFrame, original_df: DataFrame
) -> DataFrame:
    return packed_df.select(
        *(
            name if name == "text" else F.col("others")[name].alias(name)
            for name in original_df.columns
        )
    )


if __name__ == "__main__":
    main()
