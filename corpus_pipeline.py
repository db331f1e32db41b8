"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Every stage processes text without truncation, passes extra columns through regardless of name,
and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fleetgauge.llm.corpus import read_table, stored
from fleetgauge.llm.decontamination import remove_contamination
from fleetgauge.llm.line_dedup import drop_duplicate_lines
from fleetgauge.llm.near_dedup import drop_near_duplicates
from fleetgauge.llm.quality import drop_low_quality
from fleetgauge.llm.sentence_pieces import encode_pieces
from fleetgauge.runtime import resolve_output_folder, run_folder

# Minimum word count from the quality rules, also enforced whenever a stage shortens a document.
MIN_WORDS = 50


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute an integer ``n_chars`` column, if present, from the text; null on overflow."""
    data_type = docs.schema["n_chars"].dataType if "n_chars" in docs.columns else None
    if not isinstance(data_type, IntegralType):
        return docs
    return docs.withColumn("n_chars", F.length("text").try_cast(data_type))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Rows are evaluated independently, so duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence by document ID (nulls last).

    A near-duplicate is reduced to its differing lines, which later stages could not detect as a
    duplicate, so documents trimmed below the minimum length are dropped. Null, empty and
    unmodified texts are kept, and duplicate rows count as one document.
    """
    return _update_char_count(drop_duplicate_lines(docs, min_words=MIN_WORDS))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster, and drop duplicate rows.

    Null IDs sort last. Texts that are null or have no words never match as near-duplicates.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that match benchmark items until no matches remain.

    Documents that are mostly contaminated or trimmed below the minimum length are dropped. Null and
    empty texts are kept, duplicate rows get identical results, and an empty benchmark is a no-op.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _update_char_count(
        remove_contamination(docs, benchmark, min_words=MIN_WORDS)
    )


def sentencepiece(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs, verified by round-trip decoding.

    Null and empty texts produce no tokens. Output columns overwrite input columns of the same name.
    """
    return encode_pieces(docs).drop("text")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("sentencepiece", sentencepiece),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    *,
    output_dir: str | None = None,
    work_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output.

    Every encoded text is unique, meets the minimum length and contains no benchmark passages.
    The result is written as a new table at ``output_dir``. Intermediate tables are written under
    ``work_dir``, which can be cleaned up once the run ends. Both default to new directories under
    the shared folder.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, encode = (stage for _, stage in STAGES)
    output_path = resolve_output_folder(spark, output_dir)
    with run_folder(spark, work_dir):
        for stage in filter_stages:
            docs = stored(stage(spark, docs, sf_dir))
        return stored(encode(spark, docs, sf_dir), output_path)
