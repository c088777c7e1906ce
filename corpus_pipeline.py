"""Build a training mix from raw documents: quality filtering, line and near-duplicate dedup, decontamination, mixing.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
preserve the input schema, including extra columns, and every stage returns an empty result for empty input.
Texts are processed in full, regardless of length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxloom.llm import decontamination, line_dedup, mixing, quality_rules, simhash
from fluxloom.llm.queries import read_corpus_table
from fluxloom.session import new_scratch_path

# A source spans many sites, so boilerplate appears in a much smaller share of its documents than for a single site.
# Duplicates are left to the next stage, which keeps one intact. It could miss them if different lines were removed.
SOURCE_BOILERPLATE_CONFIG = line_dedup.BoilerplateConfig(
    max_share=0.005, copies_count_once=True, copies_stay_equal=True
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short (including null or empty), repetitive, or outliers for their language and source.

    Duplicate rows are either all kept or all dropped.
    """
    return quality_rules.drop_low_quality(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source and update `n_chars`. Documents have no URL, so `source` is the site key.

    Duplicate documents, including duplicate rows, count once, and the one with the smallest id determines which
    lines are removed from all of them. No rows are dropped, and null text stays null.
    """
    stripped_df = line_dedup.strip_boilerplate(
        docs, F.col("source"), F.col("doc_id"), SOURCE_BOILERPLATE_CONFIG
    )
    return stripped_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near duplicates, including exact duplicates.

    Null and empty texts form one cluster, and ties on id are broken by row content.
    """
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table, or an entire item of five or more words.

    Null and empty texts never match. Duplicate rows get the same result, and different rows with the same id are
    evaluated independently.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a mix with the same word count as the input, weighting sources 1, 2, 3, 1, ... (null source last).

    Each document gets one row per `epoch` that uses it, with the `n_words` used; documents with no words are dropped.
    Duplicate rows count separately, and ties on id are broken by text. Weights are assigned round-robin over the
    sources in the `documents` table, so a source filtered out by earlier stages does not shift the other weights.
    """
    sources_df = (
        read_corpus_table(spark, sf_dir, "documents")
        .select("source")
        .union(docs.select("source"))
    )
    mixed_df = mixing.mix_documents(docs, mixing.assign_round_robin_weights(sources_df))
    return mixed_df.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_overlap),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the training mix.

    Each stage is written to a new directory, `<output_dir>/<stage>`, and read back, so losing an executor only
    recomputes part of one stage. `output_dir` defaults to a path in the session's shared scratch directory.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
