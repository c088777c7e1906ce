"""Jobs that run the corpus operators on a directory of Parquet tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxloom.llm import (
    decontamination,
    line_dedup,
    mixing,
    pii,
    quality_classifier,
    quality_rules,
    simhash,
    warc,
)
from fluxloom.llm.kneser_ney import fit_language_model
from fluxloom.llm.lm_scoring import score_texts
from fluxloom.llm.preferences import SIDES, format_preferences
from fluxloom.llm.spelling import group_variants, extract_words
from fluxloom.llm.texts import word_count
from fluxloom.llm.token_alignment import align_tokens, score_links
from fluxloom.llm.token_counts import count_tokens
from fluxloom.session import checkpoint, new_scratch_path

HOLD_OUT_EVERY = 5
MIN_QUALITY_SCORE = 0.3
# Hosts rotate their menus, ads and footers, so each one appears on only a small fraction of a host's pages.
HOST_BOILERPLATE_CONFIG = line_dedup.BoilerplateConfig(
    max_share=0.01, copies_count_once=True
)


def read_corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read all columns of `<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _in_fold(fold: int) -> Column:
    """Check whether a document is in the given fold, out of `HOLD_OUT_EVERY` folds. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % HOLD_OUT_EVERY).eqNullSafe(fold)


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, tables, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document with the kNN quality classifier, holding out 20% for evaluation."""
    docs = read_corpus_table(spark, tables, "documents").select("doc_id", "text")
    held_out = _in_fold(0)
    labels = (
        read_corpus_table(spark, tables, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    scored = quality_classifier.score_quality(
        docs, quality_classifier.fit_quality_model(docs, labels)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def archive_pages(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to the new directory `output`, then read them back to build a page index."""
    output_dir = output or new_scratch_path(spark, "warc")
    warc.write_warc(read_corpus_table(spark, tables, "pages"), output_dir)
    return warc.build_page_index(warc.read_warc(spark, output_dir))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Plan how many words to sample from each document for a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    docs = read_corpus_table(spark, tables, "documents")
    doc_sizes = checkpoint(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )
    plan = mixing.plan_mix(doc_sizes, mixing.assign_round_robin_weights(doc_sizes))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "position"
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the thresholds for its language and source."""
    return quality_rules.evaluate_documents(
        read_corpus_table(spark, tables, "documents")
    )


def site_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each page's visible text, one block element per line, and remove per-host boilerplate lines."""
    pages = read_corpus_table(spark, tables, "pages").select(
        "page_id",
        line_dedup.extract_host(F.col("url")).alias("host"),
        line_dedup.extract_visible_text(F.col("html")).alias("text"),
    )
    # Lines are counted and dropped in separate passes, so checkpoint to parse the HTML only once.
    pages = checkpoint(pages)
    return line_dedup.strip_boilerplate(
        pages,
        F.col("host"),
        F.col("page_id"),
        HOST_BOILERPLATE_CONFIG,
        with_counts=True,
    )


def token_counts(
    spark: SparkSession, tables: str, tokenizer: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and the number of characters that fit in 1,024 tokens."""
    docs = read_corpus_table(spark, tables, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer=tokenizer).drop("text")


def preference_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Build preference pairs (one prompt, two masked completions) from the `chosen` and `rejected` tables."""
    return format_preferences(
        *(read_corpus_table(spark, tables, side) for side in SIDES)
    )


def benchmark_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, either verbatim or with some words replaced."""
    docs, benchmark = (
        read_corpus_table(spark, tables, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """List each document's PII spans as `kind:start:end`, with counts and a digest for the always-reported kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return pii.find_pii(read_corpus_table(spark, tables, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.array_max("spans.score").alias("top_score"),
    )


def token_alignment(
    spark: SparkSession,
    tables: str,
    tokenizer_a: str | None = None,
    tokenizer_b: str | None = None,
) -> DataFrame:
    """Align each document's tokens across two vocabularies and score the links by their corpus frequency."""
    docs = read_corpus_table(spark, tables, "documents")
    count_cols = ["n_a", "n_b", "n_groups", "n_links"]
    aligned = align_tokens(
        docs.select("doc_id", "text"),
        tokenizer_a,
        tokenizer_b,
        [*count_cols, "links", "groups"],
    )
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    scored = score_links(aligned.select("doc_id", *count_cols, "links", digest))
    return scored.select("doc_id", *count_cols, "n_best", "count_sum", "groups_sha256")


def language_model_scores(
    spark: SparkSession, tables: str, model_folder: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability and perplexity under a Kneser-Ney model of the corpus, along with a
    unigram baseline in `base_score`. 20% of the documents are held out for evaluation.
    """
    docs = read_corpus_table(spark, tables, "documents")
    held_out = _in_fold(1)
    model = fit_language_model(docs.filter(~held_out), model_folder)
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Map each long word in the corpus to the much more frequent spelling it is a variant of, if any."""
    return group_variants(extract_words(read_corpus_table(spark, tables, "documents")))
