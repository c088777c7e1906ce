"""Spelling variant detection: map each rare word in a corpus to a much more frequent word at edit distance 1.

Only distinct words are compared (`part_enum`), so a frequent word costs no more than a rare one. Uses no Python UDFs.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxloom.llm.frames import (
    broadcast_or_salted_join,
    document_key,
    fits_broadcast,
    salted_join,
    pack_rows,
    unpack_rows,
)
from fluxloom.llm.part_enum import PartEnumConfig, find_near_pairs
from fluxloom.session import checkpoint


@dataclass(frozen=True)
class SpellingConfig:
    """Configuration for word extraction and variant matching."""

    letters: str = r"A-Za-zÀ-ÿ"
    """Word characters, as the contents of a regex character class."""
    min_length: int = 7
    """Minimum word length. Shorter words are one edit away from too many unrelated words."""
    min_count: int = 2
    min_ratio: int = 10
    """Minimum frequency ratio of a preferred spelling (`form`) to its variant."""
    search: PartEnumConfig = PartEnumConfig()

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.min_ratio <= 1:
            raise ValueError(
                "words need a letter, and a form must be more frequent than its variants"
            )

    @property
    def pattern(self) -> Column:
        """Regex matching at least `min_length` consecutive letters."""
        return F.lit(f"[{self.letters}]{{{self.min_length},}}")


def _ascii_lower(token: Column) -> Column:
    """Lowercase only A-Z, using the much faster `lower` when the token is pure ASCII."""
    fast_path = F.when(F.length(token) == F.octet_length(token), F.lower(token))
    return fast_path.otherwise(F.translate(token, ascii_uppercase, ascii_lowercase))


def extract_words(
    docs: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return `doc_id` and `word` for each maximal sequence of at least `min_length` letters, lowercasing only A-Z.

    Long texts are not truncated, and null or empty texts produce no words. Null ids are preserved, duplicate rows
    each produce their own words, and other columns are ignored.
    """
    tokens = docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all("text", config.pattern, 0)).alias("run"),
    )
    return tokens.select("doc_id", _ascii_lower(F.col("run")).alias("word"))


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Resolve chains of (word, root) parent links by pointer jumping, doubling the distance covered on each pass."""
    while True:
        joined = salted_join(
            parents, parents.toDF("root", "further"), "root", salt_by="word"
        )
        updated = checkpoint(
            joined.select(
                "word", F.coalesce("further", "root").alias("root"), "further"
            )
        )
        parents = updated.drop("further")
        if updated.filter("further IS NOT NULL").isEmpty():
            return parents


def group_variants(
    occurrences: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Group `word` occurrences into spelling variants, with one row per word that meets `min_length` and `min_count`.

    `n` is the word's count and `n_near` is the number of words at edit distance 1. `form` is the most frequent of
    those, with ties broken by code-point order, provided its count `form_n` is at least `min_ratio` times `n`;
    otherwise both are null. `root` identifies the group: the end of the chain of forms, or the word itself.

    Null words are dropped, and there is no maximum word length. Other columns are ignored, and empty input produces
    empty output.
    """
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    words = checkpoint(
        counts.filter(
            (F.col("n") >= config.min_count) & (F.length("word") >= config.min_length)
        )
    )
    # Join fan-out is bounded: a word has at most a few neighbours per position and letter of the alphabet.
    pairs = find_near_pairs(words, config.search).join(
        words.toDF("other", "other_n"), "other"
    )
    best_match = F.min(
        F.struct((-F.col("other_n")).alias("rank"), "other", "other_n")
    ).alias("best")
    word_stats = words.join(
        pairs.groupBy("word").agg(F.count("*").alias("n_near"), best_match),
        "word",
        "left",
    )
    form = F.when(F.col("best.other_n") >= config.min_ratio * F.col("n"), F.col("best"))
    with_forms = checkpoint(
        word_stats.withColumns({"form": form["other"], "form_n": form["other_n"]}).drop(
            "best"
        )
    )
    roots = _resolve_roots(
        with_forms.filter("form IS NOT NULL").select(
            "word", F.col("form").alias("root")
        )
    )
    with_roots = with_forms.join(roots, "word", "left").fillna(0, ["n_near"])
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _match_case(root: Column, token: Column) -> Column:
    """Uppercase or capitalise `root` to match the casing of `token`. Only ASCII letters are treated as cased."""
    uppercased = F.translate(root, ascii_lowercase, ascii_uppercase)
    capitalised = F.concat(F.left(uppercased, F.lit(1)), F.substr(root, F.lit(2)))
    is_uppercase = token.rlike("[A-Z]") & ~token.rlike("[a-z]")
    return (
        F.when(is_uppercase, uppercased)
        .when(token.rlike("^[A-Z]"), capitalised)
        .otherwise(root)
    )


def _apply_edits(text: Column, edits: Column, config: SpellingConfig) -> Column:
    """Replace the token targeted by each of the sorted `edits` with its `root`, in time linear in the text length."""

    def pad_with_nulls(edit: Column, index: Column) -> Column:
        n_unchanged = edit["at"] - F.coalesce(
            F.get(edits, index - 1)["at"] + 1, F.lit(0)
        )
        return F.array_append(
            F.array_repeat(F.lit(None).cast("string"), n_unchanged), edit["root"]
        )

    roots = F.flatten(F.transform(edits, pad_with_nulls))
    tokens = F.regexp_extract_all(text, config.pattern, 0)
    words = F.zip_with(roots, tokens, lambda root, token: F.coalesce(root, token))
    segments = F.zip_with(
        F.split(text, config.pattern),
        words,
        lambda sep, word: F.concat_ws("", sep, word),
    )
    return F.array_join(segments, "")


def normalize_spelling(
    docs: DataFrame, groups: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Replace every variant in `docs` (doc_id, text) with its root, and count the replacements in `n_respelt`.

    `groups` holds rows from `group_variants` and must be unique on `word`. A rare word can be treated as a variant
    even if it is spelled correctly, so exclude any words that must not change.

    Casing and the rest of the text are preserved, as are null and empty texts, null ids and duplicate rows. Other
    columns pass through unless they share a name with an output column. Empty input produces empty output. Texts are
    shuffled only if the edits are too large to broadcast.
    """
    variants = checkpoint(groups.filter("word != root").select("word", "root"))
    rows = pack_rows(docs, key=document_key(), text=F.col("text"))
    token = F.col("run")
    text = F.col("text")
    tokens = rows.select(
        "key",
        F.posexplode(F.regexp_extract_all(text, config.pattern, 0)).alias("at", "run"),
    )
    matches = broadcast_or_salted_join(
        tokens.withColumn("word", _ascii_lower(token)),
        variants,
        "word",
        salt_by=F.struct("key", "at"),
        how="inner",
    )
    edit = F.struct("at", _match_case(F.col("root"), token).alias("root"))
    edits = checkpoint(
        matches.groupBy("key").agg(F.sort_array(F.collect_set(edit)).alias("edits"))
    )
    output_cols = {
        "text": F.when(F.isnull("edits"), text).otherwise(
            _apply_edits(text, F.col("edits"), config)
        ),
        "n_respelt": F.coalesce(F.array_size("edits"), F.lit(0)).cast("long"),
    }
    joined = rows.join(
        F.broadcast(edits) if fits_broadcast(edits) else edits, "key", "left"
    )
    return unpack_rows(joined.withColumns(output_cols), *output_cols)
