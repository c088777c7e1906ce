"""Test prefix token counts against re-encoding each prefix with the tokenizer library."""

from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fluxloom.llm import queries, step_cache, token_counts
from fluxloom.llm.prefix_counter import PrefixCounter
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_document,
    make_dataframe,
    preserves_colliding_columns,
    get_executed_plan,
    prose,
    add_colliding_columns,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

FRAGMENTS = (
    *"'re 'll 've 's 'r 'l ' e l the ing a 1 000 . ! = é ß 中 \U0001f600 <|endoftext|> <| |>".split(),
    *" \n\t\r\x1c\x85\xa0᠎ ​ 　",
)


@pytest.fixture(scope="module")
def definition(tokenizer_dir):
    return Path(tokenizer_dir, token_counts.DEFAULT_TOKENIZER).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def counter(definition):
    return PrefixCounter(definition)


@pytest.fixture(scope="module")
def count(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=600, deadline=None, derandomize=True, database=None)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6), max_size=20).map(
        "".join
    )
)
@example(text=prose(0))
@example(text="a" * 300 + "-" * 300 + " " * 300 + "\n" * 301 + "x")
def test_prefix_counts_match_tokenizer(counter, count, text):
    actual = [
        list(accumulate(memoryview(steps).cast("b"), initial=0))
        for steps in counter.steps([text, "", text])
    ]
    assert actual[0] == actual[2] == [
        count(text[:end]) for end in range(len(text) + 1)
    ] and actual[1] == [0]
    batched_steps = counter.steps([text] * (step_cache._FEW_STRETCHES + 1))
    assert set(batched_steps) == set(counter.steps([text]))


@pytest.mark.parametrize("few_stretches", [0, 5, 1000])
def test_cache_eviction_does_not_change_results(
    counter, definition, monkeypatch, few_stretches
):
    expected = counter.steps([prose(2)])
    monkeypatch.setattr(step_cache, "_FEW_STRETCHES", few_stretches)
    monkeypatch.setattr(step_cache, "_REMEMBERED_STEPS", 7)
    assert PrefixCounter(definition).steps([prose(2)]) == expected


def test_counts_document_tokens_in_single_pass(spark, tmp_path, count):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 1024,
        " a" * 1025,
        prose(1, 30_000),
        "ab" * 50_000,
        "x<|endoftext|>y",
    ]
    docs = [make_document(n or None, text) for n, text in enumerate(texts)] + [
        make_document(3, texts[3])
    ]
    counts_df = queries.token_counts(spark, write_tables(tmp_path, documents=docs))
    assert get_executed_plan(counts_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(counts_df)
    assert Counter(row[:4] for row in counts_df.collect()) == Counter(
        (doc_id, len((text or "").encode()), count(text), count(text) > 1024)
        for doc_id, text, *_ in docs
    )


def test_stored_prefix_table_supports_any_budget_without_tokenizer(
    spark, output, count
):
    text = "They're international  observers."
    spark.range(1).select(
        token_counts.prefix_table(F.lit(text)).alias("table")
    ).write.parquet(output)
    length_cols = (
        token_counts.longest_prefix_within_budget(F.col("table"), budget)["fit_chars"]
        for budget in range(7)
    )
    counts, *prefix_lengths = (
        spark.read.parquet(output)
        .select(token_counts.prefix_counts(F.col("table")), *length_cols)
        .first()
    )
    assert (
        counts == [count(text[:end]) for end in range(len(text) + 1)] != sorted(counts)
    )
    assert prefix_lengths == [
        max(end for end, n in enumerate(counts) if n <= budget) for budget in range(7)
    ]


def test_truncation_keeps_longest_prefix_within_budget(spark):
    docs = add_colliding_columns(
        make_dataframe(
            spark,
            [
                make_document(1, "They're international observers."),
                make_document(2, None),
            ],
        )
    )
    rows = token_counts.count_tokens(token_counts.truncate_to_tokens(docs, 3)).collect()
    assert [(row.text, row.n_tokens) for row in rows] == [
        ("They're international", 3),
        (None, 0),
    ]
    assert preserves_colliding_columns(rows)


def test_rejects_tokenizer_that_modifies_input(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        PrefixCounter(
            Path(tokenizer_dir, "word_bpe_49k.json").read_text(encoding="utf-8")
        )


def test_empty_input_returns_no_rows(spark):
    assert token_counts.count_tokens(make_dataframe(spark, [])).collect() == []
