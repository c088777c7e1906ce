"""Test that spaced-seed matching finds every overlap found by a brute-force alignment search."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from fluxloom.llm import decontamination, frames, queries
from fluxloom.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_document,
    make_dataframe,
    preserves_colliding_columns,
    prose,
    add_colliding_columns,
    write_tables,
)

BENCHMARK_ITEMS = [
    (0, prose(900, 40)),
    (1, prose(901, 14)),
    (2, prose(902, 9)),
    (3, prose(903, 7)),
    (None, prose(904, 30)),
]


def max_matching_words(text, item):
    """Return the maximum number of matching words in any 16-word window across all alignments."""
    doc_words, item_words = (
        re.findall(r"[^\s.!]+", (raw_text or "").lower()) for raw_text in (text, item)
    )
    matches = [
        (i, i - j)
        for i, doc_word in enumerate(doc_words)
        for j, item_word in enumerate(item_words)
        if doc_word == item_word
    ]
    return max(
        Counter(
            (i - offset, shift) for i, shift in matches for offset in range(16)
        ).values(),
        default=0,
    )


def is_contaminated(text):
    items_with_lengths = ((item, len(item.split())) for _, item in BENCHMARK_ITEMS)
    return any(
        n_words >= 5 and max_matching_words(text, item) >= min(13, n_words)
        for item, n_words in items_with_lengths
    )


def test_masks_tolerate_any_three_substitutions_per_window():
    config = OverlapConfig()
    placements = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in config.masks
        for start in range(config.window - len(mask) + 1)
    ]
    for substituted_positions in combinations(
        range(config.window), config.window - config.min_equal
    ):
        assert any(
            placement.isdisjoint(substituted_positions) for placement in placements
        )


@pytest.mark.parametrize(
    "change", [{"min_equal": 12}, {"masks": ("111111",)}, {"masks": ()}]
)
def test_rejects_config_that_can_miss_overlaps(change):
    with pytest.raises(ValueError, match="can miss"):
        OverlapConfig(**change)
    assert OverlapConfig(**change | {"masks": ("111",)})


@pytest.mark.parametrize(
    ("is_benchmark_large", "are_seeds_crowded"),
    [(False, False), (True, False), (False, True)],
)
def test_detection_matches_brute_force_on_modified_passages(
    spark, monkeypatch, is_benchmark_large, are_seeds_crowded
):
    if is_benchmark_large:
        monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 256)
    if are_seeds_crowded:
        monkeypatch.setattr(decontamination, "_CROWDED_SEED", 0)
    rng, texts = Random(3), []
    for doc_id in range(200):
        words = rng.choice(BENCHMARK_ITEMS)[1].split()[rng.choice([0, 0, 1, 20]) :]
        substitution_rate = rng.choice([0, 0.1, 0.25, 0.4])
        passage = " ".join(
            "other" if rng.random() < substitution_rate else word for word in words
        )
        texts.append(
            f"{prose(doc_id, rng.choice([0, 2, 30]))} {passage} {prose(-doc_id, rng.choice([0, 30]))}"
        )
    docs = make_dataframe(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    actual = [
        row.contaminated
        for row in sorted(
            find_contamination(
                docs, make_dataframe(spark, BENCHMARK_ITEMS, "benchmark")
            ).collect()
        )
    ]
    assert actual == list(map(is_contaminated, texts))
    assert 50 < sum(actual) < 150


def test_report_includes_item_id_and_match_position(spark, tmp_path):
    unnormalized_item = BENCHMARK_ITEMS[1][1].upper().replace(" ", "!! ")
    docs = [
        make_document(1, f"{prose(1, 40_000)} {unnormalized_item}"),
        make_document(2, " ".join(BENCHMARK_ITEMS[0][1].split()[:12])),
    ]
    tables = write_tables(
        tmp_path,
        documents=docs,
        benchmark=[*BENCHMARK_ITEMS, (7, BENCHMARK_ITEMS[1][1])],
    )
    rows = sorted(queries.benchmark_overlaps(spark, tables).collect())
    assert list(map(tuple, rows)) == [
        (1, True, 1, 40_000, 14, None),
        (2, False, None, None, None, None),
    ]


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    clean_docs = [
        make_document(1, prose(1)),
        make_document(1, prose(1)),
        *(make_document(None, text) for text in EDGE_CASE_TEXTS),
    ]
    contaminated_docs = [
        make_document(1, BENCHMARK_ITEMS[0][1]),
        make_document(None, BENCHMARK_ITEMS[4][1]),
    ] * 2
    # The edge-case texts are also benchmark items, and one of them meets the five-word minimum.
    contaminated_docs.append(
        clean_docs.pop(clean_docs.index(make_document(None, EDGE_CASE_TEXTS[5])))
    )
    benchmark = make_dataframe(
        spark,
        [*BENCHMARK_ITEMS, *BENCHMARK_ITEMS, *((9, text) for text in EDGE_CASE_TEXTS)],
        "benchmark",
    )
    rows = drop_contaminated(
        add_colliding_columns(make_dataframe(spark, clean_docs + contaminated_docs)),
        add_colliding_columns(benchmark),
    ).collect()
    assert Counter(row[:5] for row in rows) == Counter(clean_docs)
    assert preserves_colliding_columns(rows)


def test_detects_items_with_unsegmented_scripts_and_unicode_punctuation(spark):
    # These questions are synthetic test data.
    chinese = "小明有三个苹果，他又买了五个橘子，请问他现在一共有多少个水果？"
    japanese = "あかいリンゴをみっつかいました。ぜんぶでいくらですか"
    thai = "แมวสามตัวนั่งอยู่บนหลังคาบ้านของคุณยายตอนเช้า"
    contaminated_cases = [
        (0, f"今天的题目是{chinese}答案在下面"),
        (0, chinese.replace("三", "四").replace("五", "六").replace("，", "\n")),
        (1, f"もんだい{japanese}こたえ"),
        (2, f"วันนี้{thai}ครับ"),
        (3, "«" + BENCHMARK_ITEMS[2][1].replace(" ", "\xa0") + "»"),
    ]
    cases = [*contaminated_cases, (None, chinese[::-1]), (None, chinese[:12])]
    docs = make_dataframe(
        spark, [make_document(doc_id, text) for doc_id, (_, text) in enumerate(cases)]
    )
    benchmark = make_dataframe(
        spark,
        list(enumerate([chinese, japanese, thai, BENCHMARK_ITEMS[2][1]])),
        "benchmark",
    )
    rows = sorted(find_contamination(docs, benchmark).collect())
    assert [row.item_id for row in rows] == [item_id for item_id, _ in cases]


@pytest.mark.parametrize("min_item_words", [1, 5, 20])
def test_short_items_require_full_match(spark, min_item_words):
    items = {length: prose(910 + length, length) for length in range(1, 10)}
    docs = [
        make_document(length, f"zz {item} zz {item}") for length, item in items.items()
    ]
    docs += [
        make_document(-length, f"zz {item.partition(' ')[2]}")
        for length, item in items.items()
    ]
    benchmark = make_dataframe(spark, list(items.items()), "benchmark")
    for row in find_contamination(
        make_dataframe(spark, docs),
        benchmark,
        OverlapConfig(min_item_words=min_item_words),
    ).collect():
        assert (
            row.contaminated
            == (row.doc_id >= min_item_words)
            == (row.item_id == row.doc_id)
        )
        assert row.short_item_id == (
            row.doc_id if 0 < row.doc_id < min_item_words else None
        )


def test_common_prefix_does_not_cause_join_explosion(spark):
    prefix = "which of the following statements is true"
    benchmark = make_dataframe(
        spark,
        [(item_id, f"{prefix} {prose(item_id, 20)}") for item_id in range(300)],
        "benchmark",
    )
    docs = [
        make_document(doc_id, f"{prefix} {prose(1000 + doc_id, 20)}")
        for doc_id in range(300)
    ]
    # These substitutions break every seed except the one in the common prefix.
    modified_words = [
        "zz" if position in (0, 2, 3) else word
        for position, word in enumerate(prose(77, 20).split()[:9])
    ]
    docs = make_dataframe(
        spark, [*docs, make_document(-1, " ".join([prefix, *modified_words]))]
    )
    assert decontamination.find_seed_hits(docs, benchmark).count() < 300 * 300 / 100
    assert find_contamination(docs, benchmark).filter("contaminated").collect() == [
        (-1, True, 77, 0, 13, None)
    ]


def test_empty_tables(spark):
    docs = make_dataframe(spark, [make_document(1, BENCHMARK_ITEMS[0][1])])
    assert [
        row.contaminated
        for row in find_contamination(
            docs, make_dataframe(spark, [], "benchmark")
        ).collect()
    ] == [False]
    assert (
        find_contamination(
            make_dataframe(spark, []),
            make_dataframe(spark, BENCHMARK_ITEMS, "benchmark"),
        ).collect()
        == []
    )
