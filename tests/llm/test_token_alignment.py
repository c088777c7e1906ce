"""Compare token alignment with a reference that uses the tokenizer libraries on full texts and enumerates all groups and links."""

import hashlib
import re
from collections import Counter
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fluxloom.llm import queries, token_alignment
from fluxloom.llm.lockstep import Alignment, Tokens, id_labels, merge
from fluxloom.llm.token_alignment import (
    RESULT_TYPES,
    align_tokens,
    pair_counts,
    score_links,
)
from fluxloom.llm.tokenizer_pair import DEFAULT_FILES, read_definitions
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

# Synthetic test data.
TEXTS = [
    *EDGE_CASE_TEXTS,
    " ",
    "ends in a space ",
    "  two  spaces\xa0 and　 more \n x\r\n",
    "it's <|endoftext|> <s> </s> <unk> <0x41> 1234567",
    "a mark▁of space",
    "日本語のテキスト、空白なし。" * 40,
    "Привет, мир é ü " * 5,
    "a" * 3000,
    "=" * 999 + "-" * 1000,
    *(prose(seed, 80) for seed in (1, 1, 2, 3)),
    prose(4, 4000),
]


@pytest.fixture(scope="module")
def plain_alignment(tokenizer_dir):
    a = Tokenizer.from_file(f"{tokenizer_dir}/{DEFAULT_FILES[0]}")
    b = SentencePieceProcessor(model_file=f"{tokenizer_dir}/{DEFAULT_FILES[1]}")
    a.encode_special_tokens = True

    def piece_to_bytes(piece):
        return (
            bytes([int(piece[3:5], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    def align(text):
        a_ids, b_ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(
            text or ""
        )
        if (
            not text
            or b"".join(piece_to_bytes(b.id_to_piece(token)) for token in b_ids)
            != f" {text}".encode()
        ):
            a_ids, b_ids = [], []
        a_ends = {
            end: n
            for n, end in enumerate(
                accumulate(len(a.id_to_token(token)) for token in a_ids), 1
            )
        }
        b_ends = {
            end: n
            for n, end in enumerate(
                accumulate(len(piece_to_bytes(b.id_to_piece(t))) for t in b_ids), 1
            )
        }
        boundaries = [
            (a_ends[end], b_ends[end], end) for end in a_ends if end in b_ends
        ]
        groups = [
            (a_ids[start[0] : end[0]], b_ids[start[1] : end[1]])
            for start, end in pairwise([(0, 0), *boundaries])
        ]
        links = Counter(pair for group in groups for pair in product(*group))
        return {
            "n_a": len(a_ids),
            "n_b": len(b_ids),
            "n_groups": len(groups),
            "n_links": links.total(),
            "a_ids": a_ids,
            "b_ids": b_ids,
            "cuts": [
                dict(zip(("n_a", "n_b", "n_bytes"), boundary))
                for boundary in boundaries
            ],
            "links": [
                {"a_id": a_id, "b_id": b_id, "n": n}
                for (a_id, b_id), n in sorted(links.items())
            ],
            "groups": ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            ),
        }

    return align


@pytest.fixture(scope="module")
def aligner(tokenizer_dir):
    return token_alignment._Aligner(*read_definitions(None, None))


def reference_scores(alignments):
    counts = Counter(
        (link["a_id"], link["b_id"])
        for alignment in alignments
        for link in alignment["links"]
    )
    max_counts = {a_id: count for (a_id, _), count in reversed(counts.most_common())}
    for alignment in alignments:
        link_stats = [
            (link["n"], counts[link["a_id"], link["b_id"]], max_counts[link["a_id"]])
            for link in alignment["links"]
        ]
        yield sum(n for n, count, max_count in link_stats if count == max_count), sum(
            n * count for n, count, _ in link_stats
        )


def test_all_result_columns_match_full_text_reference(
    spark, plain_alignment, monkeypatch
):
    monkeypatch.setattr(token_alignment, "_ENCODED_BYTES", 3000)
    monkeypatch.setattr(token_alignment, "_ALIGNED_BYTES", 500)
    aligned_df = align_tokens(
        add_colliding_columns(
            make_dataframe(
                spark, [make_document(None, text) for text in TEXTS]
            ).coalesce(1)
        )
    )
    rows = aligned_df.toArrow().to_pylist()
    assert [{name: row[name] for name in RESULT_TYPES} for row in rows] == list(
        map(plain_alignment, TEXTS)
    )
    assert preserves_colliding_columns(rows) and "Exchange" not in get_executed_plan(
        aligned_df
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text("ab's é1.  \n\r\t\x85\xa0 　▁ж語\U0001f600", max_size=30),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(aligner, plain_alignment, texts):
    (alignment,) = aligner.align(pa.array([text.encode() for text in texts]))
    assert alignment.groups().to_pylist() == [
        plain_alignment(text)["groups"] for text in texts
    ]


def test_invalid_utf8_produces_no_tokens(aligner):
    (alignment,) = aligner.align(pa.array([b"fine", b"made up \xff damage", b"fine"]))
    assert alignment.n_groups().tolist() == [1, 0, 1]


def test_counts_links_in_large_group_without_materializing_them():
    def make_tokens(widths):
        return Tokens(
            np.array(widths, np.int32), np.cumsum(widths), np.array([0, len(widths)])
        )

    a = make_tokens([2] * 20_001)
    b = make_tokens([1, *[2] * 19_999, 1, 2])
    alignment = Alignment(a, b, merge(a, b), id_labels(3))
    assert (alignment.n_groups(), alignment.n_links()) == ([2], [20_000 * 20_001 + 1])
    assert [link["n"] for link in alignment.links().to_pylist()[0]] == [
        20_000 * 2,
        20_000 * 19_999 + 1,
    ]


def test_job_matches_brute_force_link_counts(spark, tmp_path, plain_alignment):
    tables = write_tables(
        tmp_path,
        documents=[make_document(doc_id, text) for doc_id, text in enumerate(TEXTS)],
    )
    alignments = list(map(plain_alignment, TEXTS))
    digests = (
        alignment["groups"] and hashlib.sha256(alignment["groups"].encode()).hexdigest()
        for alignment in alignments
    )
    assert sorted(queries.token_alignment(spark, tables).collect()) == [
        (doc_id, *list(alignment.values())[:4], *scores, digest)
        for doc_id, (alignment, scores, digest) in enumerate(
            zip(alignments, reference_scores(alignments), digests)
        )
    ]


@pytest.mark.parametrize("broadcast_pairs", [0, 300])
def test_scores_match_reference_when_pairs_exceed_broadcast_limit(
    spark, plain_alignment, broadcast_pairs
):
    docs = add_colliding_columns(
        make_dataframe(spark, [make_document(7, text) for text in TEXTS])
    )
    rows = score_links(align_tokens(docs, results=["links"]), broadcast_pairs).collect()
    expected = zip(TEXTS, reference_scores(list(map(plain_alignment, TEXTS))))
    assert Counter((row.text, (row.n_best, row.count_sum)) for row in rows) == Counter(
        expected
    )
    assert preserves_colliding_columns(rows)


def test_tied_pairs_are_all_marked_best(spark):
    links = [([(1, 5, 9), (1, 6, 1), (1, 7, 99)],), ([(1, 5, 1), (1, 6, 1)],), (None,)]
    counts = pair_counts(spark.createDataFrame(links, f"links {RESULT_TYPES['links']}"))
    assert sorted(counts.collect()) == [
        (1, 5, 2, True),
        (1, 6, 2, True),
        (1, 7, 1, False),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path, tokenizer_dir):
    assert (
        queries.token_alignment(spark, write_tables(tmp_path, documents=[])).collect()
        == []
    )
