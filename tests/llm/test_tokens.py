"""Test token files and token counts against reference tokenizers run on unsplit texts."""

from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import vocabularies
from riskloom.llm.queries import token_counts, token_file_index
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.token_files import read_token_files, write_token_files
from riskloom.llm.vocabularies import load_vocabulary, tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus,
    make_edge_case_corpus,
    prose,
    read_sample_column,
)

BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
WORDS = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85  　▁'.,!_-sé日😀1ﬁ",
    *(
        "  ",
        "\n\n",
        "'ll",
        "the",
        " The",
        "2024",
        "<|endoftext|>",
        "<s>",
        "<0x0A>",
        "<unk>",
    ),
]


@cache
def library(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def vocabulary(name):
    return load_vocabulary(Path(name).suffix, Path(tokenizer_path(name)).read_bytes())


@pytest.mark.parametrize("name", [BYTES, PIECES, WORDS])
@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_splitting_texts_preserves_token_ids(name, texts):
    ids, sizes = vocabulary(name).encode(texts)
    actual = [token_ids.tolist() for token_ids in np.split(ids, np.cumsum(sizes)[:-1])]
    assert actual == list(map(library(name), texts))


def test_pre_token_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(vocabularies, "_MAX_REMEMBERED_BYTES", 2000)
    for text in map(prose, range(20)):
        assert vocabulary(BYTES).encode([text])[0].tolist() == library(BYTES)(text)


def test_edge_case_rows_round_trip_through_token_files(spark, tmp_path):
    output_dir = tmp_path / "token files"
    output_dir.mkdir()
    (output_dir / "part-00000000-lost.tokens").write_bytes(b"left by a lost executor")
    write_token_files(
        make_edge_case_corpus(spark), str(output_dir), tokenizer_path(BYTES), end_id=2
    )
    rows = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, *library(BYTES)(text or ""), 2) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset((row.doc_id, *row.ids) for row in rows) == to_multiset(expected)
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]

    parts = spark.read.parquet(str(output_dir / "manifest")).sort("part").collect()
    memmaps = [
        np.memmap(output_dir / f"{part.name}.tokens", part.id_type, "r")
        for part in parts
    ]
    assert len(parts) > 1 and np.concatenate(memmaps).tolist() == sum(
        (r.ids for r in rows), []
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            make_edge_case_corpus(spark),
            str(output_dir),
            tokenizer_path(BYTES),
            end_id=2,
        )


def test_heavily_duplicated_row_is_balanced_across_part_files(spark, tmp_path):
    write_token_files(
        make_corpus(spark, [(1, "a")] * 2000), str(tmp_path), tokenizer_path(BYTES), 2
    )
    sizes = [
        part.n_documents
        for part in spark.read.parquet(f"{tmp_path}/manifest").collect()
    ]
    assert sum(sizes) == 2000 and max(sizes) < 700


def test_large_token_ids_use_four_bytes(spark, tmp_path):
    write_token_files(
        make_corpus(spark, [(1, "a")]), str(tmp_path), tokenizer_path(BYTES), 70_000
    )
    assert read_token_files(spark, str(tmp_path)).first().ids == [
        *library(BYTES)("a"),
        70_000,
    ]


def test_handles_empty_corpus(spark, tmp_path):
    write_token_files(
        make_corpus(spark, []), str(tmp_path), tokenizer_path(BYTES), end_id=2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert count_tokens(make_corpus(spark, []), tokenizer_path(PIECES)).collect() == []


@pytest.mark.parametrize(
    ("name", "n_common"), [(PIECES, 0), (PIECES, 100), (BYTES, 100)]
)
def test_edge_case_token_counts_are_independent_of_broadcast_size(
    spark, name, n_common
):
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(text.encode()), len(library(name)(text))) for doc_id, text in texts
    ]
    assert to_multiset(
        count_tokens(make_edge_case_corpus(spark), tokenizer_path(name), n_common)
    ) == to_multiset(expected)


def test_sample_token_files(spark, samples):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_sample_column(samples, "documents", "text").items()
    ):
        ids = [*library(BYTES)(text), 2]
        expected.append((doc_id, start, len(ids), brute_force.ids_crc32(ids)))
        start += len(ids)
    assert to_multiset(token_file_index(spark, samples)) == to_multiset(expected)


def test_sample_token_counts(spark, samples):
    texts = read_sample_column(samples, "documents", "text")
    counts = {doc_id: len(library(PIECES)(text)) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 4096)
        for doc_id, n in counts.items()
    ]
    assert to_multiset(token_counts(spark, samples)) == to_multiset(expected)
