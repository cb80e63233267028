"""Tests for the transducer, and for BPE encoding and decoding against the tokenizers library."""

import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from softbins.llm.bpe import BpeMerger, compile_codec
from softbins.llm.tasks import local_file_path
from softbins.llm.transducer import Transducer, compile_transducer
from softbins.llm.vocabulary import Encoder, Vocabulary, read_vocabulary
from tests.comparing import collect_sorted_rows
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    create_df,
    make_edge_case_documents,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    "It's we'LL ''s !'t 12.5% a_b",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> </w>",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ J̌ é ́ ẞ ﬁ",
    "日本語のテキスト。한국어 한 😀👩‍👩‍👧 ½ ٣",
    "a\x00b\x1cc\x85d\xa0e f　g﻿h᠎i",
    "a" * 30_001,
    "".join(random.Random(0).choices("abcdefgh", k=50_000)),
]


def build_transducer(tmp_path, lexicon):
    (tmp_path / "lexicon").write_bytes(compile_transducer(lexicon))
    return Transducer(tmp_path / "lexicon")


WORD_STRATEGY = st.text("abé", min_size=1, max_size=5).map(str.encode)


@settings(deadline=None)
@given(
    st.dictionaries(WORD_STRATEGY, st.lists(st.integers(0, 2), max_size=4)),
    st.lists(WORD_STRATEGY),
)
def test_transducer_accepts_exactly_its_lexicon(tmp_path_factory, lexicon, extra_words):
    words = [*extra_words, *lexicon]
    actual = build_transducer(tmp_path_factory.mktemp("transducer"), lexicon).look_up(
        words
    )
    assert actual == [
        np.int32(lexicon[word]).tobytes() if word in lexicon else None for word in words
    ]


def test_transducer_deduplicates_suffixes(tmp_path):
    suffixes = {b"alking": [7], b"alked": [8]}
    lexicon = {
        prefix + suffix: [prefix[0], *ids]
        for prefix in (b"t", b"w", b"b")
        for suffix, ids in suffixes.items()
    }
    # Arcs for the three first letters, "alk", "ing" and "ed", plus one end-of-word arc.
    assert build_transducer(tmp_path, lexicon).n_arcs == 3 + 3 + 3 + 2 + 1


@pytest.fixture(scope="module")
def encoder():
    vocabulary = Vocabulary(read_vocabulary())
    merge = BpeMerger(vocabulary)
    return Encoder(
        vocabulary, lambda words: [np.int32(merge(word)).tobytes() for word in words]
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text() | st.text("aAsSt' \n.1é<|>"), min_size=1, max_size=8))
def test_encoding_matches_tokenizers_on_arbitrary_text(encoder, tokenizer, texts):
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_encoding_matches_tokenizers_on_latin_characters(encoder, tokenizer):
    texts = [f"{c} a{c}B 1{c}2 .{c}! '{c} {c}{c}" for c in map(chr, range(0x250))]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize(
    "file, max_words",
    [
        ("word_bpe_49k.json", 2**17),
        ("word_bpe_49k.json", 0),
        ("byte_bpe_50k.json", 300),
    ],
)
def test_round_trip_matches_tokenizers_on_edge_cases(spark, file, max_words):
    path = str(Path(os.environ["TOKENIZER_DIR"], file))
    rows = make_edge_case_documents() + [(None, text, None) for text in EDGE_CASE_TEXTS]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA)
    ).withColumn("ids", lit("old"))
    codec = compile_codec(docs_df, path, max_words=max_words)
    reference_tokenizer = Tokenizer.from_file(path)
    assert bool(max_words) <= codec.n_words <= max_words
    round_trip_df = codec.decode(codec.encode(docs_df)).unionByName(
        codec.round_trip(docs_df)
    )
    results = round_trip_df.select("text", "ids", "decoded").toArrow().to_pylist()
    assert len(results) == 2 * len(rows)
    for result in results:
        assert (
            result["ids"]
            == reference_tokenizer.encode(
                result["text"] or "", add_special_tokens=False
            ).ids
        )
        assert result["decoded"] == reference_tokenizer.decode(
            result["ids"], skip_special_tokens=False
        )


def test_lexicon_contains_most_frequent_words_across_partitions(spark):
    docs_df = create_df(
        spark,
        [(f"Often, often {'sometimes' * (n % 2)} rare{'r' * n}",) for n in range(9)],
        "text string",
    )
    lexicon = Transducer(
        local_file_path(compile_codec(docs_df, max_words=2).lexicon_file)
    )
    assert [
        ids is not None
        for ids in lexicon.look_up([b"often", b",", b"sometimes", b"rare"])
    ] == [1, 1, 0, 0]


def test_readable_decoding_skips_invalid_ids(spark, tokenizer):
    ids = tokenizer.encode("Grüße, 世界", add_special_tokens=False).ids
    ids_df = create_df(
        spark,
        enumerate([ids, [None, -1, *ids, 10**6], [], None]),
        "id int, ids array<int>",
    )
    decoded_df = compile_codec(create_df(spark, [], DOCUMENTS_SCHEMA)).decode(
        ids_df, readable=True
    )
    assert [text for _, text in collect_sorted_rows(decoded_df, "id", "decoded")] == [
        "grüße , 世界 ",
        "grüße , 世界 ",
        "",
        "",
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = create_df(spark, [], DOCUMENTS_SCHEMA)
    codec = compile_codec(docs_df)
    assert codec.encode(docs_df).collect() == codec.round_trip(docs_df).collect() == []


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(
            json.dumps(json.loads(read_vocabulary()) | {"pre_tokenizer": None}).encode()
        )
