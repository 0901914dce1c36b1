import hashlib
import random
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame, read_raw_rows, collect_tuples
from tillhouse.llm.bpe import (
    BytePairTokenizer,
    decode,
    decode_stream,
    encode,
    sufficient_lookahead,
)
from tillhouse.llm.queries import token_digests

FRAGMENTS = [
    *"<|endoftext|> <|ENDOFTEXT|> <|startoftext|> 's 'LL ΟΔΟΣ e\u0301 </w>".split(),
    " ",
    "  ",
    "\n",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = tokenizer_path(request.param)
    return BytePairTokenizer(path), Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(tokenizer_pair, texts):
    tokenizer, reference = tokenizer_pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.encode_all(pa.array(texts))
    assert [
        text
        for text, actual_ids, expected_ids in zip(texts, ids.to_pylist(), expected)
        if actual_ids != expected_ids
    ][:3] == []
    assert tokenizer.decode_all(ids) == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_lookahead_follows_merge_chains_of_increasing_rank():
    assert sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3
    assert sufficient_lookahead([("a", "b"), ("b", "c"), ("c", "d")]) == 1


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text(max_size=6) | st.sampled_from(FRAGMENTS), max_size=12).map("".join)
)
def test_arbitrary_text_tokenization_matches_reference(both, text):
    assert_matches_reference_tokenizer(both, [text])


def test_unicode_classification_and_normalization_match_reference(both):
    code_points = [*range(0x3400), *range(0xA000, 0xAC80), *range(0xF900, 0x1F700, 7)]
    assert_matches_reference_tokenizer(
        both, [f"a{c}b 1{c}! {c}\u0323\u0301 {c}" for c in map(chr, code_points)]
    )


def test_streaming_long_words_and_texts_matches_reference(both):
    rng = random.Random(1)
    alphabets = [
        "a",
        "ab",
        "-=.",
        "etaoins",
        string.ascii_lowercase,
        "漢字かな",
        "a \n",
        " ",
    ]
    assert_matches_reference_tokenizer(
        both, ["".join(rng.choices(alphabet, k=9000)) for alphabet in alphabets]
    )


def test_emitted_tokens_are_independent_of_input_beyond_window(both):
    transducer = both[0].transducer
    word = generate_text(1, 400, "bb").replace(" ", "").encode()
    first_tokens = {
        next(transducer.stream(word[: transducer.window] + suffix))
        for suffix in (b"a", b"ing", word)
    }
    assert len(first_tokens) == 1 and transducer.window < 500


def test_decode_stream_buffers_characters_split_across_chunks():
    chunks = [bytes([byte]) for byte in "é🙂".encode() + b"\xf0"]
    assert [*decode_stream(chunks)] == ["", "é", "", "", "", "🙂", "", "\ufffd"]


def test_decoding_arbitrary_ids_matches_reference(both):
    tokenizer, reference = both
    id_sequences = [
        random.Random(seed).choices([*range(300), 49407, 60000], k=40)
        for seed in range(200)
    ]
    assert tokenizer.decode_all(pa.array(id_sequences)) == reference.decode_batch(
        id_sequences, skip_special_tokens=False
    )


def test_sample_digests_match_reference(spark, sample):
    reference = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    docs = read_raw_rows(sample, "documents")
    expected = []
    for doc, encoding in zip(
        docs,
        reference.encode_batch([doc["text"] for doc in docs], add_special_tokens=False),
    ):
        texts = " ".join(map(str, encoding.ids)), reference.decode(
            encoding.ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc["doc_id"],
                len(encoding),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert_rows_equal(token_digests(spark, sample), expected)


def test_edge_case_rows_round_trip(spark):
    tokenizer = BytePairTokenizer(tokenizer_path("byte_bpe_50k.json"))
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000, "cc")]),
        (9, "twice"),
        (9, "twice"),
    ]
    encoded_df = encode(
        with_conflicting_columns(documents(spark, rows), "ids"),
        tokenizer,
        keep=["doc_id", "ids"],
    )
    assert collect_tuples(decode(encoded_df, tokenizer)) == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    invalid_ids_df = frame(
        spark, "doc_id long, ids array<int>", [(1, None), (2, [64, None, -5, 65])]
    )
    assert collect_tuples(decode(invalid_ids_df, tokenizer)) == [(1, ""), (2, "ab")]
    assert decode(encode(documents(spark, []), tokenizer), tokenizer).count() == 0
