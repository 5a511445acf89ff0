"""Tests the streaming BPE encoder and decoder against the tokenizers library and a naive reference implementation."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from clausemill.llm import jobs
from clausemill.llm.bpe import (
    StreamDecoder,
    StreamEncoder,
    decode,
    encode,
    compute_lookahead,
)
from clausemill.llm.vocabularies import BpeVocabulary, read_bpe, vocabulary_path
from clausemill.sources.tables import constant_table
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"are's \n\t1!=é\x85\xa0\x1c　😀",
    "the",
    "'ll",
    "'ve",
    "  ",
    "日本",
    "\U000105c0",
    "<|endoftext|>",
    "<|",
]


def generate_random_texts(count):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(count)]
    long_words = [
        "a" * 5001,
        "".join(rng.choices("abcdefg", k=4000)),
        " " * 3000 + "x",
        "!" * 2000 + "'s",
        "語" * 900,
    ]
    return texts + long_words


def make_vocabulary(pairs):
    tokens = [bytes([byte]) for byte in range(256)]
    merges = []
    for left, right in pairs:
        merges.append((tokens.index(left), tokens.index(right), len(tokens)))
        tokens.append(left + right)
    return BpeVocabulary(tokens, merges)


def reference_bpe_merge(vocabulary, word):
    ids = list(word)
    for left, right, merged in vocabulary.merges:
        for i in range(len(ids)):
            if ids[i : i + 2] == [left, right]:
                ids[i : i + 2] = [merged]
    return ids


def test_batch_encoding_matches_reference_tokenizer(vocabulary, true_ids):
    texts = generate_random_texts(3000)
    ids, offsets = StreamEncoder(vocabulary).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(true_ids, texts)
    )


def test_chunked_encoding_matches_reference_tokenizer_in_constant_memory(
    vocabulary, true_ids
):
    encoder = StreamEncoder(vocabulary)
    rng = random.Random(2)
    for text in generate_random_texts(60):
        remaining, ids = text.encode(), []
        while remaining:
            chunk_size = rng.randint(1, 5 if len(text) < 500 else 400)
            ids += encoder.feed(remaining[:chunk_size]).tolist()
            remaining = remaining[chunk_size:]
            assert (
                encoder.held_bytes
                <= encoder.lookahead + max(map(len, vocabulary.tokens)) + 32
            )
        assert ids + encoder.finish().tolist() == true_ids(text)


def test_lookahead_covers_cascading_merges():
    letters = [bytes([byte]) for byte in b"abcdefghijklmnop"]
    cascading_vocab = make_vocabulary(
        reversed(list(zip(letters, letters[1:], strict=False)))
    )
    word = b"".join(letters)
    assert (
        reference_bpe_merge(cascading_vocab, word)[0]
        != reference_bpe_merge(cascading_vocab, word[:-1])[0]
    )
    assert compute_lookahead(cascading_vocab) == len(word) - 1


@pytest.mark.parametrize("seed", range(12))
def test_streaming_matches_reference_merge_for_random_vocabularies(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b", b"c"]
    pairs = []
    while len(pairs) < 3 + 2 * seed:
        if b"".join(pair := rng.choices(tokens[:9], k=2)) not in tokens:
            pairs.append(pair)
            tokens.append(b"".join(pair))
    toy_vocab = make_vocabulary(pairs)
    word = bytes(rng.choices(b"abc", k=200))
    encoder = StreamEncoder(toy_vocab)
    emitted_ids = [
        token_id for byte in word for token_id in encoder.feed(bytes([byte])).tolist()
    ]
    assert (
        emitted_ids
        and emitted_ids + encoder.finish().tolist()
        == reference_bpe_merge(toy_vocab, word)
    )


def test_rejects_non_byte_level_tokenizers_and_out_of_order_merges(spark):
    with pytest.raises(ValueError, match="byte-level"):
        read_bpe(spark, vocabulary_path("word_bpe_49k.json"))
    toy_vocab = make_vocabulary([(b"a", b"b"), (b"ab", b"c")])
    with pytest.raises(ValueError, match="out of order"):
        compute_lookahead(BpeVocabulary(toy_vocab.tokens, toy_vocab.merges[::-1]))


def test_incremental_decoding_of_invalid_utf8_matches_reference_tokenizer(
    vocabulary, tokenizer
):
    decoder = StreamDecoder(vocabulary)
    rng = np.random.default_rng(3)
    for ids in rng.integers(90, 190, (400, 8)):
        text = (
            "".join(decoder.feed(ids[i : i + 1]) for i in range(len(ids)))
            + decoder.finish()
        )
        assert text == tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def test_edge_case_documents_round_trip(spark, vocabulary, true_ids):
    docs = documents(
        spark, [*EDGE_CASE_DOCUMENTS, (1, "a<|endoftext|>'s")], clashing=True
    )
    result = decode(encode(docs, vocabulary), vocabulary).toArrow()
    rows = collect_sorted_rows(result, "text", "ids", "decoded")
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) + 1
    assert all(
        (ids, decoded) == (true_ids(text), text or "") for text, ids, decoded in rows
    )
    assert_extra_columns_preserved(result, "ids", "decoded")
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).collect() == []


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    ids_df = constant_table(
        spark, [(None,), ([],), ([64, None, -1, 10**6, 65],)], "ids array<int>"
    )
    assert collect_sorted_rows(decode(ids_df, vocabulary), "decoded") == [
        ("",),
        ("",),
        ("ab",),
    ]


def test_invalid_bytes_are_read_as_replacement_characters(spark, vocabulary):
    # Synthetic text that is deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT string(unhex('61FF62')) AS text")
    assert collect_sorted_rows(
        decode(encode(invalid_df, vocabulary), vocabulary).select("decoded")
    ) == [("a�b",)]


def test_round_trip_job_hashes_ids_and_decoded_text(
    spark, sample_dir, tokenizer, true_ids
):
    def compute_count_and_hashes(ids):
        texts = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(sha256(text.encode()).hexdigest() for text in texts)

    rows = collect_sorted_rows(
        jobs.read_input(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(jobs.token_round_trip(spark, sample_dir)) == [
        (doc_id, *compute_count_and_hashes(true_ids(text))) for doc_id, text in rows
    ]
