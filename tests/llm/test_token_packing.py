import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, normalizers

from dealscope.llm.best_fit_packing import best_fit_decreasing, packed_rows
from dealscope.llm.binary_packing import binary_pieces, piece_lengths, write_buckets
from dealscope.llm.token_counts import Counter, Vocabulary, document_token_counts, token_counts
from dealscope.llm.token_ids import Encoder, tokenizer_path
from tests.llm.rows import documents, prose

# Made up to hold odd white space, signs, scripts and a special token's name.
ODD = [
    "a   b\x1cc  d <|endoftext|>x\n\n  é ", "   ", "", None, "\n", "x\xa0  y.\x1c z 日本語 🙂🙂 don't 'll", "a" * 3000,
    "▁ ▁▁x  ▁", "tab\t\tand\r\nline", prose(1), prose(1), prose(2, 5000),
]


@pytest.mark.parametrize("block", [1, 50, 1 << 20])
def test_ids_in_blocks_equal_whole_text_ids(block):
    encoder, whole = Encoder(tokenizer_path(), block), Tokenizer.from_file(tokenizer_path())
    for text in ODD:
        expected = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        Encoder(tokenizer_path(name="word_bpe_49k.json"))


@pytest.mark.parametrize("tokens", [1, 2, 3, 1023, 1024, 1025, 5000])
def test_piece_lengths_are_powers_of_two_that_sum_up(tokens):
    lengths = piece_lengths(tokens, 1024)
    assert sum(lengths) == tokens and all(n & (n - 1) == 0 and n <= 1024 for n in lengths)
    assert lengths == sorted(lengths, reverse=True)


def test_pieces_rebuild_every_document(spark, tmp_path):
    docs = documents(spark, ODD)
    pieces = binary_pieces(docs, tokenizer_path(), longest=64)
    rows = sorted(pieces.collect(), key=lambda r: (r.doc_id, r.start))
    assert len({r.sequence_id for r in rows}) == len(rows)
    found = defaultdict(bytes)
    for r in rows:
        assert r.start * 4 == len(found[r.doc_id]) and len(r.ids) == 4 * r.length
        found[r.doc_id] += r.ids
    encoder = Encoder(tokenizer_path())
    assert found == {i: encoder.encode(text) + bytes(4) for i, text in enumerate(ODD)}
    write_buckets(pieces, str(tmp_path / "buckets"))
    assert {p for p in os.listdir(tmp_path / "buckets") if "=" in p} == {f"length={r.length}" for r in rows}


def test_longest_piece_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError):
        binary_pieces(documents(spark, []), tokenizer_path(), longest=100)


def test_best_fit_decreasing_equals_a_plain_search():
    lengths = np.random.default_rng(3).integers(1, 65, 500).tolist()
    room, expected = [], []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [r for r in room if r >= lengths[i]]
        if fits:
            room.remove(min(fits))
            room.append(min(fits) - lengths[i])
        else:
            room.append(64 - lengths[i])
    rows = best_fit_decreasing(lengths, 64)
    assert sorted(i for row in rows for i in row) == list(range(500))
    assert sorted(64 - sum(lengths[i] for i in row) for row in rows) == sorted(room)


def test_packed_rows_round_trip(spark):
    rows = packed_rows(documents(spark, ODD), tokenizer_path(), capacity=100, buffer_tokens=3000).collect()
    found = defaultdict(dict)
    for r in rows:
        ids, positions = np.frombuffer(r.ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == len(positions) == 100 and r.cu_seqlens[-1] == r.tokens
        for doc, start, a, b in zip(r.doc_ids, r.starts, r.cu_seqlens, r.cu_seqlens[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            found[doc][start] = ids[a:b].tolist()
    encoder = Encoder(tokenizer_path())
    for i, text in enumerate(ODD):
        joined = [x for start in sorted(found[i]) for x in found[i][start]]
        assert joined == np.frombuffer(encoder.encode(text), "<u4").tolist() + [50256]


def unigram(pieces, bytes_for_unknown):
    """The tokenizer library's own unigram model over the same pieces."""
    low = min(score for _, score in pieces)
    extra = [(f"<0x{i:02X}>", low) for i in range(256)] if bytes_for_unknown else []
    model = Tokenizer(models.Unigram([("<unk>", low), *extra, *pieces], 0, bytes_for_unknown))
    model.normalizer = normalizers.Sequence([normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")])
    return model


TIES = [("▁", -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("aba", -3.0), ("▁a", -2.0), ("abab", -4.0)]


@pytest.mark.parametrize("bytes_for_unknown", [True, False])
def test_counts_equal_the_unigram_tokenizer_with_ties(bytes_for_unknown):
    texts = ["abab", "ababab ba", "a  b", "xab", "xyab é🙂", "ab ab x y", "baab" * 20]
    crossing = [*TIES, ("b▁a", -2.5)]
    for pieces in (TIES, crossing):
        model, counter = unigram(pieces, bytes_for_unknown), Counter(Vocabulary(pieces, bytes_for_unknown))
        assert [counter.count(t) for t in texts] == [len(model.encode(t).ids) for t in texts]


def test_document_counts_by_a_model_file(spark):
    vocabulary = Vocabulary.from_sentencepiece(tokenizer_path(name="piece_bpe_32k.model"))
    found = {r.doc_id: r.tokens for r in token_counts(documents(spark, ODD), vocabulary).collect()}
    model = unigram(vocabulary.pieces, True)
    assert found == {i: len(model.encode(t).ids) if t else 0 for i, t in enumerate(ODD)}


def test_document_counts_are_those_of_the_model(spark, tmp_path):
    pq.write_table(pa.table({"doc_id": range(len(ODD)), "text": ODD}), tmp_path / "documents.parquet")
    found = {r.doc_id: r.tokens for r in document_token_counts(spark, str(tmp_path)).collect()}
    model = SentencePieceProcessor(model_file=tokenizer_path(name="piece_bpe_32k.model"))
    assert found == {i: len(model.encode(t)) if t else 0 for i, t in enumerate(ODD)}


def test_empty_tables(spark):
    none = documents(spark, [])
    assert binary_pieces(none, tokenizer_path()).count() == 0
    assert packed_rows(none, tokenizer_path()).count() == 0
    assert token_counts(none, Vocabulary(TIES)).count() == 0
