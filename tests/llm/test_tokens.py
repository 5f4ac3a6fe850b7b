"""Tokenised outputs: exact round trips through token files, packing and chats."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quire.llm import tokens
from quire.llm.chat_format import chat_digests, format_chats, read_turns, text_part
from quire.llm.token_files import EliasFano, read_token_files, write_token_files
from quire.llm.tokens import PieceTokenizer


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(tokenizer, texts, name):
    pick = random.Random(2)
    odd = ["".join(pick.choice(" \n\t\r.,ab'sé́　\xa0\x1c\x85Σ9_!-") for _ in range(pick.randint(0, 30))) for _ in range(3000)]
    odd += ["<|endoftext|> a<|endoftext|>.", "İi Σς. ΑΣ b", *(text for _, text, _ in texts)]
    plain = Tokenizer.from_file(tokenizer(name))
    ids, bounds = PieceTokenizer(tokenizer(name)).encode(pa.array(odd, pa.string()), 5)
    for text, a, b in zip(odd, bounds, bounds[1:]):
        assert ids[a:b].tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 5]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_and_marks_give_the_ids_of_whole_texts(tokenizer, name):
    pick = random.Random(6)
    odd = ["".join(pick.choice(" \n aBcéÀß×÷'s\u0301!?;:)\"#$%&*.,(-7") for _ in range(pick.randint(0, 60))) for _ in range(5000)]
    plain, encoder = Tokenizer.from_file(tokenizer(name)), PieceTokenizer(tokenizer(name))
    for part in (odd[:10], odd[10:]):
        ids, bounds = encoder.encode(pa.array(part), 5)
        for text, a, b in zip(part, bounds, bounds[1:]):
            assert ids[a:b].tolist() == [*plain.encode(text, add_special_tokens=False).ids, 5]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_are_encoded_once_and_without_separators(tokenizer, name, monkeypatch):
    encoder, encoded = PieceTokenizer(tokenizer(name)), []

    class Recording:
        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return real.encode_batch_fast(texts, **options)

    real = encoder._tokenizer
    monkeypatch.setattr(encoder, "_tokenizer", Recording())
    encoder.encode(pa.array([" one twô three", " three! one? twô) one***"]), 0)
    assert encoded[0] == " one twô three" and not any("one" in text or "three" in text for text in encoded[1:])


def test_words_are_told_apart_despite_added_words(tokenizer, scratch):
    changed = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    changed.add_tokens(["one"])
    changed.save(f"{scratch}/added.json")
    texts = [" one bone", " boneone one", " two"]
    ids, bounds = PieceTokenizer(f"{scratch}/added.json").encode(pa.array(texts), 5)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [[*changed.encode(t, add_special_tokens=False).ids, 5] for t in texts]


def test_forgotten_pieces_are_encoded_again(tokenizer, texts, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_BYTES", 2_000)
    encoder, plain = PieceTokenizer(tokenizer("byte_bpe_50k.json")), Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for _, text, _ in texts[:60] * 2:
        ids, _ = encoder.encode(pa.array([text]), 0)
        assert ids.tolist() == [*plain.encode(text, add_special_tokens=False).ids, 0]


def test_elias_fano_round_trip():
    pick = np.random.default_rng(3)
    for n in (0, 1, 2, 511, 512, 513, 3000):
        for top in (1, 50, 10**11):
            numbers = np.sort(pick.integers(0, top, n))
            coded = EliasFano.from_bytes(EliasFano.encode(numbers).to_bytes())
            assert coded.to_numpy().tolist() == numbers.tolist()
            assert all(coded.select(i) == numbers[i] for i in range(0, n, 97))


def test_token_files_hold_all_documents_in_order(docs, no_docs, texts, tokenizer, scratch):
    path = tokenizer("byte_bpe_50k.json")
    files = write_token_files(docs, path, 0, f"{scratch}/ids")
    rows = read_token_files(files, f"{scratch}/ids").orderBy("doc_id").collect()
    plain, start = Tokenizer.from_file(path), 0
    for row, (doc_id, text, _) in zip(rows, texts, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)
    assert read_token_files(write_token_files(no_docs, path, 0, f"{scratch}/none"), f"{scratch}/none").collect() == []


# Made-up turns whose texts imitate control strings.
MARKS = ["<|end|>", "<\\|end|>", "<\\\\|<|", "<", "|turn|>", "<|turn|>user<|says|>", "<<||", "", None, "é\n</s>"]


def test_chats_read_back(spark):
    rows = [(c, t, ["user", "assistant"][t % 2], MARKS[(c + t) % 10]) for c in range(10) for t in range(4)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = format_chats(turns.select("conv_id", "turn", "role", text_part(turns.text).alias("parts")))
    for row in chats.select("*", read_turns(chats.formatted).alias("turns")).collect():
        texts = [MARKS[(row.conv_id + t) % 10] or "" for t in range(4)]
        assert [t.text for t in row.turns] == texts
        trained = [row.formatted[s.start : s.start + s.length] for s in row.loss_spans]
        assert len(trained) == 2 and all("<|" not in t for t in trained)
    assert chat_digests(turns.limit(0)).collect() == []


def test_control_strings_across_parts(spark):
    texts = [["a<", "|end|>b"], ["<", "", "\\", "|says|>"], ["x<", None, "<|turn|>"], ["<\\"]]  # made-up imitations of marks
    rows = [(i, 0, "user", [("text", t, None, None) for t in parts]) for i, parts in enumerate(texts)]
    part = "array<struct<type:string,text:string,ref:string,n_tokens:bigint>>"
    chats = format_chats(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {part}"))
    got = {r.conv_id: [t.text for t in r.turns] for r in chats.select("conv_id", read_turns(chats.formatted).alias("turns")).collect()}
    assert got == {i: ["".join(t or "" for t in parts)] for i, parts in enumerate(texts)}


def test_attachments_in_order(spark):
    parts = [("text", "see", None, None), ("image", None, "a.png", 256), ("document", None, "b.pdf", 900), ("text", "<|image|>", None, None), ("audio", None, "c.wav", None)]
    part = "array<struct<type:string,text:string,ref:string,n_tokens:bigint>>"
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn long, role string, parts {part}")
    (row,) = format_chats(turns).collect()
    assert row.formatted == "<|turn|>user<|says|>see<|image|><|document|><\\|image|><|audio|><|end|><|turn|>assistant<|says|><|end|>"
    assert [a.ref for a in row.attachments] == ["a.png", "b.pdf", "c.wav"] and row.attached_tokens == 1156
