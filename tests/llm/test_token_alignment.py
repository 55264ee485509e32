"""Aligned tokens against a plain comparison of every two tokens."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from storelens.llm import token_alignment
from storelens.llm.token_alignment import align, align_tokens, aligned_chunk, cut_path, two_tokenizers

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = ["The cat sat on the mat, unbelievably.", "naïve café — 漢字かな 🙂🙂", "double  space \n and\ttab ", " led by a space", None, "",
         "<s> and <|endoftext|> are text", "a▁b is changed", "The cat sat on the mat, unbelievably.", "line\nbreaks\r\n\n here",
         "x" * 3000, " no-break   wide", "I'll they're 12345 <0x41>", " ", "é fi \x00 \x1f end", "the cat"]


def token_bytes(text):
    """Ids and bytes of both tokenizers, from their libraries alone."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    byte_level = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    decoded = {chr(b): b for b in printable}
    decoded.update({chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)})
    a = byte_level.encode(" " + text, add_special_tokens=False)
    b = [(i, pieces.id_to_piece(i)) for i in pieces.encode(text)]
    return ([(i, bytes(decoded[c] for c in token)) for i, token in zip(a.ids, a.tokens)],
            [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b])


def spans(tokens):
    end = 0
    for i, token in tokens:
        end += len(token)
        yield i, end - len(token), end


def plainly(texts):
    rows, holding = [], Counter()
    for text in texts:
        sides = token_bytes(text) if text else ([], [])
        if any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides if text):
            sides = ([], [])
        a, b = (list(spans(side)) for side in sides)
        links = [(i, j) for i, start, end in a for j, from_, to in b if start < to and from_ < end]
        groups, start = [], 0
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
            start = end
        holding.update(set(links))
        rows.append((len(a), len(b), len(groups), links, ";".join(groups)))
    most = {}
    for (i, _), n in holding.items():
        most[i] = max(most.get(i, 0), n)
    return [(n_a, n_b, n_groups, len(links), groups, sum(holding[p] == most[p[0]] for p in links),
             sum(holding[p] for p in links)) for n_a, n_b, n_groups, links, groups in rows]


@pytest.mark.parametrize("chunk_tokens", [1 << 21, 10])
def test_equals_plain_comparison(spark, make_docs, chunk_tokens):
    found = align_tokens(make_docs(TEXTS).repartition(3), chunk_tokens=chunk_tokens).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == plainly(TEXTS)
    digests = align_tokens(make_docs(TEXTS), digest=True).orderBy("doc_id").collect()
    assert [r.groups for r in digests] == [sha256(r.groups.encode()).hexdigest() if r.groups else "" for r in found]


def test_pieces_of_any_size_join_up():
    draw = np.random.default_rng(2)
    for total in (1, 7, 400):
        a, b = (np.diff(np.r_[0, np.sort(draw.choice(np.arange(1, total), total // 3, replace=False)), total])
                if total > 2 else np.array([total]) for _ in range(2))
        whole = align(a, b)
        links = set(zip(*whole[:2]))
        for work in (1, 2, 5, 64):
            cut = align(a, b, work)
            assert set(zip(*cut[:2])) == links and len(cut[0]) == len(links)
            assert all((x == y).all() for x, y in zip(cut[2:], whole[2:]))
            i, j = cut_path(np.cumsum(a), np.cumsum(b), work)
            assert np.diff(i + j).max() <= work + 1


def test_forgotten_words_are_encoded_again():
    words = two_tokenizers(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model"))
    text = "some words and more words"
    before = words.encode(text)
    words.used = words.limit + 1
    words.encode("new")
    assert len(words.a_words) == 1 and words.encode(text) == before


def test_recurring_words_are_aligned_once(monkeypatch):
    words = two_tokenizers(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model"))
    aligned = []
    monkeypatch.setattr(token_alignment, "align", lambda a, b: aligned.append(a.sum()) or align(a, b))
    rows = aligned_chunk(words, [1, 2], [np.tile([0, 1], 50), np.array([1])], ["some", "words"], False, 0).to_pylist()
    assert aligned == [len(" some words")]
    expected = plainly(["some words " * 49 + "some words", "words"])
    assert [(r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["groups"]) for r in rows] == [row[:5] for row in expected]


def test_words_encoded_together_equal_words_alone():
    words = two_tokenizers(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model"))
    different = list(dict.fromkeys(word for text in TEXTS if text for word in [*token_alignment.split_words(text), text]))
    words.a_words.clear()
    words.b_words.clear()
    together = words.encode_words(different)[0]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in together] == [
        words.a.encode_ordinary(" " + word) for word in different]


def test_odd_rows(spark, odd_docs):
    found = align_tokens(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert align_tokens(odd_docs.limit(0)).count() == 0
