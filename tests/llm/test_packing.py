"""Packed pieces give back exactly the ids of the tokenizer."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from storelens.llm.packing import Packer, Piece, pack_documents


def expected_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]


def check(pieces, texts, window):
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        documents[p.doc_id].append((p.start, ids, p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc_id, ids in enumerate(expected_ids(texts)):
        own = sorted(documents[doc_id])
        assert sum((part for _, part, _ in own), []) == ids
        assert {total for *_, total in own} == {len(ids)}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == window or end < window and end & (end - 1) == 0
    return sequences


def test_round_trip(make_docs):
    texts = [f"Word{i} it's " * (i * 7 % 90) + "Ünïcode, 'll 12.5!" for i in range(300)] + [None, "", "a <|endoftext|> B"]
    for window, block in ((64, 4), (256, 1024)):
        pieces = pack_documents(make_docs(texts), window=window, block_windows=block).collect()
        check(pieces, texts, window)


def test_odd_rows(odd_docs):
    pieces = pack_documents(odd_docs).collect()
    ids = {p.doc_id: p.doc_tokens for p in pieces}
    assert ids[1] == ids[2] == ids[3] == 1 and None in ids
    whole = [sum(expected_ids([r.text]), []) for r in odd_docs.collect()]
    assert sum(p.length for p in pieces) == sum(map(len, whole))
    assert pack_documents(odd_docs.limit(0)).count() == 0


def test_level_is_chosen_by_the_sum_of_squares():
    sizes = np.random.default_rng(1).integers(1, 10, 200).tolist()
    packer, levels = Packer(10), []

    def squares(levels):
        return sum(levels.count(level) ** 2 for level in set(levels))

    for size in sizes:
        packer.add(Piece(0, 0, bytes(4 * size), size))
        choices = []
        for level in {0, *levels}:
            if level + size <= 10:
                after = levels.copy()
                if level:
                    after.remove(level)
                if level + size < 10:
                    after.append(level + size)
                choices.append((squares(after), -level, after))
        levels = min(choices)[2]
        assert sorted(levels) == sorted(level for level, open_ in packer.open.items() for _ in open_)
