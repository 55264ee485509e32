"""The compact columns of the stored-table jobs (checksums, digests, hex and
span texts) against plain Python over the same documents."""

import os
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from storelens.llm import queries

from tests.llm.test_line_dedup import kept
from tests.llm.test_simhash import plain_fingerprint
from tests.llm.test_token_alignment import plainly


@pytest.fixture(scope="module")
def texts(spark, sf001):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_packed_pieces(spark, sf001, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: tokenizer.encode(text, add_special_tokens=False).ids + [2] for i, text in texts.items()}
    lengths, taken = Counter(), Counter()
    for r in queries.packed_pieces(spark, sf001).collect():
        piece = ids[r.doc_id][r.start:r.start + r.length]
        assert r.ids_crc32 == crc32(np.array(piece, "<u4").tobytes()) and r.doc_tokens == len(ids[r.doc_id])
        lengths[r.sequence_id] += r.length
        taken[r.doc_id] += r.length
    assert taken == {i: len(own) for i, own in ids.items()}
    assert all(n == 4096 or n & (n - 1) == 0 for n in lengths.values())


def test_near_duplicate_groups(spark, sf001, texts):
    rows = queries.near_duplicate_groups(spark, sf001).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{plain_fingerprint(t) & (1 << 64) - 1:016x}" for i, t in texts.items()}


def test_lines_dropped(spark, sf001, texts):
    expected = {i: (t.count("\n") + 1, digest(k)) for (i, t), k in zip(texts.items(), kept(list(texts.values()), 10))}
    assert {r.doc_id: (r.n_lines, r.kept_sha256) for r in queries.lines_dropped(spark, sf001).collect()} == expected


def test_edit_likeness(spark, sf001, texts):
    ids = sorted(texts)
    following = {i: texts[after] for i, after in zip(ids, ids[1:] + ids[:1])}
    edited = {i: t[:len(t) - len(t) // 4] + following[i][:len(t) // 4] for i, t in texts.items()}
    found = {r.doc_id: (r.n_chars, r.edited_sha256) for r in queries.edit_likeness(spark, sf001).collect()}
    assert found == {i: (len(texts[i]), digest(edited[i])) for i in ids}


def test_aligned_tokens(spark, sf001, texts):
    short = {i: text for i, text in texts.items() if len(text) < 3_000}
    counted = {i: row[:5] for i, row in zip(short, plainly(list(short.values())))}
    for r in queries.aligned_tokens(spark, sf001).collect():
        if r.doc_id in counted:
            *numbers, groups = counted[r.doc_id]
            assert [r.n_a, r.n_b, r.n_groups, r.n_links] == numbers and r.groups_sha256 == (digest(groups) if groups else "")
