from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from petstar.llm import token_alignment
from petstar.llm.token_alignment import add_link_counts, align_texts, aligned_documents, common_ends
from petstar.llm.stored import stored

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
PARTS = ["th", "tion", "é", "0", "12", " ", "   ", " " * 17, "\n", "\t", "The", "梦", "🙂", "<s>", "<0x0A>", "<|endoftext|>", "'ll", "-", " word"]
CHARS = [*range(33, 127), *range(161, 173), *range(174, 256)]


def one_by_one(texts: list[str | None]) -> list[tuple]:
    """Every token against every other, by the libraries' ids."""
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    byte = {chr(b): b for b in CHARS} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in CHARS)}
    links, heads = [], []
    for text in texts:
        sides = []
        if text:
            sides.append([(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids])
            pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)]
            sides.append([(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces])
        if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in sides):
            sides = [[], []]
        spans = []
        for side in sides:
            ends = np.cumsum([len(x) for _, x in side]).astype(int).tolist()
            spans.append([(i, end - len(x), end) for (i, x), end in zip(side, ends)])
        a, b = spans
        links.append([(x, y) for x, s, e in a for y, t, f in b if s < f and t < e])
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [[",".join(str(i) for i, _, e in side if start < e <= end) for side in (a, b)] for start, end in zip([0, *cuts], cuts)]
        heads.append((len(a), len(b), len(groups), len(links[-1]), ";".join(map("|".join, groups))))
    count = Counter(pair for of_text in links for pair in of_text)
    highest: Counter = Counter()
    for (_, y), n in count.items():
        highest[y] = max(highest[y], n)
    return [(*head, sum(count[p] == highest[p[1]] for p in x), sum(count[p] for p in x)) for head, x in zip(heads, links)]


@pytest.mark.parametrize("held, piece", [(1 << 20, 1 << 20), (20, 100), (0, 1 << 20)])
def test_equals_comparing_all_tokens(spark, monkeypatch, held, piece):
    monkeypatch.setattr(token_alignment, "HELD", held)
    monkeypatch.setattr(token_alignment, "SLICE", piece)
    draw = random.Random(4)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randrange(40))) for _ in range(150)]
    texts += [None, "", "a ▁ b", "a" * 300, "word " * 50, "word " * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    aligned = stored(align_texts(docs, *FILES), "aligned")
    got = add_link_counts(aligned, 32000).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")
    assert [tuple(r)[1:] for r in sorted(got.collect())] == one_by_one(texts)


def test_cuts_of_long_texts():
    rng = np.random.default_rng(3)
    for share in (0.001, 0.3, 1.0):
        a, b = (np.unique(np.append(rng.choice(200000, int(60000 * share) + 1), [99999, 200000])) for _ in range(2))
        common, place = common_ends(a, b, np.searchsorted(a, [99999, 200000]))
        assert (common == np.isin(a, b)).all() and (place == np.searchsorted(b, a)).all()


def test_documents(spark, tmp_path):
    texts = ["One two", None, "  " * 20000 + "x", "One two"]
    rows = [(i if i else None, text, 1) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, n_a int").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in aligned_documents(spark, str(tmp_path)).collect()}
    wanted = one_by_one(texts)
    for i in range(4):
        row = got[i or None]
        n_a, n_b, n_groups, n_links, groups, n_best, count_sum = wanted[i]
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert tuple(row)[1:] == (n_a, n_b, n_groups, n_links, n_best, count_sum, digest)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert add_link_counts(stored(align_texts(empty, *FILES), "aligned"), 32000).count() == 0
