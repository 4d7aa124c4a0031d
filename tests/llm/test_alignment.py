"""Token alignment against a plain version that compares byte ranges."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetcost.llm import alignment
from fleetcost.llm.tokens import default_tokenizer

# Made-up texts, some of them with deliberately odd characters.
TEXTS = [None, "", " ", "one", "The tokenizers disagree about supercalifragilistic words, don't they?", "  two  spaces ", "a\n\n b\tc\r\n", "ü€𝄞ﬁ é 漢字かな",
         "end <|endoftext|> of <s> text </s>", "▁ looks like a space", "x" * 3000, "1234567890 " * 40, "word " * 2000, "\x00\x01 odd", "same text", "same text", " nbsp thin"]


def plain_version(texts):
    first = Tokenizer.from_file(default_tokenizer())
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=alignment.default_pieces())
    spelled = alignment.ByteLevelTokens(default_tokenizer()).bytes
    rows, counts = [], Counter()
    for text in texts:
        a = first.encode(f" {text or ''}", add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes = [spelled[i] for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {f" {text}".encode()}:
            rows.append(None)
            continue
        ranges = []
        for tokens in (a_bytes, b_bytes):
            at, own = 0, []
            for t in tokens:
                own.append((at, at + len(t)))
                at += len(t)
            ranges.append(own)
        cuts = sorted({e for _, e in ranges[0]} & {e for _, e in ranges[1]})
        groups, links, start = [], [], 0
        for cut in cuts:
            inside = [[k for k, (s, e) in enumerate(own) if start <= s and e <= cut] for own in ranges] if len(text) < 5000 else None
            groups.append(inside)
            start = cut
        if len(text) < 5000:
            links = [(a[i], b[j]) for i, j in ((i, j) for xs, ys in groups for i in xs for j in ys)
                     if ranges[0][i][0] < ranges[1][j][1] and ranges[1][j][0] < ranges[0][i][1]]
            shown = ";".join(",".join(str(a[i]) for i in xs) + "|" + ",".join(str(b[j]) for j in ys) for xs, ys in groups)
        else:  # the long text is one word over and over, cut alike by both
            assert cuts == [e for _, e in ranges[0]] == [e for _, e in ranges[1]]
            links = list(zip(a, b))
            shown = ";".join(f"{x}|{y}" for x, y in links)
        counts.update(links)
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(shown.encode()).hexdigest()))
    best = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [(0, 0, 0, 0, 0, 0, "") if r is None else
            (*r[:3], len(r[3]), sum(counts[x] == best[x[1]] for x in r[3]), sum(counts[x] for x in r[3]), r[4]) for r in rows]


@pytest.mark.parametrize("in_block", [1, 3_000_000])
def test_documents_equal_the_plain_version(spark, monkeypatch, in_block):
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choice("ab cdé\n  ,.") for _ in range(rng.randrange(60))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, pairs string").coalesce(2)
    monkeypatch.setattr(alignment, "LINKS_IN_BLOCK", in_block)
    rows = {r[0]: tuple(r)[1:] for r in alignment.align_tokenizers(docs).collect()}
    assert [rows[i] for i in range(len(texts))] == plain_version(texts)


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "same text"), (None, None)], "doc_id long, text string")
    rows = alignment.align_tokenizers(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_links"], r["count_sum"]) for r in rows) == [(0, 0, 0), (0, 2, 6), (1, 2, 6), (1, 2, 6)]
    assert alignment.align_tokenizers(docs.limit(0)).count() == 0


def test_skipping_one_to_one_stretches_finds_every_difference():
    rng = random.Random(4)
    for _ in range(500):
        n = rng.randrange(1, 60)
        a, b = ([*sorted(rng.sample(range(1, n), min(n - 1, rng.choice([n // 9, n // 2, n - 1])))), n] for _ in range(2))
        places = sorted({*a, *b})
        assert list(alignment.linked_ends(a, b)) == [(p in a) + 2 * (p in b) for p in places]
    assert alignment.linked_ends([], []) == b""
