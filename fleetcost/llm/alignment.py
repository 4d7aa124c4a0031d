"""Aligns the tokens that two tokenizers make of the same texts, and counts which tokens go together.

Both tokenizers cut the same bytes, so their tokens are compared by where they end. Most stretches
are one to one: token ``i`` of the first ends where token ``i + shift`` of the second does. Such a
stretch is skipped by comparing slices of both lists of ends, each twice as long as the last. Where
the ends differ, the smallest group of tokens covering the same bytes is resolved token by token,
and the search goes on at the new shift.

How often a pair of ids is linked is a figure of the whole corpus, and every document needs that of
all its pairs. Documents are therefore handled in blocks of bounded size with one dictionary of
pairs each: only the dictionaries, not the links of the documents, are joined with the counts.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.llm.tokens import KnownWords, default_tokenizer, word_encoder
from fleetcost.sources.sinks import staged

TEXT_AT_ONCE = 1 << 20  # characters tokenized together
LINKS_IN_BLOCK = 3_000_000  # a block ends with the document that reaches it
PAIR = 1 << 32  # a pair of ids is stored as first * PAIR + second

FIRST_ENDS, SECOND_ENDS, BOTH_END = b"\x01", b"\x02", b"\x03"


def default_pieces() -> str:
    """The sentence-piece vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def linked_ends(a: list[int], b: list[int]) -> bytes:
    """Align tokens given by their ends; both lists must end at the same place.

    The result has a byte for each pair of overlapping tokens, in order, which tells whose end the
    overlap reaches: the first list's token, the second's, or both. Both end where a group does.
    """
    i, j, n, links = 0, 0, len(a), bytearray()
    while i < n:
        began, step = i, 1
        while i < n and a[i:i + step] == b[j:j + step]:
            i, j, step = i + step, j + step, 2 * step
        while i < n and step > 1:
            step //= 2
            if a[i:i + step] == b[j:j + step]:
                i, j = i + step, j + step
        i = min(i, n)  # the last slices may have been cut short by the end of both lists
        links += BOTH_END * (i - began)
        while i < n:
            x, y = a[i], b[j]
            if x < y:
                links += FIRST_ENDS
                i += 1
            elif y < x:
                links += SECOND_ENDS
                j += 1
            else:
                links += BOTH_END
                i, j = i + 1, j + 1
                break
    return bytes(links)


class ByteLevelTokens:
    """Ids and bytes of a byte-level BPE tokenizer's tokens; strings of special tokens are plain text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._words = word_encoder(path)
        self._plain = Tokenizer.from_file(path)
        self._plain.encode_special_tokens = True
        self._special = [t.content for t in self._plain.get_added_tokens_decoder().values()]
        # Such vocabularies write bytes as characters: those with a visible Latin-1 character as it is, the others from U+0100 on.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in visible]
        byte = {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}
        self.bytes = [bytes(byte.get(c, 0) for c in self._plain.id_to_token(i) or "") for i in range(self._plain.get_vocab_size())]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        special = {i for i, t in enumerate(texts) if any(s in t for s in self._special)}
        out = self._words.encode(["" if i in special else t for i, t in enumerate(texts)])
        for i in special:
            out[i] = np.array(self._plain.encode(texts[i], add_special_tokens=False).ids, np.int64)
        return out


class PieceTokens:
    """Ids and bytes of a sentence-piece tokenizer's tokens. It puts a space before each text itself.

    No piece of the usual vocabularies has a space after another character. Then a text's pieces are
    those of its words, which are remembered; texts with several spaces in a row are encoded whole.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.bytes = [bytes([int(p[3:-1], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self._by_word = not any(re.search("[^▁]▁", p) for p in pieces)
        self._words = KnownWords(lambda word: array("i", self._model.EncodeAsIds(word)).tobytes())

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, "<i4").tobytes() for ids in self._model.encode(texts, num_threads=1)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        whole = [i for i, t in enumerate(texts) if not self._by_word or not t or " " in (t[0], t[-1]) or "  " in t or "▁" in t]
        out = dict(zip(whole, self._encode_whole([texts[i] for i in whole])))
        return [np.frombuffer(out[i] if i in out else self._words.ids(t.split(" ")), "<i4") for i, t in enumerate(texts)]


class _Spelling:
    """The bytes of a vocabulary's tokens, in one array."""

    def __init__(self, tokens: list[bytes]):
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._lengths = np.array([len(t) for t in tokens])
        self._starts = np.cumsum(self._lengths) - self._lengths

    def ends(self, ids: np.ndarray) -> list[int]:
        return np.cumsum(self._lengths[ids]).tolist()

    def texts(self, tokens: np.ndarray, sizes: list[int]) -> list[bytes]:
        """What the tokens of texts of these sizes spell."""
        lengths = self._lengths[tokens]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        spelled = self._bytes[np.arange(ends[-1]) + np.repeat(self._starts[tokens] - ends[:-1], lengths)].tobytes()
        cuts = ends[np.cumsum([0, *sizes])].tolist()
        return [spelled[i:j] for i, j in zip(cuts, cuts[1:])]


class Aligner:
    """Tokenizes texts twice and links the tokens."""

    def __init__(self, first: str, second: str):
        self.a, self.b = ByteLevelTokens(first), PieceTokens(second)
        self._spelling = [_Spelling(t.bytes) for t in (self.a, self.b)]
        # What a group's text shows for each id: followed by more of its side, or as the last of it.
        self._shown = _Spelling([f"{i}{mark}".encode() for t, last in ((self.a, "|"), (self.b, ";")) for i in range(len(t.bytes)) for mark in (",", last)])

    def _tokens(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text by both tokenizers; none where the tokens don't give back the text."""
        a, b = self.a.encode([f" {t or ''}" for t in texts]), self.b.encode([t or "" for t in texts])
        spelled = zip(*(own.texts(np.concatenate(ids).astype(np.int64), list(map(len, ids))) for own, ids in zip(self._spelling, (a, b))))
        for i, (text, both) in enumerate(zip(texts, spelled)):
            wanted = f" {text}".encode("utf-8", "replace") if text else None
            if both != (wanted, wanted):
                a[i] = b[i] = np.empty(0, np.int64)
        return a, b

    def align(self, texts: list[str | None]) -> tuple[list[tuple[int, int, int, int, str]], np.ndarray]:
        """Per text: numbers of first and second tokens, groups and links, and the checksum of its groups;
        and the pairs of ids of all links, text by text."""
        a, b = self._tokens(texts)
        links = [linked_ends(self._spelling[0].ends(x), self._spelling[1].ends(y)) for x, y in zip(a, b)]
        ends = np.frombuffer(b"".join(links), np.uint8).astype(np.int64)
        first, second = np.concatenate(a).astype(np.int64), np.concatenate(b).astype(np.int64)
        a_done, b_done = np.cumsum(ends & 1), np.cumsum(ends >> 1)  # tokens that have ended up to and with each link
        pairs = first[a_done - (ends & 1)] * PAIR + second[b_done - (ends >> 1)]

        # A group shows its first tokens, then its second ones.
        groups = ends == BOTH_END[0]
        a_last, b_last = a_done[groups], b_done[groups]
        a_sizes, b_sizes = np.diff(a_last, prepend=0), np.diff(b_last, prepend=0)
        shown = np.empty(len(first) + len(second), np.int64)
        codes_a, codes_b = first * 2, (second + len(self.a.bytes)) * 2
        codes_a[a_last - 1] += 1
        codes_b[b_last - 1] += 1
        shown[np.arange(len(first)) + np.repeat(b_last - b_sizes, a_sizes)] = codes_a
        shown[np.arange(len(second)) + np.repeat(a_last, b_sizes)] = codes_b

        sums = [hashlib.sha256(text[:-1]).hexdigest() if text else "" for text in self._shown.texts(shown, [len(x) + len(y) for x, y in zip(a, b)])]
        rows = [(len(x), len(y), of_text.count(BOTH_END), len(of_text), own) for x, y, of_text, own in zip(a, b, links, sums)]
        return rows, pairs


@lru_cache(maxsize=1)
def aligner(first: str, second: str) -> Aligner:
    """One per Python worker, so that its remembered words outlast a task."""
    return Aligner(first, second)


BLOCK_SCHEMA = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                "links array<int>, times array<int>, pairs array<long>, pair_times array<long>")


def _lists(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(values, kind))


def _block(number: int, keys: list, rows: list[tuple], pairs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each document, whose ``links`` are places in the dictionary, and a last one with the dictionary."""
    dictionary, place, times = np.unique(pairs, return_inverse=True, return_counts=True)
    document = np.repeat(np.arange(len(rows)), [r[3] for r in rows])
    own, own_times = np.unique(document * max(1, len(dictionary)) + place, return_counts=True)
    ends = np.searchsorted(own, np.arange(1, len(rows) + 1) * max(1, len(dictionary)))
    n, nothing = len(rows), lambda size, kind: pa.nulls(size, pa.list_(kind))
    schema = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")),
                        ("groups_sha256", pa.string()), ("links", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())),
                        ("pairs", pa.list_(pa.int64())), ("pair_times", pa.list_(pa.int64()))])
    yield pa.RecordBatch.from_arrays(
        [pa.array([number] * n, pa.int64()), pa.array(keys, pa.int64()), *(pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.string()])),
         _lists(own % max(1, len(dictionary)), ends, pa.int32()), _lists(own_times, ends, pa.int32()), nothing(n, pa.int64()), nothing(n, pa.int64())], schema=schema)
    whole = np.array([len(dictionary)])
    yield pa.RecordBatch.from_arrays(
        [pa.array([number], pa.int64()), *(pa.nulls(1, f.type) for f in list(schema)[1:9]), _lists(dictionary, whole, pa.int64()),
         _lists(times, whole, pa.int64())], schema=schema)


def aligned_blocks(docs: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """Tokenize and align all texts; see ``_block`` for the rows."""
    paths = first or default_tokenizer(), second or default_pieces()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(*paths).align
        number = TaskContext.get().partitionId() << 32
        keys, texts, rows, pairs, size, n_links = [], [], [], [], 0, 0
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                keys.append(key.as_py())
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= TEXT_AT_ONCE or len(texts) >= 10_000:
                    done, found = align(texts)
                    rows, texts, size, n_links = rows + done, [], 0, n_links + len(found)
                    pairs.append(found)
                if n_links >= LINKS_IN_BLOCK:
                    yield from _block(number, keys, rows, np.concatenate(pairs))
                    number, keys, rows, pairs, n_links = number + 1, [], [], [], 0
        if texts:
            done, found = align(texts)
            rows, pairs = rows + done, [*pairs, found]
        if keys:
            yield from _block(number, keys, rows, np.concatenate(pairs))

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(run, BLOCK_SCHEMA)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """Per pair of ids that is linked anywhere: ``links`` and whether no other first id is linked more often with the second."""
    pairs = blocks.where("pairs IS NOT NULL").select(F.explode(F.arrays_zip("pairs", "pair_times")).alias("p"))
    counts = pairs.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.pair_times").alias("links"))
    second = F.col("pair").bitwiseAND(F.lit(PAIR - 1))  # at most as many rows as the first vocabulary has ids
    return counts.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy(second)))


RESULT_SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def _weigh(docs: pa.Table, known: pa.Table) -> pa.Table:
    """Sum what is known of a block's pairs over the links of each of its documents."""
    size = known.num_rows
    links, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
    at = known.column("place").to_numpy()
    links[at], best[at] = known.column("links").to_numpy(), known.column("best").to_numpy()
    own, times = (docs.column(c).combine_chunks() for c in ("links", "times"))
    ends = np.cumsum(own.value_lengths().to_numpy(zero_copy_only=False))
    own, times = own.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    sums = []
    for values in (best, links):
        upto = np.concatenate(([0], np.cumsum(values[own] * times)))
        sums.append(pa.array(np.diff(upto[ends], prepend=0), pa.int64()))
    kept = [docs.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
    return pa.table([*kept, *sums, docs.column("groups_sha256")], names=[c.split()[0] for c in RESULT_SCHEMA.split(", ")])


def align_tokenizers(docs: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document.

    ``first`` is the file of a byte-level BPE tokenizer, which gets the text after a space, ``second``
    that of a sentence-piece model, which adds the space itself. Per row of ``docs``: ``doc_id``, the
    numbers of tokens (``n_a``, ``n_b``), of the smallest groups that cover the same bytes (``n_groups``)
    and of overlapping token pairs (``n_links``); how many of these link the second token with the first
    one it has most links with in the whole corpus (``n_best``), the corpus-wide counts of their pairs,
    summed (``count_sum``), and the SHA-256 of the groups, written as ``1,2|3;4|5``.

    A text that is null or empty, or that a tokenizer changes, has no tokens: all zeros and an empty
    checksum. Null ids stay null, repeated rows count and come back as often as they occur, and other
    columns are ignored.
    """
    blocks = staged(aligned_blocks(docs, first, second), "aligned-blocks")
    places = blocks.where("pairs IS NOT NULL").select("block", F.posexplode("pairs").alias("place", "pair"))
    known = places.join(pair_counts(blocks), "pair").select(F.col("block").alias("of_block"), "place", "links", "best")
    rows = blocks.where("pairs IS NULL").drop("pairs", "pair_times")
    return rows.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(_weigh, RESULT_SCHEMA)
