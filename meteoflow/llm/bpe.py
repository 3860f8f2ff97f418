"""Byte-pair encoding and decoding with shared prefixes.

The encoding of a prefix is the encoding of a shorter prefix plus one last
token, so the last token of each prefix describes the encodings of all words.
Distinct words of many texts form a trie, which is walked depth first: its
children in byte order are the sorted words, and a word starts from the states
of the prefix it shares with the word before it. Only the states on the current
path are kept. The state of a prefix also holds its ids and decoded bytes, made
from those of the shorter prefix when a word first needs them, so they are put together
once for all words that share it.

The last token of a prefix is the one token that ends it and that byte-pair
merging would leave standing next to the last token of what comes before.
:class:`Vocabulary` decides that from the merge ranks alone.

The vocabulary comes from a tokenizer file (JSON, byte-level BPE, no normaliser),
which is never trained here.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from meteoflow.llm.texts import arrow_schema, in_slices, share

#: How byte-level BPE cuts a text into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts of ASCII characters only, for the faster standard module.
ASCII_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"""
_CACHE_WORDS = 300_000
_CACHE_PAIRS = 1 << 18
#: Characters whose words are encoded together.
_PACK = 1 << 22
#: Texts whose results are held at a time.
_TEXTS = 1000
#: Where a long text can be cut without changing its words.
_CUT = re.compile("(?<=[A-Za-z]) (?=[A-Za-z])")


def _byte_characters() -> dict[str, int]:
    """The printable stand-ins of byte values in vocabulary files: printable Latin-1 bytes stand for themselves."""
    printable = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens as bytes, the rank of each merge, and which tokens may stand side by side."""

    def __init__(self, text: str) -> None:
        """``text``: the content of a tokenizer file."""
        spec = json.loads(text)
        model, pre = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or pre["type"] != "ByteLevel" or spec["normalizer"] or pre["add_prefix_space"]:
            raise ValueError("only byte-level BPE without normaliser and prefix space is supported")
        of = _byte_characters()
        self.bytes_of = {i: bytes(of[c] for c in token) for token, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ids = [(model["vocab"][a], model["vocab"][b], model["vocab"][a + b]) for a, b in merges]
        self.rank = {(a, b): i for i, (a, b, _) in enumerate(ids)}
        self.made_of: dict[int, tuple[int, int, int]] = {}
        for i, (a, b, whole) in enumerate(ids):
            self.made_of.setdefault(whole, (a, b, i))
        self.id_of = {b: i for i, b in self.bytes_of.items() if i in self.made_of or len(b) == 1}
        # Beginnings of tokens, so that the walk drops what cannot become a token; -1 if they are none.
        self.begun = {b[:end]: -1 for b in self.id_of for end in range(1, len(b))} | self.id_of
        self._remember()

    def _remember(self) -> None:
        # Functions of the tables, not methods: a cached method would keep the vocabulary alive after its task.
        self.fits = lru_cache(_CACHE_PAIRS)(partial(_fits, self.rank, lru_cache(_CACHE_PAIRS)(partial(_edge, self.made_of))))

    def __getstate__(self) -> dict[str, object]:
        """The tables alone, so that tasks need not build them again."""
        return {name: value for name, value in vars(self).items() if name != "fits"}

    def __setstate__(self, tables: dict[str, object]) -> None:
        vars(self).update(tables)
        self._remember()

    def encode_words(self, words: set[str]) -> dict[str, tuple[str, str]]:
        """Token ids (decimal, joined by commas) and decoded text of every word, computing what neighbours in the trie share once."""
        out: dict[str, tuple[str, str]] = {}
        begun, fits, bytes_of = self.begun.get, self.fits, self.bytes_of
        # For each prefix on the path: its last token, where that starts, where unfinished tokens
        # start, and its ids and decoded bytes once a word has asked for them.
        places = 1 + max((len(w.encode()) for w in words), default=0)
        last, begins, unfinished = [-1] * places, [0] * places, [[]] * places
        spelled: list[tuple[str, bytes] | None] = [("", b"")] * places
        before = b""
        for path, word in sorted([(w.encode(), w) for w in words]):
            for end in range(len(commonprefix((before, path))) + 1, len(path) + 1):
                still, found, begin = [], -1, end - 1
                for start in unfinished[begin]:  # the longest token that fits is the last one
                    token = begun(path[start:end])
                    if token is not None:
                        still.append(start)
                        if found < 0 <= token and (not start or fits(last[start], token)):
                            found, begin = token, start
                still.append(end - 1)
                last[end] = found if found >= 0 else begun(path[begin:end])  # a byte fits if nothing longer does
                begins[end], unfinished[end], spelled[end] = begin, still, None
            end, ends = len(path), []
            while spelled[end] is None:
                ends.append(end)
                end = begins[end]
            ids, decoded = spelled[end]
            for end in reversed(ends):
                ids, decoded = f"{ids},{last[end]}" if ids else str(last[end]), decoded + bytes_of[last[end]]
                spelled[end] = ids, decoded
            out[word] = ids, word if decoded == path else decoded.decode("utf-8", "replace")  # one string, not two equal ones
            before = path
        return out


def _edge(made_of: dict[int, tuple[int, int, int]], token: int, side: int) -> list[tuple[int, float]]:
    """The tokens that stood at one edge of ``token`` while it was merged, each with the rank that ended it."""
    found, ended = [(token, math.inf)], math.inf
    while token in made_of:
        ended = made_of[token][2]
        token = made_of[token][side]
        found.append((token, ended))
    return found


def _fits(rank: dict[tuple[int, int], int], edge: Callable[[int, int], list[tuple[int, float]]], left: int, right: int) -> bool:
    """Whether merging never joins anything across the border of two tokens.

    Equal ranks merge from left to right, so a merge inside ``left`` comes first.
    """
    right_edge = edge(right, 0)
    for a, a_ended in edge(left, 1):
        for b, b_ended in right_edge:
            if (a, b) in rank and rank[a, b] < a_ended and rank[a, b] <= b_ended:
                return False
    return True


class Encoder:
    """Encodes texts word by word and remembers recent words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.ascii, self.any = re.compile(ASCII_SPLIT), regex.compile(SPLIT)
        self.known: dict[str, tuple[str, str]] = {}

    def words(self, text: str) -> Iterator[list[str]]:
        """The words of a text in order, of about four million characters at a time."""
        parts = self.special.split(text) if self.special and any(name in text for name in self.vocabulary.special) else [text]
        for i, part in enumerate(parts):
            if i % 2:
                yield [part]
                continue
            start = 0
            while start < len(part):
                cut = _CUT.search(part, start + _PACK) if len(part) > start + _PACK else None
                piece = part[start : cut.start()] if cut else part[start:]
                yield (self.ascii if piece.isascii() else self.any).findall(piece)
                start += len(piece)

    def encode(self, lists: list[list[str]]) -> list[list[tuple[str, str]]]:
        """Ids and decoded text of each word; all new words of the lists are encoded together."""
        new = set().union(*lists).difference(self.known)
        if new:
            if len(self.known) > _CACHE_WORDS:
                self.known.clear()
                new = set().union(*lists)
            special = self.vocabulary.special
            self.known |= self.vocabulary.encode_words(new - special.keys())
            self.known |= {name: (str(special[name]), name) for name in new & special.keys()}
        known = self.known
        return [[known[word] for word in words] for words in lists]


class Encoded:
    """What is kept of an encoded text: its number of tokens, two digests, and the ids on request."""

    def __init__(self, with_ids: bool) -> None:
        self.size = 0
        self.digests = hashlib.sha256(), hashlib.sha256()
        self.ids = array("i") if with_ids else None

    def add(self, codes: list[tuple[str, str]]) -> None:
        if not codes:
            return
        ids = ",".join([code[0] for code in codes])
        self.digests[0].update(("," * (self.size > 0) + ids).encode())
        self.digests[1].update("".join([code[1] for code in codes]).encode())
        self.size += ids.count(",") + 1
        if self.ids is not None:
            self.ids.extend(map(int, ids.split(",")))


def encode_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id", *, with_ids: bool = False) -> DataFrame:
    """``(key, n_tokens, ids_sha256, decoded_sha256)`` per row, and ``ids`` on request.

    ``tokenizer`` is the content of the tokenizer file. A null text counts as
    an empty one: no tokens. Repeated rows give repeated results; texts of any length are
    encoded in parts. The hashes are of the decimal ids joined by commas and
    of the text that decoding the ids gives.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    target, shared = arrow_schema(docs, schema), share(docs, Vocabulary(tokenizer))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in in_slices(batches, _TEXTS):
            encoder = encoder or Encoder(shared())
            found = [Encoded(with_ids) for _ in range(batch.num_rows)]
            waiting: list[tuple[Encoded, list[str]]] = []
            size = 0

            def finish() -> None:
                for (text, _), codes in zip(waiting, encoder.encode([words for _, words in waiting])):
                    text.add(codes)
                waiting.clear()

            for out, text in zip(found, batch.column(1)):
                for words in encoder.words(text.as_py() or ""):
                    waiting.append((out, words))
                    size += sum(map(len, words))
                    if size > _PACK:
                        finish()
                        size = 0
            finish()
            digests = ([out.digests[i].hexdigest() for out in found] for i in (0, 1))
            columns = [[out.size for out in found], *digests, *([[np.array(out.ids, np.int32) for out in found]] if with_ids else [])]
            arrays = [pa.array(values, type=field.type) for values, field in zip(columns, list(target)[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], schema=target)

    return docs.select(key, "text").mapInArrow(encoded, schema)
