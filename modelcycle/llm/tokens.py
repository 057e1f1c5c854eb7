"""Token ids of whole texts with a ``tokenizers`` file, each distinct stretch of text encoded once."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from itertools import chain

import numpy as np
import regex
from tokenizers import Tokenizer

#: White space of Unicode.  A new piece of text starts wherever white space follows another character.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_STRETCH = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_is_space = re.compile(f"[{_SPACE}]").match
#: Characters that normalise to themselves and that all regular expression engines class alike.
_PLAIN = re.compile("[\t\n\r\x20-\x7e\xa1-\u017f]*")
#: The pattern at which byte-level tokenizers split when their file names none.
_BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Stretches remembered by a worker; it then starts afresh.
_REMEMBERED = 1 << 19
#: Longer words are split further.
_LONG_WORD = 100

_open: dict[str, Encoder] = {}


def tokenizer_spec(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file; the folder may come from ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: itself if it can be printed."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {b: chr(b if b in shown else next(others)) for b in range(256)}


class _SpaceRun(Exception):
    """White space follows other white space, so single spaces don't part the text."""


class _Words(dict):
    """The ids of words with a space before them, found when they are first asked for."""

    def __init__(self, encode: Callable[[str], bytes], encode_lines: Callable[[str], list[bytes]]):
        self._encode, self._encode_lines = encode, encode_lines

    def __missing__(self, word: str) -> bytes:
        if not word or _is_space(word[-1]):
            raise _SpaceRun
        if len(word) > _LONG_WORD or len(word.split()) > 1:  # seldom seen again
            return b"".join(self._encode_lines(f" {word}"))
        ids = self[word] = self._encode(word)
        return ids


class Encoder:
    """A tokenizer that remembers the ids of each stretch of text between white space.

    The library's rules for normalising and splitting are followed here for plain Latin text if the file
    has only rules that are known here; the library itself handles everything else.
    """

    def __init__(self, spec: str):
        self.library = Tokenizer.from_str(spec)
        self._tokenize = self.library.model.tokenize
        conf = json.loads(spec)
        self.vocabulary = self.library.get_vocab_size()
        self.special = [x["content"] for x in conf["added_tokens"]]
        self._bytes = _byte_characters()
        steps = (conf["normalizer"] or {}).get("normalizers", [conf["normalizer"]] if conf["normalizer"] else [])
        self._lower = any(x["type"] == "Lowercase" for x in steps)
        split = conf["pre_tokenizer"].get("pretokenizers", [conf["pre_tokenizer"]])
        known = {x["type"] for x in steps} <= {"NFC", "Replace", "Lowercase"} and not split[-1]["add_prefix_space"]
        pattern = _BYTE_LEVEL if len(split) == 1 and split[0]["use_regex"] else None
        if len(split) == 2 and split[0]["type"] == "Split" and split[0]["behavior"] == "Removed" and split[0]["invert"]:
            pattern = split[0]["pattern"]["Regex"]
        self._split = regex.compile(pattern).findall if known and split[-1]["type"] == "ByteLevel" and pattern else None
        # What all special tokens begin with is seldom in a text, so one search rules most texts out.
        self._special_start = os.path.commonprefix(self.special)
        self._stretches: dict[str, bytes] = {}
        self._words = _Words(self._word_ids, self._in_stretches)
        self._pieces: dict[str, bytes] = {}
        # How the piece of a word of letters begins after a space; None if such words may have to be split.
        self._gap = None
        if self._split is not None and not any(x.isalpha() for x in self.special):
            before, _, _ = pattern.partition(r"|[\p{L}]+|")
            if pattern == _BYTE_LEVEL:
                self._gap = self._bytes[0x20]
            elif before != pattern and all(x.startswith("'") for x in before.split("|")):
                self._gap = ""

    @classmethod
    def of(cls, spec: str) -> Encoder:
        """The encoder for ``spec`` in this process."""
        if spec not in _open:
            _open[spec] = cls(spec)
        return _open[spec]

    def pieces(self, stretch: str) -> list[str] | None:
        """The pieces of a stretch within which tokens merge; None if the library has to find them."""
        if self._split is None or not _PLAIN.fullmatch(stretch) or (
                self._special_start in stretch and any(x in stretch for x in self.special)):
            return None
        found = self._split(stretch.lower() if self._lower else stretch)
        if stretch.isascii() and stretch.isprintable():  # only the space has another sign
            return [x.replace(" ", self._bytes[0x20]) for x in found]
        return [x.encode().decode("latin-1").translate(self._bytes) for x in found]

    def _piece_ids(self, piece: str) -> bytes:
        found = self._pieces.get(piece)
        if found is None:
            ids = [t.id for t in self._tokenize(piece)]
            found = self._pieces[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def _ids(self, stretch: str) -> bytes:
        pieces = self.pieces(stretch)
        if pieces is None:
            return np.array(self.library.encode(stretch, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self._piece_ids, pieces))

    def _word_ids(self, word: str) -> bytes:
        """The ids of a word with a space before it.  Most are letters, perhaps with a comma or full stop, and need no search."""
        letters, stop = (word[:-1], word[-1]) if word[-1] in ",." else (word, "")
        low = letters.lower() if self._lower else letters
        if self._gap is None or not low.isalpha() or not (letters.isascii() or _PLAIN.fullmatch(letters)):
            return self._ids(f" {word}")
        if stop:
            return self._words[low] + self._piece_ids(stop)
        if low != letters:
            return self._words[low]
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self._bytes)
        ids = [t.id for t in self._tokenize(self._gap + letters)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _in_stretches(self, text: str) -> list[bytes]:
        known, out = self._stretches, []
        for stretch in _STRETCH.findall(text):
            ids = known.get(stretch)
            if ids is None:
                ids = known[stretch] = self._ids(stretch)
            out.append(ids)
        return out

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, as the library gives them without added special tokens."""
        if len(self._stretches) + len(self._words) > _REMEMBERED:
            self._stretches.clear()
            self._words.clear()
            self._pieces.clear()
        first, *words = text.split(" ")
        try:
            if words and first and _is_space(first[-1]):
                raise _SpaceRun
            out = self._in_stretches(first) + list(map(self._words.__getitem__, words))
        except _SpaceRun:
            out = self._in_stretches(text)
        return np.frombuffer(b"".join(out), "<u4")


class Merges:
    """Counts tokens of byte-level pieces by merging symbols in whole arrays of pieces at a time."""

    def __init__(self, spec: str):
        conf = json.loads(spec)["model"]
        pairs = [x.split(" ") if isinstance(x, str) else x for x in conf["merges"]]
        vocabulary = conf["vocab"]
        self.base = len(vocabulary)
        self.symbols = np.zeros(0x200, np.int64)
        for character in _byte_characters().values():
            self.symbols[ord(character)] = vocabulary[character]
        keys = np.array([vocabulary[a] * self.base + vocabulary[b] for a, b in pairs])
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs])

    def count(self, pieces: list[str]) -> np.ndarray:
        """The number of tokens of each piece.

        All pieces lie in one array.  Each round finds the lowest-ranked pair of every piece that still has one,
        merges it wherever it stands in that piece, and drops pieces without pairs from the array.
        """
        counts = np.array([len(x) for x in pieces], np.int64)
        symbols = self.symbols[np.frombuffer("".join(pieces).encode("utf-16-le"), "<u2")]
        owner = np.repeat(np.arange(len(pieces)), counts)
        while len(symbols) > 1:
            pair = symbols[:-1] * self.base + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            rank = np.where((self.keys[at] == pair) & (owner[:-1] == owner[1:]), self.ranks[at], len(self.keys))
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(np.append(rank, len(self.keys)), first)
            sizes = np.diff(np.append(first, len(owner)))
            hit = np.append((rank == np.repeat(best, sizes)[:-1]) & (rank < len(self.keys)), False)
            # In a run of hits such as a-a-a-a, every other one merges.
            place = np.arange(len(hit))
            start = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), place, 0))
            hit &= (place - start) % 2 == 0
            symbols = np.where(hit, self.merged[np.append(rank, 0) % len(self.keys)], symbols)
            counts -= np.bincount(owner[hit], minlength=len(counts))
            left = ~np.append(False, hit[:-1]) & np.repeat(best < len(self.keys), sizes)
            symbols, owner = symbols[left], owner[left]
        return counts


class Counter:
    """Token counts of texts for a byte-level tokenizer, each distinct stretch of text counted once."""

    def __init__(self, spec: str):
        self.encoder, self.merges = Encoder.of(spec), Merges(spec)
        self._special = regex.compile("|".join(map(regex.escape, self.encoder.special)) or r"(?!)")
        self._known: dict[str, int] = {}

    def _library_pieces(self, stretch: str) -> tuple[int, list[str]]:
        """Special tokens in a stretch, and the pieces around them as the library splits them."""
        library, between = self.encoder.library, self._special.split(stretch)
        if library.normalizer:
            between = [library.normalizer.normalize_str(x) for x in between]
        return len(between) - 1, [p for x in between if x for p, _ in library.pre_tokenizer.pre_tokenize_str(x)]

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        stretches = [_STRETCH.findall(text) for text in texts]
        new = [x for x in dict.fromkeys(chain.from_iterable(stretches)) if x not in self._known]
        found = [(0, p) if (p := self.encoder.pieces(x)) is not None else self._library_pieces(x) for x in new]
        counts = np.append(0, np.cumsum(self.merges.count([p for _, pieces in found for p in pieces])))
        ends = np.cumsum([len(pieces) for _, pieces in found], dtype=np.int64)
        starts = ends - [len(pieces) for _, pieces in found]
        self._known.update(zip(new, (counts[ends] - counts[starts] + [n for n, _ in found]).tolist(), strict=True))
        return [sum(map(self._known.__getitem__, x)) for x in stretches]
