"""Token ids of whole texts, from a public tokenizer's file.

BPE never merges across the borders that a tokenizer's split pattern sets, so a text's ids are
those of its words one after another.  ``WordCache`` remembers the ids of words, several times as fast
as encoding every text anew.
"""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Iterator
from sys import getsizeof

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Memory of a worker for words and their ids, about.
CACHE_BYTES = 192 << 20
#: What a word takes besides its text and ids: its place in the table.
ENTRY_BYTES = 60
#: New words that are encoded as one text.  Longer texts take more time for each word.
WORDS_TOGETHER = 100


def _keeps_lower_ascii(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer's normalizer is known to leave lower-case ASCII words as they are."""
    normalizer = json.loads(tokenizer.to_str())["normalizer"] or {"normalizers": []}
    return all(step["type"] in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase") or step.get("pattern") == {"Regex": "\\s+"}
               for step in normalizer.get("normalizers", [normalizer]))


class WordCache:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer does when it adds no special tokens.

    Words are remembered in two generations: when the newer one has half of ``CACHE_BYTES``, it becomes the older
    one, whose words are forgotten unless they occur again before the next change.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_file(path)
        one, two, capital = map(self._whole, ("a", "a a", "A"))
        self.drops_spaces, self.drops_case = two == one + one, capital == one
        #: Names of special tokens are looked for in whole texts, so texts with one are encoded whole.
        self.special = [self._plain(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: What stands between words that are encoded together; its id occurs in no other word.
        self.border = " \x01 " if self.drops_spaces else "\n"
        self.border_id = self._whole(self.border)[:4]
        self.marks = self._marks_apart() if self.drops_spaces else b""
        self.ascii_tokenizer = self.tokenizer
        if self.drops_spaces and self.drops_case and _keeps_lower_ascii(self.tokenizer):
            self.ascii_tokenizer = Tokenizer.from_file(path)
            self.ascii_tokenizer.normalizer = None  # takes a third of the time and would change nothing
        self.known, self.earlier, self.bytes = {}, {}, 0

    def _marks_apart(self) -> bytes:
        """Punctuation marks that the split pattern always parts from a letter or digit before them."""
        if self.tokenizer.pre_tokenizer is None:
            return b""
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str
        return "".join(m for m in string.punctuation if all(len(pieces(c + m)) == 2 for c in "a1")).encode()

    def _plain(self, text: bytes) -> bytes:
        """The text as its words are looked up."""
        return text.lower() if self.drops_case else text

    def _encode(self, texts: list[str], tokenizer: Tokenizer | None = None) -> list[bytes]:
        found = (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", f.ids).tobytes() for f in found]

    def _whole(self, text: str) -> bytes:
        return self._encode([text])[0]

    def _learn(self, words: set) -> None:
        """Have the ids of all ``words`` at hand."""
        if self.bytes > CACHE_BYTES // 2:
            self.known, self.earlier, self.bytes = {}, self.known, 0
        new = words.difference(self.known)
        found = {w: self.earlier[w] for w in new if w in self.earlier}
        unseen = list(new.difference(found))
        found.update(self._bare_words(unseen) if self.drops_spaces else zip(unseen, self._spaced_words(unseen)))
        self.known.update(found)
        self.bytes += sum(map(getsizeof, found)) + sum(map(getsizeof, found.values())) + ENTRY_BYTES * len(found)

    def _together(self, texts: list[str], tokenizer: Tokenizer | None = None) -> list[bytes]:
        """The ids of each text, encoded by the hundred with borders in between."""
        groups = [self.border.join([*texts[i:i + WORDS_TOGETHER], ""]) for i in range(0, len(texts), WORDS_TOGETHER)]
        ids = np.frombuffer(b"".join(self._encode(groups, tokenizer)), "<u4")
        ends = np.flatnonzero(ids == np.frombuffer(self.border_id, "<u4"))
        if len(ends) != len(texts):  # a text holds the border itself
            return self._encode(texts)
        ids, ends = ids.tobytes(), (ends * 4).tolist()
        return [ids[start:end] for start, end in zip([0, *(e + 4 for e in ends)], ends)]

    def _bare_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of ``words`` and of their new parts.  A word that ends in marks has the ids of what stands before them and
        of the marks, so that it costs little once it was met with others or none."""
        stems = [w.rstrip(self.marks) if self.marks else w for w in words]
        cuts = [len(s) if s[-1:].isalnum() else len(w) for w, s in zip(words, stems)]
        parts = {part for w, at in zip(words, cuts) for part in (w[:at], w[at:])}
        ids = {p: known[p] for known in (self.earlier, self.known) for p in parts if p in known}
        found, new = {}, parts.difference(ids, [b""])
        plain = {p for p in new if p.isascii()}
        for some, tokenizer in ((plain, self.ascii_tokenizer), (new - plain, self.tokenizer)):
            found.update(zip(some, self._together([p.decode() for p in some], tokenizer)))
        ids.update(found)
        ids[b""] = b""
        found.update((w, ids[w[:at]] + ids[w[at:]]) for w, at in zip(words, cuts))
        return found

    def _spaced_words(self, words: list[str]) -> list[bytes | None]:
        """A word's space belongs to its first token.  A word that ends in white space may share a token with what
        follows, so it has no ids of its own."""
        whole = [w for w in words if w[-1:].strip()]
        plain = [w for w in whole if len(w.split()) == 1]
        ids = dict(zip(plain, self._together([" " + w for w in plain])))
        broken = [w for w in whole if w not in ids]  # over several lines
        ids.update(zip(broken, self._encode([" " + w for w in broken])))
        return [ids.get(w) for w in words]

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        for first in range(0, len(texts), 64):
            some = texts[first:first + 64]
            if self.drops_spaces:
                split = [self._plain(t).split() for t in some]
                self._learn(set().union(*split))
            else:
                split = [t.decode().split(" ") for t in some]
                self._learn(set().union(*(words[1:] for words in split)))
            for text, words in zip(some, split):
                yield self._whole(text.decode()) if any(name in self._plain(text) for name in self.special) else self._joined(text, words)

    def _joined(self, text: bytes, words: list) -> bytes:
        if self.drops_spaces:
            return b"".join(map(self.known.__getitem__, words))
        first, *others = words
        if first[-1:].strip():
            try:
                return self._whole(first) + b"".join(map(self.known.__getitem__, others))
            except TypeError:  # a word has no ids of its own
                pass
        return self._whole(text.decode())


_caches: dict[str, WordCache] = {}


def encoder(path: str) -> WordCache:
    """This Python worker's encoder for a tokenizer file."""
    if path not in _caches:
        _caches[path] = WordCache(path)
    return _caches[path]


def encoded(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """The first column of ``batches`` and the ids of the texts in the second, each with ``end_id`` after
    it, a few hundred rows at a time."""
    encode, end = encoder(tokenizer_file).encode, np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            yield part.column(0), [ids + end for ids in encode(part.column(1).to_pylist())]
