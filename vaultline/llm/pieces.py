"""Fast exact encoding with a tokenizers vocabulary: words met before are looked up, not re-encoded.

Most words of a corpus repeat.  A text is cut at single spaces, where these tokenizers never
join anything across, and each piece's ids are remembered as little-endian 32-bit bytes.  A text
is then a join of remembered byte strings, several times faster than encoding it whole.
"""

from __future__ import annotations

import gc
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

END_ID = 2

# A cut before a single space that stands between two visible characters.
_CUT = re.compile(r"(?<=\S)(?= \S)")
# Latin letters, then ASCII marks: the split patterns of the vocabularies cut between the two.
_WORD_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-/:-@\[-`{-~]*)")
_LATIN_WORD = re.compile(r"[A-Za-zÀ-ÖØ-öø-ɏ]+")


class PieceEncoder:
    """Encode texts to ids through a bounded memory of pieces.

    ``encode_many`` encodes a list of strings and yields their id lists.  ``encode_word`` encodes
    one run of Latin letters, with its leading space if it has one, by the vocabulary's model
    alone; it may return None to leave the word to ``encode_many``.  With ``keeps_space`` a piece
    carries the space before it (byte-level and marker vocabularies); without it white space
    yields no ids and is dropped.  ``max_pieces`` bounds the memory; when it is full, all but the
    pieces of the batch at hand are forgotten, which costs time and changes no result.
    """

    def __init__(self, encode_many: Callable[[list[str]], Iterable[list[int]]],
                 encode_word: Callable[[str], list[int] | None], keeps_space: bool,
                 max_pieces: int = 700_000) -> None:
        self._encode_many = encode_many
        self._encode_word = encode_word
        self._keeps_space = keeps_space
        self._max = max_pieces
        # Pieces after a space, by the text behind that space; None marks one that needs its neighbours.
        self._after_space: dict[str, bytes | None] = {}
        # Pieces as they stand.
        self._whole: dict[str, bytes] = {}

    def encode(self, texts: list[str], batch: int = 1000) -> Iterator[bytes]:
        """The ids of each text, in order, as little-endian unsigned 32-bit integers."""
        for i in range(0, len(texts), batch):
            collecting = gc.isenabled()
            gc.disable()  # a batch makes millions of strings and no cycles; scanning them takes a third of the time
            try:
                encoded = self._encode_batch(texts[i:i + batch])
            finally:
                if collecting:
                    gc.enable()
            yield from encoded

    def _encode_batch(self, texts: list[str]) -> list[bytes]:
        split = [t.split(" ") for t in texts]
        if not self._keeps_space:
            self._learn(self._whole, set().union(*split), "")
            return [b"".join(map(self._whole.__getitem__, parts)) for parts in split]
        self._learn(self._after_space, set().union(*(p[1:] for p in split)), " ")
        out: list[bytes | None] = []
        uneven: list[int] = []
        self._learn(self._whole, {p[0] for p in split}, "")
        for i, parts in enumerate(split):
            first, rest = parts[0], parts[1:]
            joined = None
            if not rest or not first or not first[-1].isspace():
                try:
                    joined = self._whole[first] + b"".join(map(self._after_space.__getitem__, rest))
                except TypeError:  # white space beside a space: runs of it are encoded together
                    pass
            if joined is None:
                uneven.append(i)
            out.append(joined)
        if uneven:
            runs = [_CUT.split(texts[i]) for i in uneven]
            self._learn(self._whole, set().union(*runs), "")
            for i, parts in zip(uneven, runs):
                out[i] = b"".join(map(self._whole.__getitem__, parts))
        return out

    def _learn(self, memory: dict, wanted: set[str], before: str) -> None:
        new = [p for p in wanted if p not in memory]
        if len(memory) + len(new) > self._max:
            # Frequent pieces occur in every batch, so keeping this batch's own keeps them.
            kept = {p: memory[p] for p in wanted if p in memory}
            memory.clear()
            memory.update(kept)
        other, marks = [], {}
        for p in new:
            if m := _WORD_AND_MARKS.fullmatch(p):
                word, tail = m.groups()
                ids = memory.get(word) if tail else None
                if ids is None and (found := self._encode_word(before + word)) is not None:
                    ids = array("I", found).tobytes()
                if ids is not None:
                    if tail and tail not in marks:
                        marks[tail] = array("I", next(iter(self._encode_many([tail])))).tobytes()
                    memory[p] = ids + marks[tail] if tail else ids
                    continue
            elif before and (not p or p[0].isspace() or p[-1].isspace()):
                memory[p] = None
                continue
            other.append(p)
        memory.update(zip(other, (array("I", ids).tobytes() for ids in self._encode_many([before + p for p in other]))))


def _byte_characters() -> list[str]:
    """The characters by which byte-level vocabularies write bytes: visible Latin-1 stands for itself."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


@lru_cache(maxsize=4)
def file_encoder(path: str) -> PieceEncoder:
    """The encoder of a byte-level BPE tokenizers file, kept for the life of a worker process.

    A file with a normaliser is taken to lower-case and to drop white space; one without keeps
    both.  Strings of special tokens inside a text are encoded as ordinary text.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    keeps_space = tokenizer.normalizer is None
    tokenize, characters = tokenizer.model.tokenize, _byte_characters()
    space = characters[32]

    def encode_many(texts: list[str]) -> Iterable[list[int]]:
        return (e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def encode_word(word: str) -> list[int] | None:
        if not keeps_space:
            word = word.lower()
            if not _LATIN_WORD.fullmatch(word):
                return None
        if word.isascii():  # letters stand for themselves
            word = word.replace(" ", space)
        else:
            word = "".join([characters[b] for b in word.encode()])
        return [t.id for t in tokenize(word)]

    return PieceEncoder(encode_many, encode_word, keeps_space)
