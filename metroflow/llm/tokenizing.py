"""Token ids of whole texts, with recurring words encoded once.

The vocabularies used here never join text across the space before a word, so
a text's ids are those of its words, each taken with its leading space, one
after the other.  Most words of a corpus recur: texts are taken in groups whose
different words are looked up once, and each Python worker remembers the ids of
those it met and asks the tokenizer only about new ones.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

WORD_START = re.compile(r"(?<=\S)(?= \S)")
AS_WRITTEN = "\0"  # begins the keys of strings that have no space before them
OTHER_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
UNEVEN = ["  ", " \n", "\n ", AS_WRITTEN, *OTHER_SPACES]
SPACE_OR_BREAK = ("Ġ", "Ċ")  # as byte-level vocabularies write them
PLAIN = r"^\n?[!-~\pL\pN]+$"  # keys without white space but for a line break before the word
RUN = 1000  # words that are Python strings, or given to a tokenizer, at a time
SLICE = 1 << 20  # characters of a very long text handled at a time
TOGETHER = 2 << 20  # characters of all texts whose words are looked up at once


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def even_text(text: str) -> str | None:
    """The text with its first word marked and a space before every line break, if its keys then lie between single spaces."""
    if text[:1] == " " or text[-1:] == " " or any(space in text for space in UNEVEN):
        return None
    return AS_WRITTEN + (text if "\n\n" in text else text.replace("\n", " \n"))


def uneven_keys(text: str) -> list[str]:
    """Cut any text before every single space between two other characters."""
    parts = WORD_START.split(text)
    spaced = [part[:1] == " " and not part[1:2].isspace() and part[1:2] not in ("", AS_WRITTEN) for part in parts]
    return [part[1:] if after else AS_WRITTEN + part for part, after in zip(parts, spaced)]


def word_keys(texts: list[str]) -> tuple[list[int], pa.ListArray]:
    """The words of some texts as keys, and which text each list belongs to.

    A word that had a space before it is its own key, and so is one that begins
    with its line break; everything else is kept as written, after a mark.
    """
    even = [even_text(text) for text in texts]
    order = sorted(range(len(texts)), key=lambda at: even[at] is None)
    keys = pc.split_pattern(pa.array([text for text in even if text is not None], pa.string()), " ")
    rest = (pa.array([uneven_keys(text)], keys.type) for text, found in zip(texts, even) if found is None)
    return order, pa.concat_arrays([keys, *rest])


def slices(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > SLICE and (cut := WORD_START.search(text, start + SLICE)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def runs(keys: pa.Array) -> Iterator[list[str]]:
    """The keys in short lists, as Python strings and a tokenizer's results take many times the memory of an array."""
    return (keys[at : at + RUN].to_numpy(zero_copy_only=False).tolist() for at in range(0, len(keys), RUN))


def id_lists(ids: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The ids from each start to the next, as binary values of little-endian unsigned 32-bit integers."""
    ends = np.append(starts, len(ids)).astype(np.int32) * 4
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4", copy=False))])


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering up to ``remember`` words.

    The ids are those that the tokenizer gives for the whole text: strings of its
    special tokens in a text become these tokens.  Words are remembered in Arrow
    arrays and found by their hashes, which takes a third of the memory that a
    dictionary of Python strings does.
    """

    def __init__(self, definition: str, remember: int = 750_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.remember = remember
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())
        self.hashes, self.places = np.empty(0, np.int64), np.empty(0, np.int64)  # in order of the words' hashes
        vocabulary = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        self.begins[[number for token, number in vocabulary.items() if token[:1] in SPACE_OR_BREAK]] = True
        sample = self.tokenizer.encode(" a\nb c", add_special_tokens=False).ids
        self.keeps_spaces = int(self.begins[sample].sum()) == 3

    def encode(self, text: str) -> bytes:
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of every text in turn; texts are taken in groups, and each different word of a group is looked up once."""
        done, parts, size = [], [], 0  # ``done``: for every text read to its end, the number of parts up to there
        begun: list[bytes] = []
        for text in texts:
            for part in slices(text):
                if size >= TOGETHER:
                    ids = self._encode(parts)
                    yield from self._whole(begun, ids, done)
                    done, parts, size = [], [], 0
                parts.append(part)
                size += len(part)
            done.append(len(parts))
        yield from self._whole(begun, self._encode(parts), done)

    @staticmethod
    def _whole(begun: list[bytes], ids: list[bytes], done: list[int]) -> Iterator[bytes]:
        """Join the parts of the texts that are done; those of one that goes on stay in ``begun``."""
        start = 0
        for end in done:
            yield b"".join([*begun, *ids[start:end]])
            begun.clear()
            start = end
        begun += ids[start:]

    def _encode(self, parts: list[str]) -> list[bytes]:
        order, lists = word_keys(parts)
        words = lists.flatten().dictionary_encode()
        keys, ids = words.dictionary, self.ids
        hashes = np.fromiter(map(hash, chain.from_iterable(runs(keys))), np.int64, len(keys))
        places = self._find(keys, hashes)
        new = np.flatnonzero(places < 0)
        if len(new):
            places[new] = len(ids) + np.arange(len(new))
            unknown = keys.take(pa.array(new))
            ids = pa.concat_arrays([ids, self._learn(unknown)])
            if (room := self.remember - len(self.words)) > 0:
                self._remember(unknown[:room], hashes[new[:room]], ids)
        coded = ids.take(pa.array(places[words.indices.to_numpy()]))
        _, borders, data = coded.buffers()
        ends = np.frombuffer(borders, np.int32, len(coded) + 1)[lists.offsets.to_numpy()].tolist() if len(coded) else [0]
        found = [b""] * len(parts)
        for at, start, end in zip(order, ends, ends[1:]):
            found[at] = data[start:end].to_pybytes()
        del lists, words, keys, ids, coded, borders, data
        pa.default_memory_pool().release_unused()  # else a worker keeps its largest need for good
        return found

    def _find(self, keys: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Where each key is among the remembered words; -1 for those that are not."""
        if not len(self.words):
            return np.full(len(keys), -1)
        places = self.places[np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)]
        same = pc.equal(self.words.take(pa.array(places)), keys).to_numpy(zero_copy_only=False)
        return np.where(same, places, -1)

    def _remember(self, keys: pa.Array, hashes: np.ndarray, ids: pa.Array) -> None:
        places = np.append(self.places, len(self.words) + np.arange(len(keys)))
        hashes = np.append(self.hashes, hashes)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.places = hashes[order], places[order]
        self.words = pa.concat_arrays([self.words, keys])
        self.ids = ids[: len(self.words)]

    def _learn(self, keys: pa.Array) -> pa.Array:
        """The ids of every key.

        Where tokens keep the space or line break before a word, these show where
        its ids begin, so that many plain words are encoded as one text.
        """
        plain = pc.match_substring_regex(keys, PLAIN).to_numpy(zero_copy_only=False) & self.keeps_spaces
        words, others = (runs(keys.filter(pa.array(part))) for part in (plain, ~plain))
        found = pa.concat_arrays([*map(self._ids_of_words, words), *map(self._ids_as_written, others)])
        return found.take(pa.array(np.argsort(np.argsort(~plain, kind="stable"))))

    def _ids_of_words(self, words: list[str]) -> pa.Array:
        text = (" " + " ".join(words)).replace(" \n", "\n")
        [code] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(code.ids, np.uint32)
        return id_lists(ids, np.flatnonzero(self.begins[ids]))

    def _ids_as_written(self, keys: list[str]) -> pa.Array:
        texts = [key[1:] if key[:1] == AS_WRITTEN else key if key[:1] == "\n" else f" {key}" for key in keys]
        lists = [code.ids for code in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, lists), np.int64, len(lists))
        return id_lists(np.fromiter(chain.from_iterable(lists), np.uint32, counts.sum()), np.cumsum(counts) - counts)


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker and tokenizer, so later tasks profit from what earlier ones learned."""
    return WordEncoder(definition)
