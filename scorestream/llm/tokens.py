"""Token ids of whole texts from a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

BLOCK = 1 << 24  # characters encoded at a time
WORDS_KEPT = 1 << 14  # words whose encodings, large objects of the library, are kept at a time
STRUNG = 64  # words encoded as one text
_CUT = re.compile(r"(?<=[A-Za-z0-9])[ \n]")
_LONG_GAP = re.compile(r"\s\s(?:\s|\Z)")
_GAPS = ("  ", "\n\n", "\n ", " \n", *"\t\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000", *map(chr, range(0x2000, 0x200B)))
# Words of Latin letters, digits and ASCII marks, but for the apostrophe, which has split rules of its own.
_PLAIN = r"\A\n?[0-9A-Za-zÀ-ÖØ-öø-ɏ!-&(-/:-@\[-`{-~]+\z"
# The same characters as a byte-level vocabulary writes them, and the pieces that its split rule makes of them.
_LETTERS, _MARKS = "A-Za-zÃ-É¡-¿Ģ-Ń", r"!-&(-/:-@\[-`{-~"
_PLAIN_TOKEN = re.compile(f"[0-9{_LETTERS}{_MARKS}ĠĊ]+")
_ONE_PIECE = re.compile(f"Ġ?(?:[{_LETTERS}]+|[0-9]+|[{_MARKS}]+)|Ġ+|Ċ+")


class TextEncoder:
    """Encodes texts with a byte-level BPE vocabulary, each distinct word of a block once.

    The vocabulary's split rule begins a new piece at the blank after a word, and in a
    gap of two blanks between them.  So the ids of a text are those of its words in a row,
    each with the blank before it.  Parts with longer gaps are encoded as they are.  Names
    of special tokens in a text are plain text.

    Splitting takes the library longer than encoding, so plain words are encoded unsplit,
    provided that no token of the vocabulary reaches over a place where they would be split.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.unsplit = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = self.unsplit.encode_special_tokens = True
        tokens = self.tokenizer.get_vocab(with_added_tokens=False)
        if all(map(_ONE_PIECE.fullmatch, filter(_PLAIN_TOKEN.fullmatch, tokens))):
            self.unsplit.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        names = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(names.values()) + 1, dtype=np.int64)
        # A byte-level vocabulary writes every byte as one character.
        self.sizes[list(names.values())] = list(map(len, names))

    def _encoded(self, texts: list[str], tokenizer: Tokenizer) -> list[np.ndarray]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)  # keeps no offsets
        return [np.frombuffer(array("I", f.ids), dtype="<u4") for f in found]

    def _word_ids(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all ``words``, where those of each word start among them, and how many it has.

        Each word stands for a blank and itself, or for itself after a line feed.
        """
        kinds = np.where(pc.match_substring_regex(words, _PLAIN), 0, 1)
        others = np.flatnonzero(kinds)
        kinds[others] += np.array([not w or w[-1].isspace() for w in words.take(pa.array(others)).to_pylist()], dtype=bool)
        order = np.argsort(kinds, kind="stable")
        words, ids, at = words.take(pa.array(order)), [np.empty(0, dtype="<u4")], 0
        # Words keep their ids when strung together, which is cheaper to encode, unless they end with a blank.
        for n, strung, tokenizer in zip(np.bincount(kinds, minlength=3).tolist(), (STRUNG, STRUNG, 1), (self.unsplit, self.tokenizer, self.tokenizer)):
            for start in range(at, at + n, WORDS_KEPT):
                end = min(start + WORDS_KEPT, at + n)
                rows = pa.ListArray.from_arrays(pa.array([*range(start, end, strung), end], pa.int32()), words)
                texts = [f" {text}".replace(" \n", "\n") for text in pc.binary_join(rows, " ").to_pylist()]
                ids += self._encoded(texts, tokenizer)
            at += n
        ids = np.concatenate(ids)
        ends = np.cumsum(np.asarray(pc.binary_length(words)) + ~np.asarray(pc.starts_with(words, "\n")))
        cuts = np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1
        starts, counts = np.empty((2, len(words)), dtype=np.int32)
        starts[order], counts[order] = np.append(0, cuts)[:-1], np.diff(cuts, prepend=0)
        return ids, starts, counts

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Little-endian unsigned 32-bit ids of each text; a null text has none."""
        ids: list[list[np.ndarray]] = [[np.empty(0, dtype="<u4")] for _ in texts]
        for block in _blocks(texts):
            places, firsts, rests = zip(*block)
            rest_words = pc.split_pattern(pa.array(rests, pa.string()), " ")
            words = rest_words.flatten().dictionary_encode()
            known, starts, counts = self._word_ids(words.dictionary)
            which = np.asarray(words.indices)
            counts = counts[which]
            ends = np.cumsum(counts, dtype=np.int32)
            wanted = np.repeat(starts[which] - ends + counts, counts)
            wanted += np.arange(len(wanted), dtype=np.int32)
            text_ends = np.append(0, ends)[np.cumsum(pc.list_value_length(rest_words).fill_null(0))]
            for at, first, rest in zip(places, self._encoded(list(firsts), self.tokenizer), np.split(known[wanted], text_ends[:-1])):
                ids[at] += [first, rest]
        return list(map(np.concatenate, ids))


def _blocks(texts: list[str | None]) -> Iterator[list[tuple[int, str, str | None]]]:
    """All texts as (their place, how they begin, the words after a blank), about ``BLOCK`` characters at a time."""
    block, held = [], 0
    for at, text in enumerate(texts):
        start = 0
        while text and start < len(text):
            cut = _CUT.search(text, start + BLOCK - held)
            end = cut.start() if cut else len(text)
            part = text[start:end]
            if any(map(part.__contains__, _GAPS)) and _LONG_GAP.search(part):
                block.append((at, part, None))
            else:
                first, blank, rest = part.replace("\n", " \n").partition(" ")
                block.append((at, first, rest if blank else None))
            start, held = end, held + end - start
            if held >= BLOCK:
                yield block
                block, held = [], 0
    if block:
        yield block


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches`` in parts of about ``BLOCK`` bytes, enough for most words to be met again."""
    for batch in batches:
        rows = max(1, BLOCK * batch.num_rows // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of one vocabulary file, made once per Python process."""
    return TextEncoder(path)
