"""Token ids of many texts, encoding each different piece of text only once per process.

A byte-level tokenizer never joins a word with the white space after it, so a text's ids are
the ids of its pieces (white space and the word that follows) put together. Pieces repeat, so
their ids are kept in a table and only new ones go to the tokenizer.
"""

import functools
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanbook.llm.text_arrays import hash_words, mix, ragged, text_bytes

#: Pieces kept per process before the table starts anew.
MAX_PIECES = 1_000_000
#: White space outside ASCII: texts that have it are given to the tokenizer whole.
RARE_SPACE = "[\\x1c-\\x1f\u0085   -     　]"


class PieceEncoder:
    """Encodes batches of texts with one tokenizer file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        # a byte-level token is written with one character per byte
        self.token_bytes = np.array([len(self.tokenizer.id_to_token(i) or "")
                                     for i in range(self.tokenizer.get_vocab_size())])
        self._forget()

    def _forget(self):
        self.known = np.empty(0, np.uint64)  # sorted hashes of pieces
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and how many each text has."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = np.flatnonzero(pc.match_substring_regex(texts, RARE_SPACE).to_numpy(zero_copy_only=False))
        pieces, cuts = self._pieces(texts)
        hashes = self._hashes(*pieces)
        distinct, at, row = np.unique(hashes, return_index=True, return_inverse=True)
        self._learn(distinct, at, *pieces)
        row = np.searchsorted(self.known, distinct)[row]
        ids = self.ids[ragged(self.starts[row], self.lengths[row])]
        ends = np.append(0, np.cumsum(self.lengths[row]))[cuts]
        counts = np.diff(ends)
        if len(whole):
            parts = np.split(ids, ends[1:-1])
            for i, encoded in zip(whole, self._library(texts.take(pa.array(whole)).to_pylist())):
                parts[i] = encoded
            ids, counts = np.concatenate(parts), np.array([len(p) for p in parts])
        return ids, counts

    def _library(self, strings):
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]

    def _pieces(self, texts):
        """Bytes of all texts with start and end of each piece, and each text's first piece."""
        words = hash_words(texts, b" \t\n\x0b\x0c\r")
        data, offsets = text_bytes(texts)
        starts = np.append(0, words.ends[:-1]) if len(words.ends) else words.ends
        first = np.flatnonzero(np.diff(words.offsets))  # texts that have a word
        starts[words.offsets[first]] = offsets[first]
        ends = words.ends
        # white space after a text's last word, or a text of white space, is a piece by itself
        last = np.where(np.diff(words.offsets) > 0, np.append(ends, 0)[words.offsets[1:] - 1], offsets[:-1])
        tail = np.flatnonzero(last < offsets[1:])
        starts, ends = np.append(starts, last[tail]), np.append(ends, offsets[1:][tail])
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], ends[order]
        return (data, starts, ends, np.append(words.hashes, np.zeros(len(tail), np.uint64))[order]), \
            np.searchsorted(starts, offsets)

    def _hashes(self, data, starts, ends, word_hashes):
        """Hash of white space, word and length. Almost every piece has one space before its word."""
        space = np.zeros(len(starts), np.uint64)
        left = starts.copy()
        while True:
            more = np.flatnonzero(left < ends)
            more = more[_IS_SPACE[data[left[more]]]]
            if not len(more):
                return mix(word_hashes ^ mix(space + np.uint64(1)))
            space[more] = space[more] * np.uint64(257) + data[left[more]]
            left[more] += 1

    def _learn(self, new, at, data, starts, ends, _):
        if len(self.known) > MAX_PIECES:
            self._forget()
        if len(self.known):
            place = np.minimum(np.searchsorted(self.known, new), len(self.known) - 1)
            fresh = self.known[place] != new
            new, at = new[fresh], at[fresh]
        if not len(new):
            return
        lengths = ends[at] - starts[at]
        ids, counts = self._encode_joined(data[ragged(starts[at], lengths)], lengths)
        known = np.append(self.known, new)
        order = np.argsort(known)
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(counts) - counts)[order]
        self.lengths = np.append(self.lengths, counts)[order]
        self.ids, self.known = np.append(self.ids, ids), known[order]

    def _encode_joined(self, data, lengths):
        """Ids of new pieces. They are encoded as one text and told apart by their bytes, except
        those that could merge with a neighbour: without white space first, or nothing else."""
        ends = np.cumsum(lengths)
        merges = ~_IS_SPACE[data[ends - lengths]] | _IS_SPACE[data[ends - 1]]
        ids, counts = [], np.empty(len(lengths), np.int64)
        apart, joined = np.flatnonzero(merges), np.flatnonzero(~merges)
        order = np.concatenate([apart, joined])
        if len(apart):
            ids = self._library([data[ends[i] - lengths[i]:ends[i]].tobytes().decode() for i in apart])
            counts[apart] = [len(i) for i in ids]
        if len(joined):
            text = data[ragged((ends - lengths)[joined], lengths[joined])].tobytes().decode()
            ids.append(self._library([text])[0])
            byte_ends = np.cumsum(self.token_bytes[ids[-1]])
            counts[joined] = np.diff(np.searchsorted(byte_ends, np.cumsum(lengths[joined])) + 1, prepend=0)
        ids = np.concatenate(ids)
        firsts = np.empty(len(lengths), np.int64)
        firsts[order] = np.cumsum(counts[order]) - counts[order]
        return ids[ragged(firsts, counts)], counts


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(b" \t\n\x0b\x0c\r")] = True


@functools.cache
def encoder(path: str) -> PieceEncoder:
    """This process's encoder for a tokenizer file."""
    return PieceEncoder(path)
