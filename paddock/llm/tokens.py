"""Token ids of whole texts, with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer

from paddock.llm.words import Block, word_blocks

WORD_BPE = "word_bpe_49k.json"
MAX_WORDS = 3_000_000  # words whose ids a worker remembers, in about 25 bytes each
WORDS_AT_ONCE = 8_192  # while a word is encoded, it takes far more memory than its ids do


def tokenizer_path(folder: str | None = None, name: str = WORD_BPE) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

# Byte-level vocabularies write each byte as a letter: printable ones as themselves, the others from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: chr(256 + i) for i, b in enumerate(x for x in range(256) if x not in _PRINTABLE)}


# Capitals that only form one letter with the mark behind them once they are lower-cased.
LATE_LETTERS = re.compile(rb"[HJTWY]\xcc[\x88\x8a\x8c\xb1]")


class WordEncoder:
    """Ids as little-endian unsigned 32-bit integers, for tokenizers that never join text across white space.

    Each distinct word is encoded once and found again by its 64-bit hash, which gives the same ids
    as encoding the whole text. The model must be a byte-level BPE that ignores case and whose
    pre-tokenizer takes runs of letters whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.plain = Tokenizer(self.tokenizer.model)  # for words that need no normalizing or splitting
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.kind = np.min_scalar_type(self.vocabulary - 1)
        self.special = [x.content.lower().encode() for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.stops = {x: self._encode(self.tokenizer, [chr(x)])[0] for x in b".,"}
        self._forget()

    def _forget(self) -> None:
        self.keys = np.array([np.iinfo(np.uint64).max], dtype=np.uint64)
        self.start, self.count = np.zeros(1, dtype=np.uint32), np.zeros(1, dtype=np.uint32)
        self.ids = np.zeros(0, dtype=self.kind)

    def _encode(self, tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of words in which A-Z are lower-cased."""
        out, ends, plain, others = [b""] * len(words), [b""] * len(words), {}, {}
        for i, word in enumerate(words):
            text = word.decode()
            # A stop after a letter is always a token of its own. Some letters end in a mark once lower-cased.
            if word[-1] in b".," and text[-2:-1].lower()[-1:].isalpha():
                ends[i] = self.stops[word[-1]]
                word, text = word[:-1], text[:-1]
            if word.isalpha():
                plain.setdefault(text, []).append(i)
            elif text.isalpha() and text == text.lower() and is_normalized("NFC", text):
                plain.setdefault(word.decode("latin-1").translate(BYTE_LETTERS), []).append(i)
            else:
                others.setdefault(text, []).append(i)
        for tokenizer, found in ((self.plain, plain), (self.tokenizer, others)):
            for ids, places in zip(self._encode(tokenizer, list(found)), found.values()):
                for i in places:
                    out[i] = ids + ends[i]
        return out

    def _slots(self, block: Block) -> np.ndarray:
        """For each word of the block, its place among the known words; new ones are learnt."""
        unique, sample, inverse = np.unique(block.hashes, return_index=True, return_inverse=True)
        new = self.keys[np.searchsorted(self.keys, unique)] != unique
        if new.any():
            starts, ends, ids = block.starts[sample[new]], block.ends[sample[new]], []
            for at in range(0, len(starts), WORDS_AT_ONCE):
                places = zip(starts[at:at + WORDS_AT_ONCE].tolist(), ends[at:at + WORDS_AT_ONCE].tolist())
                ids += self.encode_words([block.data[a:b].lower() for a, b in places])
            count = np.array([len(x) // 4 for x in ids])
            place, at = np.searchsorted(self.keys, unique[new]), len(self.ids) + np.cumsum(count) - count
            self.keys = np.insert(self.keys, place, unique[new])
            self.start, self.count = np.insert(self.start, place, at), np.insert(self.count, place, count)
            self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), dtype="<u4").astype(self.kind)])
        return np.searchsorted(self.keys, unique)[inverse]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text, without special tokens added."""
        special = [i for i, text in enumerate(texts) if b"<" in text and any(x in text.lower() for x in self.special)
                   or b"\xcc" in text and LATE_LETTERS.search(text)]
        out = [b""] * len(texts)
        for block in word_blocks([b"" if i in special else x for i, x in enumerate(texts)] if special else texts, fold=True):
            if len(self.keys) > MAX_WORDS:
                self._forget()
            slots = self._slots(block)
            count = self.count[slots].astype(np.int64)
            ends = np.concatenate(([0], np.cumsum(count)))
            ids = self.ids[np.repeat(self.start[slots] - ends[:-1], count) + np.arange(ends[-1])].astype("<u4")
            cuts = ends[block.at].tolist()
            for i, (a, b) in enumerate(zip(cuts, cuts[1:]), block.first):
                out[i] += ids[a:b].tobytes()
        for i in special:
            out[i] = self._encode(self.tokenizer, [texts[i].decode()])[0]
        return out


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each file and worker, so that its words stay known between tasks."""
    return WordEncoder(path)
