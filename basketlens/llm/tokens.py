"""Token ids of texts from a word-level BPE tokenizer file, with repeated words encoded once.

The tokenizer splits at white space and drops it, so a text's ids are the ids
of its white-space separated words in order. Encoding each distinct word once
per task is many times cheaper than encoding whole texts.
"""

from __future__ import annotations

import os
from array import array
from functools import cache
from unicodedata import is_normalized, normalize

import numpy as np

CACHED_WORDS = 300_000
LONGEST_CACHED_WORD = 64
#: Marks that often follow a word; "|" and ">" are left out because special tokens end with them.
CLOSING_MARKS = b".,;:!?*#%$&"
#: Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


class WordTokenizer:
    """Encodes UTF-8 texts; keeps the ids of about ``CACHED_WORDS`` words in memory, as long as it lives.

    Python workers outlive their tasks: make one for each task, so that idle workers hold no words.
    """

    def __init__(self, path: str):
        self._tokenizer = _loaded(path)
        self._known: dict[bytes, bytes] = {}

    def ids(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """Each text's ids as little-endian unsigned 32-bit numbers; none for a null or empty text."""
        # The tokenizer lower-cases all but its special tokens, which start with "<|".
        split = [(t if b"<|" in t else t.lower()).split() if t else [] for t in texts]
        known = self._known
        words = set().union(*split)
        new = words.difference(known)
        if len(known) + 2 * len(new) > CACHED_WORDS:
            # Words that are in use again are likely to be common.
            common = {w: known[w] for w in words.difference(new)}
            known.clear()
            known.update(common)
        if new:
            self._learn(new)
        found = [np.frombuffer(b"".join(map(known.__getitem__, own)), dtype="<u4") for own in split]
        for w in new:
            if len(w) > LONGEST_CACHED_WORD:
                del known[w]
        return found

    def _learn(self, words: set[bytes]) -> None:
        """Encode words; a letter and the marks after it belong to different tokens, if it is still one when normalised.

        A word of lower-case letters has nothing to normalise or split, so it goes
        to the merge rules at once.
        """
        marked = [w for w in words if w[-1] in CLOSING_MARKS]
        stems = {w: stem for w in marked if _ends_with_letter(stem := w.rstrip(CLOSING_MARKS))}
        tails = {w: w[len(stem):] for w, stem in stems.items()}
        whole = words.difference(stems) | {*stems.values(), *tails.values()}.difference(self._known)
        merge, other = self._tokenizer.model.tokenize, []
        for w in whole:
            if w.isalpha() and w.islower():  # true of bytes only if all are ASCII letters
                self._known[w] = array("I", [p.id for p in merge(w.decode("ascii"))]).tobytes()
                continue
            text = w.decode("utf-8", "replace")
            if text.isalpha() and text == text.lower() and is_normalized("NFC", text):
                pieces = merge(w.decode("latin-1").translate(BYTE_CHARACTERS))
                self._known[w] = array("I", [p.id for p in pieces]).tobytes()
            else:
                other.append((w, text))
        encoded = self._tokenizer.encode_batch_fast([text for _, text in other], add_special_tokens=False)
        self._known.update((w, array("I", e.ids).tobytes()) for (w, _), e in zip(other, encoded))
        self._known.update((w, self._known[stem] + self._known[tails[w]]) for w, stem in stems.items())


def _ends_with_letter(word: bytes) -> bool:
    """Whether the last token of a word consists of letters once the word is normalised.

    Some letters become a letter and a combining sign, which belongs to the marks that follow.
    """
    if word[-1:].isalpha():  # true of bytes only for ASCII letters
        return True
    last = word.decode("utf-8", "replace")[-1:]
    return normalize("NFC", last).lower()[-1:].isalpha()


@cache
def _loaded(path: str):
    """The tokenizer of a file; loaded once per Python process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
