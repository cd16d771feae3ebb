"""Subword ids of whole texts, with each distinct word tokenised once per task."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

TAILS = ",.!?;:"
LETTERS = "".join(c for c in map(chr, range(0x100)) if c.isalpha())
PLAIN = re.compile(f"[{LETTERS}]+")
NO_SPACE = "\x1c\x1d\x1e\x1f"  # characters that split() takes for white space and tokenizers do not
MOST_WORDS = 650_000  # of a task's word cache; it is emptied when full


class Subwords:
    """Encodes texts with a tokenizer that never joins characters across white space.

    The text is then encoded word by word, and most words repeat. Words of plain letters, which
    the tokenizer must normalise one by one and keep together, go straight to its model.
    ``definition`` is the tokenizer's JSON text.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        normalize, split = self.tokenizer.normalizer.normalize_str, self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = str.maketrans({c: split(normalize(c))[0][0] for c in LETTERS})
        self.words: dict[str, bytes] = {}

    def plain(self, word: str) -> str:
        """What the word's ids spell: the normalised word without white space."""
        return "".join(self.tokenizer.normalizer.normalize_str(word).split())

    def of_words(self, words: Sequence[str]) -> list[bytes]:
        """The ids of each word. A trailing mark is a token run of its own, so only the word before it is remembered."""
        missing = set(words).difference(self.words)
        if missing and len(self.words) > MOST_WORDS:
            self.words.clear()
            missing = set(words)
        stems = {w: w.rstrip(TAILS) for w in missing if w[-1:] in TAILS and w.isascii()}
        stems = {w: stem for w, stem in stems.items() if stem[-1:].isalnum()}
        parts = missing.difference(stems).union(stems.values(), [w[len(stem) :] for w, stem in stems.items()])
        new, tokenize = [], self.tokenizer.model.tokenize
        for word in parts.difference(self.words):
            if PLAIN.fullmatch(word):
                self.words[word] = b"".join([t.id.to_bytes(4, "little") for t in tokenize(word.translate(self.spelling))])
            else:
                new.append(word)
        for word, made in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.words[word] = np.array(made.ids, "<u4").tobytes()
        known, marked = self.words, {w: self.words[stem] + self.words[w[len(stem) :]] for w, stem in stems.items()}
        return [known[w] if w in known else marked[w] for w in words]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        for text in texts:
            words = (text or "").split()
            if any(c in (text or "") for c in NO_SPACE):
                words = [w for w in re.split(rf"[^\S{NO_SPACE}]+", text) if w]
            yield b"".join(self.of_words(words))
