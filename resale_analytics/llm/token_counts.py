"""Token counts of whole texts, as the ``tokenizers`` library gives them.

An Arrow function returns lengths only. No token crosses a space, so a text is
counted as the sum over its words. Words that a worker has met before come
from its memory; the others are encoded in batches of about equal size in
bytes. A long text is read in segments that end at a space.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters of a text that are split into words at a time.
SEGMENT = 1 << 20
#: Bytes of new words that go to the library in one call.
BATCH_BYTES = 1 << 16
#: Words a worker remembers before it starts anew.
REMEMBERED = 1_500_000

_counters: dict[str, WordCounter] = {}


class WordCounter:
    """Counts tokens with one tokenizer and remembers words."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.known: dict[str, int] = {"": 0}

    def learn(self, words: set[str]) -> None:
        """Encode new words, without a closing comma or full stop where that is a token of its own.

        A letter is never in one token with the mark after it, so "end." counts as "end" and ".".
        """
        if len(self.known) > REMEMBERED:
            self.known = {"": 0}
        known, marked, plain = self.known, [], set()
        for word in words:
            if word[-1:] in (".", ",") and word[:-1].isalpha() and word.isascii():
                marked.append(word)
                plain.update((word[:-1], word[-1]))
            else:
                plain.add(word)
        batch, size = [], 0
        for word in plain:
            if word not in known:
                batch.append(word)
                size += len(word)
                if size >= BATCH_BYTES:
                    self._encode(batch)
                    batch, size = [], 0
        self._encode(batch)
        for word in marked:
            known[word] = known[word[:-1]] + known[word[-1]]

    def _encode(self, batch: list[str]) -> None:
        for word, encoded in zip(batch, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)):
            self.known[word] = len(encoded)

    def count(self, text: str) -> int:
        total = 0
        for segment in segments(text):
            words = segment.split(" ")
            try:
                total += sum(map(self.known.__getitem__, words))
            except KeyError:
                known = self.known
                self.learn({w for w in words if w not in known})
                get = self.known.get
                missing = {w for w in words if get(w) is None}  # the memory was emptied meanwhile
                if missing:
                    self.learn(missing)
                total += sum(map(self.known.__getitem__, words))
        return total


def segments(text: str) -> Iterator[str]:
    """The text in parts of about SEGMENT characters, cut at spaces; a space at a cut is left out."""
    start = 0
    while len(text) - start > SEGMENT:
        end = text.find(" ", start + SEGMENT)
        if end < 0:
            break
        yield text[start:end]
        start = end + 1
    yield text[start:] if start else text


def token_count(text: Column, definition: str) -> Column:
    """Number of tokens of ``text``; a null text has none.

    ``definition`` is the JSON text of a tokenizer that drops white space.
    """
    key = str(hash(definition))

    @F.arrow_udf("long")
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if key not in _counters:
            _counters[key] = WordCounter(definition)
        counter = _counters[key]
        for batch in batches:
            yield pa.array([counter.count(t.as_py() or "") for t in batch], pa.int64())

    return lengths(text)
