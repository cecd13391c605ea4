"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments at spaces that no token crosses. A tree over the
segments holds, at every node, how many characters and tokens lie below it.
An edit re-encodes the segments that it touches, with the one around each of
its ends, and updates the sums on the way to the root.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from flightmart.llm.encoding import word_encoder

#: Characters of a segment at least, but for the last one.
SEGMENT = 256
#: A segment that edits have grown beyond this is cut anew.
LARGEST_SEGMENT = 8 * SEGMENT
BATCH = 1024


def segments(text: str) -> list[str]:
    """Cut ``text`` before spaces that follow a visible character, about every :data:`SEGMENT` characters."""
    found, start = [], 0
    while True:
        cut = text.find(" ", start + SEGMENT)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            return [*found, text[start:]] if text[start:] else found
        found.append(text[start:cut])
        start = cut


class CountedText:
    """A text whose token count is kept up to date under edits."""

    def __init__(self, leaves: list[str], tokens: list[int], count: Callable[[str], int]) -> None:
        self.count, self.encoded_chars = count, 0
        self._build(leaves, tokens)

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def _build(self, leaves: list[str], tokens: list[int]) -> None:
        self.leaves, self.width = leaves, 1 << max(len(leaves) - 1, 0).bit_length()
        empty = [0] * (self.width - len(leaves))
        self.chars = [0] * self.width + [*map(len, leaves), *empty]
        self.tokens = [0] * self.width + [*tokens, *empty]
        for node in range(self.width - 1, 0, -1):
            for sums in (self.chars, self.tokens):
                sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _find(self, at: int) -> tuple[int, int]:
        """The segment that holds character ``at``, and where it starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if at - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.leaves[leaf] = text
        node, chars, tokens = leaf + self.width, len(text) - self.chars[leaf + self.width], tokens - self.tokens[leaf + self.width]
        while node:
            self.chars[node] += chars
            self.tokens[node] += tokens
            node //= 2

    def edit(self, at: int, remove: int, insert: str) -> None:
        """Replace ``remove`` characters from ``at`` by ``insert``; both are held within the text."""
        size = self.chars[1]
        at = min(max(at, 0), size)
        end = min(at + max(remove, 0), size)
        if not size:
            leaves = segments(insert)
            self.encoded_chars += len(insert)
            self._build(leaves, [self.count(x) for x in leaves])
            return
        first, start = self._find(max(at - 1, 0))
        last, last_start = self._find(min(end, size - 1))
        after = last_start + len(self.leaves[last])
        joined = "".join(self.leaves[first:last + 1])
        joined = joined[:at - start] + insert + joined[end - start:]
        # The next segment starts with a space, which must still follow a visible character.
        while after < size and (not joined or joined[-1].isspace()):
            last, last_start = self._find(after)
            joined += self.leaves[last]
            after += len(self.leaves[last])
        self.encoded_chars += len(joined)
        if len(joined) > LARGEST_SEGMENT:
            new = segments(joined)
            leaves = self.leaves[:first] + new + self.leaves[last + 1:]
            tokens = self.tokens[self.width:]
            self._build(leaves, tokens[:first] + [self.count(x) for x in new] + tokens[last + 1:len(self.leaves)])
            return
        self._set(first, joined, self.count(joined) if joined else 0)
        for leaf in range(first + 1, last + 1):
            self._set(leaf, "", 0)


def count_segments(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``segments`` and ``segment_tokens`` of every whole text: what a later edit starts from.

    ``tokenizer_json`` is a byte-level tokenizer. Null texts have no segments.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shipped.value, True, plain_special=True)
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.slice(at, BATCH)
                leaves = [segments(t.as_py() or "") for t in part["text"]]
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"].cast(pa.int64()), pa.array(leaves, pa.list_(pa.string())),
                    pa.array([[len(encoder.ids(x)) // 4 for x in own] for own in leaves], pa.list_(pa.int32()))],
                    ["doc_id", "segments", "segment_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, segments array<string>, segment_tokens array<int>")


def apply_edits(counted: DataFrame, tokenizer_json: str) -> DataFrame:
    """Apply each row's ``edits`` in order to what :func:`count_segments` returned.

    An edit is a struct of ``at``, ``remove`` (characters, in the text as the
    edits before left it) and ``insert``; null edits and null fields change
    nothing. Returns ``doc_id``, the new ``segments`` and ``segment_tokens``,
    ``tokens_before``, ``n_tokens`` and ``encoded_chars``, the characters that
    had to be encoded again.
    """
    shipped = counted.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shipped.value, True, plain_special=True)
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                rows = []
                for row in batch.slice(at, BATCH).to_pylist():
                    text = CountedText(row["segments"], row["segment_tokens"], lambda x: len(encoder.ids(x)) // 4)
                    before = text.n_tokens
                    for e in row["edits"] or []:
                        if e is not None:
                            text.edit(e["at"] or 0, e["remove"] or 0, e["insert"] or "")
                    kept = [(x, n) for x, n in zip(text.leaves, text.tokens[text.width:]) if x]
                    rows.append((row["doc_id"], [x for x, _ in kept], [n for _, n in kept], before, text.n_tokens, text.encoded_chars))
                types = [pa.int64(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                    ["doc_id", "segments", "segment_tokens", "tokens_before", "n_tokens", "encoded_chars"])

    return counted.select("doc_id", "segments", "segment_tokens", "edits").mapInArrow(
        run, "doc_id long, segments array<string>, segment_tokens array<int>, tokens_before long, n_tokens long, encoded_chars long")
