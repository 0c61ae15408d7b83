"""Token counts that follow edits without encoding documents anew.

A document is cut into leaves at spaces before words, where a tokenizer always
starts a new piece whatever stands before. A segment tree over the leaves holds
their lengths and token counts. An edit re-encodes only the leaves that it
touches, with one character of context on either side, and updates the sums
above them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.llm.tokenizing import CUT, Encoder, encoder

#: Characters of a leaf, about.
LEAF = 400


class CountTree:
    """A text's leaves under a binary tree of (characters, tokens) sums."""

    def __init__(self, text: str, encode: Encoder):
        self.encode = encode
        self._build(text)

    def _count(self, text: str) -> int:
        return len(self.encode.encode(text)) // self.encode.width if text else 0

    def _build(self, text: str) -> None:
        leaves, at = [], 0
        while at < len(text):
            cut = CUT.search(text, at + LEAF) if self.encode.cuts else None
            end = cut.start() if cut else len(text)
            leaves.append(text[at:end])
            at = end
        self.leaves = leaves or [""]
        self.base = 1 << (len(self.leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.base), [0] * (2 * self.base)
        for i, leaf in enumerate(self.leaves, self.base):
            self.chars[i], self.tokens[i] = len(leaf), self._count(leaf)
        for i in range(self.base - 1, 0, -1):
            self._sum(i)

    def _sum(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def _find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        i, start = 1, 0
        while i < self.base:
            i *= 2
            if position - start >= self.chars[i]:
                start += self.chars[i]
                i += 1
        return i - self.base, start

    def replace(self, start: int, length: int, new: str) -> int:
        """Replace a span (cut to the text) and return how many characters were encoded anew."""
        total = self.chars[1]
        start = min(max(start, 0), total)
        end = min(start + max(length, 0), total)
        # A leaf's start depends on its first two characters, so an edit of these joins it to the one before.
        first, offset = self._find(max(start - 2, 0)) if total else (0, 0)
        last, last_start = self._find(min(end, total - 1)) if total else (0, 0)
        text = "".join(self.leaves[first : last + 1])
        text = text[: start - offset] + new + text[end - offset :]
        if len(text) > 16 * LEAF + 2 * sum(self.chars[self.base + first : self.base + last + 1]):
            self._build("".join(self.leaves[:first]) + text + "".join(self.leaves[last + 1 :]))
            return self.chars[1]
        self.leaves[first : last + 1] = [text] + [""] * (last - first)
        touched = set()
        for i in range(first, last + 1):
            node = self.base + i
            self.chars[node], self.tokens[node] = len(self.leaves[i]), self._count(self.leaves[i])
            touched.add(node // 2)
        while touched and 0 not in touched:
            for node in touched:
                self._sum(node)
            touched = {node // 2 for node in touched}
        return len(text)


def count_after_edits(docs: DataFrame, edits: DataFrame, *, tokenizer: str) -> DataFrame:
    """Token counts of every document before and after its edits.

    ``edits`` has (doc_id, edit_no, start, length, replacement): in the order of
    edit_no, ``length`` characters from ``start`` of the text as it then is are
    replaced. Spans are cut to the text; a null start or length is 0, a null
    replacement ''. Edits of unknown documents are left out. A null text counts as
    empty. Rows that share a doc_id each get its edits only if they come first; so
    doc_ids should be unique. Documents without a doc_id have no edits.

    Returns doc_id, n_tokens_before, n_tokens, n_edits, n_chars and n_chars_encoded
    (characters encoded anew for the edits). Edits are streamed past the document
    in order, so any number of them needs no more memory.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    zero = F.lit(0).cast("long")
    texts = docs.select("doc_id", F.lit(None).cast("long").alias("edit_no"), zero.alias("start"), zero.alias("length"), "text", F.lit(0).alias("kind"))
    changes = edits.where("doc_id is not null").select(
        "doc_id",
        F.col("edit_no").cast("long"),
        F.coalesce(F.col("start").cast("long"), zero).alias("start"),
        F.coalesce(F.col("length").cast("long"), zero).alias("length"),
        F.col("replacement").alias("text"),
        F.lit(1).alias("kind"),
    )
    names = ["doc_id", "n_tokens_before", "n_tokens", "n_edits", "n_chars", "n_chars_encoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, rows = encoder(definition.value), []
        tree, current = None, None

        def finished() -> None:
            if tree:
                rows.append((current[0], current[1], tree.tokens[1], current[2], tree.chars[1], current[3]))

        for batch in batches:
            ids, starts, lengths, kinds = (batch.column(n).to_pylist() for n in ("doc_id", "start", "length", "kind"))
            for doc_id, start, length, text, kind in zip(ids, starts, lengths, batch.column("text"), kinds, strict=True):
                text = text.as_py() or ""
                if not kind:
                    finished()
                    tree = CountTree(text, enc)
                    current = [doc_id, tree.tokens[1], 0, 0]
                elif tree and current[0] == doc_id:
                    current[3] += tree.replace(start, length, text)
                    current[2] += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=names)
                rows = []
        finished()
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=names)

    # Documents without an id have no edits to meet, and are spread by their texts.
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    together = texts.unionAll(changes).repartition(key).sortWithinPartitions("doc_id", "kind", "edit_no")
    return together.mapInArrow(run, ", ".join(f"{n} long" for n in names))
