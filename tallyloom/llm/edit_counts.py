"""Token counts that follow edits without encoding whole texts again.

A text is cut at spaces into leaves of a few hundred characters; no token reaches over
such a cut. A segment tree over the leaves holds the characters and tokens below each
node. An edit is located by descending the character sums. Only the leaves it touches,
including one whose border characters it changes, are encoded again, and the sums above
them are updated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyloom.llm.batches import text_slices
from tallyloom.llm.bpe import load_bpe

LEAF_CHARS = 400


def leaf_texts(text: str, size: int = LEAF_CHARS) -> list[str]:
    """Cut ``text`` before spaces, each leaf ``size`` characters or somewhat longer."""
    leaves, start, at = [], 0, size
    while (at := text.find(" ", at)) >= 0:
        after = text[at + 1 : at + 2]
        if text[at - 1].isspace() and (not after or after.isspace()):
            at += 1  # inside white space, where a token may reach over the cut
            continue
        leaves.append(text[start:at])
        start, at = at, at + size
    return [*leaves, text[start:]]


class CountTree:
    """Segment tree with two sums a node: characters and tokens. Node 1 is the root."""

    def __init__(self, sums: np.ndarray) -> None:
        self.sums = sums  # two for each node; the leaves are the second half

    @classmethod
    def of(cls, chars: list[int], tokens: list[int]) -> CountTree:
        width = 1 << max(0, (len(chars) - 1).bit_length())
        sums = np.zeros((2 * width, 2), np.int32)
        sums[width : width + len(chars)] = np.stack([chars, tokens], axis=1)
        while width > 1:
            sums[width // 2 : width] = sums[width : 2 * width].reshape(-1, 2, 2).sum(axis=1)
            width //= 2
        return cls(sums)

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and the position at which it begins."""
        node, start = 1, 0
        while node < len(self.sums) // 2:
            node *= 2
            left = int(self.sums[node, 0])
            if position >= start + left and self.sums[node + 1, 0]:
                start += left
                node += 1
        return node - len(self.sums) // 2, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + len(self.sums) // 2
        change = np.array([chars, tokens], np.int32) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2


def touched(tree: CountTree, edits: list[tuple[int, int, int]]) -> list[list[int]]:
    """Runs of leaves to encode again: first and last leaf, start in the old text, old and new length.

    ``edits`` are (start, end, new length) in the old text, in order and without overlap.
    A run takes in the character on either side of its edits, which decides whether a
    border is still a safe cut.
    """
    runs: list[list[int]] = []
    total = int(tree.sums[1, 0])
    for start, end, length in edits:
        first, begin = tree.leaf_at(max(0, start - 2))
        last, last_begin = tree.leaf_at(min(max(0, total - 1), end + 1))
        stop = last_begin + int(tree.sums[last + len(tree.sums) // 2, 0])
        if runs and first <= runs[-1][1]:
            run = runs[-1]
            run[1], run[3] = max(last, run[1]), max(stop, run[2] + run[3]) - run[2]
            run[4] += length - (end - start)
        else:
            runs.append([first, last, begin, stop - begin, length - (end - start)])
    return [[first, last, begin, old, old + change] for first, last, begin, old, change in runs]


def with_counts(docs: DataFrame, ranks_path: str, text: str = "text", tree: str = "token_tree") -> DataFrame:
    """Add the column ``tree``, the segment tree of each text. A null text counts as empty.

    A column of that name in ``docs`` is replaced.
    """
    docs = docs.drop(tree)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(ranks_path)
        for batch in text_slices(batches, text):
            leaves = [leaf_texts(x or "") for x in batch.column(text).to_pylist()]
            counts = iter(bpe.encode([leaf for own in leaves for leaf in own])[1].tolist())
            trees = [CountTree.of([*map(len, own)], [next(counts) for _ in own]).sums.ravel() for own in leaves]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(trees, pa.list_(pa.int32()))], names=[*batch.schema.names, tree])

    return docs.mapInArrow(build, _added(docs, f"{tree} array<int>"))


def _added(docs: DataFrame, fields: str) -> StructType:
    return StructType([*docs.schema.fields, *StructType.fromDDL(fields).fields])


def with_edits_counted(
    revised: DataFrame, ranks_path: str, text: str = "text", edits: str = "edits", tree: str = "token_tree"
) -> DataFrame:
    """Bring ``tree`` up to date with ``text`` and add ``n_tokens`` and ``n_encoded_chars``.

    ``text`` is the text after the edits and ``tree`` the tree from before them. ``edits``
    is an array of structs (start, end, length): characters start to end of the old text
    became ``length`` characters; in order, without overlap, null or empty for none.
    Columns of ``revised`` named like the two new ones are replaced.
    """
    revised = revised.drop("n_tokens", "n_encoded_chars")

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(ranks_path)
        for batch in text_slices(batches, text):
            trees = [CountTree(np.array(x.as_py(), np.int32).reshape(-1, 2)) for x in batch.column(tree)]
            texts = [x or "" for x in batch.column(text).to_pylist()]
            changes = [[(e["start"], e["end"], e["length"]) for e in x or []] for x in batch.column(edits).to_pylist()]
            plans, pieces = [], []
            for own, body, edited in zip(trees, texts, changes):
                shift, plan = 0, []
                for first, last, begin, old, new in touched(own, edited):
                    leaves = leaf_texts(body[begin + shift : begin + shift + new])
                    plan.append((first, last, leaves))
                    pieces += leaves
                    shift += new - old
                plans.append(plan)
            counts = iter(bpe.encode(pieces)[1].tolist())
            encoded = []
            for i, plan in enumerate(plans):
                encoded.append(sum(len(leaf) for _, _, leaves in plan for leaf in leaves))
                trees[i] = _replaced(trees[i], [(a, b, [(len(x), next(counts)) for x in leaves]) for a, b, leaves in plan])
            arrays = dict(zip(batch.schema.names, batch.columns))
            arrays[tree] = pa.array([x.sums.ravel() for x in trees], pa.list_(pa.int32()))
            arrays["n_tokens"] = pa.array([x.tokens for x in trees], pa.int64())
            arrays["n_encoded_chars"] = pa.array(encoded, pa.int64())
            yield pa.RecordBatch.from_pydict(arrays)

    return revised.mapInArrow(update, _added(revised, "n_tokens bigint, n_encoded_chars bigint"))


def _replaced(tree: CountTree, runs: list[tuple[int, int, list[tuple[int, int]]]]) -> CountTree:
    """Put new leaves in place of old ones; a tree without room for them is laid out anew."""
    if all(len(leaves) <= last - first + 1 for first, last, leaves in runs):
        for first, last, leaves in runs:
            for leaf in range(first, last + 1):
                tree.put(leaf, *(leaves[leaf - first] if leaf - first < len(leaves) else (0, 0)))
        return tree
    own = [tuple(x) for x in tree.sums[len(tree.sums) // 2 :].tolist()]
    for first, last, leaves in reversed(runs):
        own[first : last + 1] = leaves
    own = [x for x in own if x[0]] or [(0, 0)]
    return CountTree.of(*map(list, zip(*own)))
