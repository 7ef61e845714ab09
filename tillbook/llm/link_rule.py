"""The near-duplicate matching rule and the executor-side functions that evaluate it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tillbook.llm.minhash import (
    BINS,
    min_matching_bins,
    compute_signatures,
    unpack_signatures,
)
from tillbook.llm.ragged import to_binary_array, to_list_array, row_sums
from tillbook.llm.shingles import hash_shingles, shingle_set
from tillbook.llm.tasks import to_struct_array

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class LinkRule:
    """Links texts whose shingle sets have a Jaccard similarity of at least `min_percent` percent."""

    shingle_words: int
    min_percent: int

    def sign(self, texts: pa.Array) -> pa.Array:
        """Return the `size` and MinHash `signature` of each text's shingle set."""
        shingles, offsets = hash_shingles(texts, self.shingle_words)
        signatures = to_binary_array(
            compute_signatures(shingles, offsets).ravel(),
            np.arange(len(offsets)) * BINS,
        )
        return to_struct_array(size=np.diff(offsets), signature=signatures)

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set as a list of hashes."""
        shingles, offsets = hash_shingles(texts, self.shingle_words)
        return to_list_array(shingles.view(np.int64), offsets)

    def plausible_edges(self, batches: Batches) -> Batches:
        """Prefilter edges by signature similarity to avoid shuffling texts for unlikely pairs."""
        for batch in batches:
            matching_bins = (
                unpack_signatures(batch["hub_signature"])
                == unpack_signatures(batch["signature"])
            ).sum(axis=1)
            yield batch.select(["hub", "node"]).filter(
                self._agree_enough(matching_bins)
            )

    def confirmed_edges(self, batches: Batches) -> Batches:
        """Keep the edges that meet the Jaccard threshold on exact shingles rather than hashes."""
        # A hub's edges are consecutive, so its shingle set is only built once.
        cached_shingle_set = lru_cache(maxsize=1)(shingle_set)

        def is_near_duplicate(hub_text: pa.Scalar, text: pa.Scalar) -> bool:
            return self._is_link(
                cached_shingle_set(hub_text.as_py(), self.shingle_words), text
            )

        for batch in batches:
            is_match = pa.array(
                map(is_near_duplicate, batch["hub_text"], batch["text"]), pa.bool_()
            )
            yield batch.select(["hub", "node"]).filter(is_match)

    def further_links(self, tiles: Batches) -> Batches:
        """For each tile, yield enough edges to merge all components linked by a hub-member match."""
        for batch in tiles:
            tile_rows = zip(batch["hubs"], batch["members"])
            edges_by_tile = (
                self._joining_links(hubs.values, members.values)
                for hubs, members in tile_rows
            )
            if edges := [edge for tile_edges in edges_by_tile for edge in tile_edges]:
                yield pa.record_batch(list(zip(*edges)), ["hub", "node"])

    def _joining_links(
        self, hubs: pa.Array, members: pa.Array
    ) -> Iterator[tuple[int, int]]:
        records = pa.concat_arrays([members, hubs])
        nodes = records.field("node").to_pylist()
        texts = records.field("text")
        roots = records.field("root").to_numpy().copy()
        hashes, offsets = hash_shingles(texts, self.shingle_words)
        shingle_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
        sizes = np.diff(offsets)
        member_offsets = offsets[: len(members) + 1]

        for hub in range(len(members), len(records)):
            in_hub = np.zeros(len(shingle_ids), bool)
            in_hub[shingle_ids[offsets[hub] : offsets[hub + 1]]] = True
            intersection_sizes = row_sums(
                in_hub[shingle_ids[: member_offsets[-1]]], member_offsets, np.int64
            )
            candidates = np.flatnonzero(
                self._overlap_enough(
                    intersection_sizes, sizes[hub] + sizes[: len(members)]
                )
            )
            while len(candidates := candidates[roots[candidates] != roots[hub]]):
                member, candidates = candidates[0], candidates[1:]
                hub_shingles = shingle_set(texts[hub].as_py(), self.shingle_words)
                if self._is_link(hub_shingles, texts[member]):
                    roots[roots == roots[hub]] = roots[member]
                    yield nodes[hub], nodes[member]

    def _is_link(self, hub_shingles: set, text: pa.Scalar) -> bool:
        text_shingles = shingle_set(text.as_py(), self.shingle_words)
        return self._overlap_enough(
            len(hub_shingles & text_shingles), len(hub_shingles) + len(text_shingles)
        )

    def _overlap_enough(
        self, intersection_size: int | np.ndarray, size_sum: int | np.ndarray
    ):
        return 100 * intersection_size >= self.min_percent * (
            size_sum - intersection_size
        )

    def _agree_enough(self, matching_bins: np.ndarray) -> np.ndarray:
        return matching_bins >= min_matching_bins(self.min_percent / 100)
