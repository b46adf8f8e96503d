"""Fuzzy matching of words against a lexicon within a bounded edit distance.

A Levenshtein automaton runs over the lexicon's trie. After reading a prefix, its state is the set
of reachable trie nodes, each with its minimum edit distance (Schulz and Mihov, "Fast String
Correction with Levenshtein Automata", 2002). A full state table would grow much faster than the
lexicon, so states are computed lazily, once per distinct input prefix. The lexicon is sharded into
bounded-size tries, and each word keeps its best match across all shards.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from streamledger.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)

NO_TERM = -1
# Terms per shard and words per batch. These bound memory use and do not affect the result.
SHARD_TERMS = 256
SLICE_WORDS = 8192
# A hit packs the edit distance (high bits) and term index (low bits), so the minimum is the best.
TERM_BITS = 40
NO_HIT = np.iinfo(np.int64).max
# Row indices of a state array, which has one column per reachable (prefix, node) pair.
# Only pending transpositions have the last row, which holds the required next symbol.
PREFIX, NODE, EDITS, OWED = range(4)


class _Trie:
    """A trie numbered in level order. A node's budget is the maximum edit budget in its subtree."""

    def __init__(self, entries: Sequence[tuple[int, str, int]], swaps: bool) -> None:
        self.swaps = swaps
        max_budgets = {"": 0}
        for budget, term, _ in entries:
            for end in range(len(term) + 1):
                max_budgets[term[:end]] = max(max_budgets.get(term[:end], 0), budget)
        prefixes = sorted(max_budgets, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = np.array([node_ids[prefix[:-1]] for prefix in prefixes[1:]], np.int32)
        self.fanouts = np.bincount(parents, minlength=len(prefixes))
        self.first_children = 1 + sizes_to_offsets(self.fanouts)
        self.budgets = np.array([max_budgets[prefix] for prefix in prefixes], np.int32)
        # The root's symbol, 0, also represents any character outside the terms' alphabet.
        code_points = [-1, *(ord(prefix[-1]) for prefix in prefixes[1:])]
        self.alphabet, self.symbols = np.unique(code_points, return_inverse=True)
        self.hits = np.full((len(prefixes), max_budgets[""] + 1), NO_HIT)
        for budget, term, term_idx in entries:
            node_hits = self.hits[node_ids[term], : budget + 1]
            np.minimum(
                node_hits, np.arange(budget + 1) << TERM_BITS | term_idx, out=node_hits
            )
        self.shortest = min(len(term) - budget for budget, term, _ in entries)
        self.longest = max(len(term) + budget for budget, term, _ in entries)

    def best_hits(
        self, code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the best hit for each word, given its start and length in ``code_points``."""
        best = np.full(len(starts), NO_HIT)
        active = np.flatnonzero((lengths >= self.shortest) & (lengths <= self.longest))
        prefixes = np.zeros(len(active), np.int64)
        num_prefixes = 1
        step = 0
        states = self._closure(np.zeros((3, 1), np.int32))
        pending = np.zeros((4, 0), np.int32)
        while len(active):
            prefix_hits = np.full(num_prefixes, NO_HIT)
            has_states = np.zeros(num_prefixes, bool)
            np.minimum.at(
                prefix_hits, states[PREFIX], self.hits[states[NODE], states[EDITS]]
            )
            has_states[states[PREFIX]] = True
            at_end = lengths[active] == step
            best[active[at_end]] = prefix_hits[prefixes[at_end]]
            still_active = ~at_end & has_states[prefixes]
            active = active[still_active]
            prefixes = prefixes[still_active]

            chars = code_points[starts[active] + step]
            char_idx = self.alphabet.searchsorted(chars, "right") - 1
            extended = prefixes * len(self.alphabet) + char_idx * (
                self.alphabet[char_idx] == chars
            )
            distinct, prefixes = np.unique(extended, return_inverse=True)
            parents, symbols = np.divmod(distinct, len(self.alphabet))
            states = _inherit_parent_states(states, parents)
            reached = self._moves(states, symbols)
            if self.swaps:
                pending = _inherit_parent_states(pending, parents)
                swapped = pending[:OWED].compress(
                    pending[OWED] == symbols[pending[PREFIX]], axis=1
                )
                reached = np.hstack([reached, swapped])
                pending = self._half_swaps(states, symbols)
            states = self._closure(reached)
            num_prefixes = len(distinct)
            step = step + 1
        return best

    def _children(self, states: np.ndarray) -> np.ndarray:
        fanouts = self.fanouts[states[NODE]]
        children = np.repeat(states, fanouts, axis=1)
        children[NODE] = concat_ranges(self.first_children[states[NODE]], fanouts)
        return children

    def _within_budget(self, states: np.ndarray) -> np.ndarray:
        return states.compress(states[EDITS] <= self.budgets[states[NODE]], axis=1)

    def _edited(self, states: np.ndarray) -> np.ndarray:
        """Select the states with edit budget remaining and increment their edit counts."""
        edited = states.compress(states[EDITS] < self.budgets[states[NODE]], axis=1)
        edited[EDITS] += 1
        return edited

    def _moves(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Consume each prefix's symbol as a match, substitution or insertion."""
        children = self._children(states)
        children[EDITS] += self.symbols[children[NODE]] != symbols[children[PREFIX]]
        return np.hstack([self._within_budget(children), self._edited(states)])

    def _half_swaps(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Start transpositions by matching each prefix's symbol two levels down the trie."""
        skipped = self._within_budget(self._children(self._edited(states)))
        lookahead = self._children(
            np.vstack([skipped, self.symbols[skipped[NODE]]], dtype=np.int32)
        )
        is_match = self.symbols[lookahead[NODE]] == symbols[lookahead[PREFIX]]
        return self._within_budget(lookahead.compress(is_match, axis=1))

    def _closure(self, states: np.ndarray) -> np.ndarray:
        """Return the epsilon closure over deletions, with the minimum edits per prefix and node."""
        reached = [states]
        while reached[-1].size:
            reached.append(
                self._within_budget(self._children(self._edited(reached[-1])))
            )
        states = np.hstack(reached)
        state_keys = states[PREFIX].astype(np.int64) * len(self.budgets) + states[NODE]
        order = np.argsort(
            state_keys * self.hits.shape[1] + states[EDITS], kind="stable"
        )
        return states.take(order[run_start_mask(state_keys[order])], axis=1)


def _inherit_parent_states(states: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Copy each parent prefix's states to the prefixes that extend it."""
    starts = states[PREFIX].searchsorted(parents)
    sizes = states[PREFIX].searchsorted(parents, "right") - starts
    inherited = states.take(concat_ranges(starts, sizes), axis=1)
    inherited[PREFIX] = parent_indices(sizes)
    return inherited


class FuzzyLexicon:
    """Finds each word's closest term within that term's edit budget; ties go to the first term.

    An edit is an insertion, deletion or substitution. With ``swaps``, transposing two adjacent
    characters also counts as one edit.
    """

    def __init__(
        self, terms: Sequence[str], budgets: Sequence[int], *, swaps: bool = False
    ) -> None:
        entries = sorted(zip(budgets, terms, range(len(terms))))
        starts = range(0, len(entries), SHARD_TERMS)
        self._shards = [
            _Trie(entries[start : start + SHARD_TERMS], swaps) for start in starts
        ]

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (-1 if unmatched) and its edit distance."""
        lengths = pc.utf8_length(words).to_numpy()
        text = "".join(words.to_numpy(zero_copy_only=False))
        code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
        offsets = sizes_to_offsets(lengths)
        order = pc.sort_indices(words).to_numpy()
        best = np.full(len(words), NO_HIT)
        for start in range(0, len(words), SLICE_WORDS):
            batch = order[start : start + SLICE_WORDS]
            for shard in self._shards:
                hits = shard.best_hits(code_points, offsets[batch], lengths[batch])
                best[batch] = np.minimum(best[batch], hits)
        edits, term_idx = np.array(np.divmod(best, 1 << TERM_BITS), np.int32)
        return np.where(best == NO_HIT, NO_TERM, term_idx), np.where(
            best == NO_HIT, 0, edits
        )
