"""Counts of word sequences as weighted acyclic automata.

A word is a 64-bit label. An automaton accepts sequences of three labels and gives each its
count; label 0 stands for the end of a run of words. The arcs for the first two words share a
prefix, so the count of a shorter sequence is the sum over all that continue it.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import zstandard

from pluvio.llm import text

END = np.uint64(0)
PREFIX_FACTOR = np.uint64(text.BASE)


class Transducer(NamedTuple):
    """Arcs in order; `first`, `second` and `third` are positions in the sorted `labels`.

    Each prefix (first, second) leads to a state with `arcs` outgoing arcs, and each of those
    has a `third` word and a `weight`.
    """

    labels: np.ndarray
    first: np.ndarray
    second: np.ndarray
    arcs: np.ndarray
    third: np.ndarray
    weight: np.ndarray

    def prefix_of_arc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.arcs)), self.arcs)

    def prefix_weights(self) -> np.ndarray:
        """Count of each two-word prefix."""
        return np.add.reduceat(self.weight, np.cumsum(self.arcs) - self.arcs) if len(self.arcs) else self.weight


def prefix_range(first: np.ndarray, second: np.ndarray, ranges: int) -> np.ndarray:
    """The range that a two-word prefix falls in, when prefixes are ordered by a hash of their labels."""
    return (text.mix(first * PREFIX_FACTOR + second) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)


def build(labels: np.ndarray, first: np.ndarray, second: np.ndarray, third: np.ndarray, weight: np.ndarray, ranges: int = 1) -> Iterator[tuple[int, Transducer]]:
    """One automaton for each prefix range, from sequences in any order; equal ones are added up.

    The sequences are sorted by range and prefix, so that every automaton is built from one run.
    """
    codes = first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64)
    prefixes, prefix = np.unique(codes, return_inverse=True)
    first, second = (prefixes >> np.uint64(32)).astype(np.int64), (prefixes & np.uint64(0xFFFFFFFF)).astype(np.int64)
    places = prefix_range(labels[first], labels[second], ranges).astype(np.int64)
    by_range = np.argsort(places, kind="stable")
    rank = np.empty(len(prefixes), np.uint64)
    rank[by_range] = np.arange(len(prefixes), dtype=np.uint64)
    keys = rank[prefix] << np.uint64(32) | third.astype(np.uint64)
    order = np.argsort(keys)
    keys = keys[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    weight = np.add.reduceat(weight[order], new) if len(new) else weight
    third = (keys[new] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    arcs = np.bincount((keys[new] >> np.uint64(32)).astype(np.int64), minlength=len(prefixes))
    first, second, places, ends = first[by_range], second[by_range], places[by_range], np.cumsum(arcs)
    cuts = [*np.flatnonzero(np.diff(places, prepend=-1)).tolist(), len(places)]
    for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
        run = slice(ends[begin] - arcs[begin], ends[end - 1])
        used, at = np.unique(np.concatenate([first[begin:end], second[begin:end], third[run]]), return_inverse=True)
        n = end - begin
        yield int(places[begin]), Transducer(labels[used], at[:n], at[n : 2 * n], arcs[begin:end], at[2 * n :], weight[run])


def union(automata: list[Transducer]) -> Transducer:
    """Accepts what any of the automata accepts, with the sum of their weights."""
    labels, places = np.unique(np.concatenate([a.labels for a in automata]), return_inverse=True)
    own = np.split(places, np.cumsum([len(a.labels) for a in automata])[:-1])
    parts = [(at[a.first[prefix]], at[a.second[prefix]], at[a.third], a.weight) for a, at in zip(automata, own, strict=True) for prefix in [a.prefix_of_arc()]]
    return next(build(labels, *map(np.concatenate, zip(*parts, strict=True))))[1]


def without_rare(automaton: Transducer, least: int) -> Transducer | None:
    """Only sequences of two or three words with at least `least` occurrences; None if there are none.

    What the rare continuations of a prefix weigh goes to the end label, so it keeps its count.
    """
    labels, shift = automaton.labels, 0
    if labels[0] != END:
        labels, shift = np.concatenate([[END], labels]), 1
    prefix = automaton.prefix_of_arc()
    common = ((automaton.prefix_weights() >= least) & (automaton.labels[automaton.second] != END))[prefix]
    prefix, weight, third = prefix[common], automaton.weight[common], automaton.third[common]
    third = np.where(weight >= least, third + shift, 0)
    return next((x for _, x in build(labels, automaton.first[prefix] + shift, automaton.second[prefix] + shift, third, weight)), None)


def compose(automaton: Transducer, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Follows two-word sequences that the automaton knows; returns the prefix that each reaches."""
    def code(one: np.ndarray, two: np.ndarray) -> np.ndarray:
        return one.astype(np.uint64) << np.uint64(32) | two.astype(np.uint64)

    return np.searchsorted(code(automaton.first, automaton.second), code(*(np.searchsorted(automaton.labels, x) for x in (first, second))))


def dump(automaton: Transducer) -> bytes:
    """The automaton in few bytes: its numbers as small as they are, then compressed."""
    return zstandard.compress(pickle.dumps([x.astype(np.min_scalar_type(x.max(initial=0))) for x in automaton]), 1)


def load(data: bytes) -> Transducer:
    labels, *arrays = pickle.loads(zstandard.decompress(data))
    return Transducer(labels.astype(np.uint64), *(x.astype(np.int64) for x in arrays))
