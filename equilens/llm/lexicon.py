"""A minimal acyclic transducer from words to lists of ids, read in place from a file."""

from __future__ import annotations

import mmap
from array import array
from collections.abc import Iterable


def compile_lexicon(entries: Iterable[tuple[bytes, list[int]]]) -> bytes:
    """The transducer of `entries`, which come in byte order without repeats.

    States with the same continuations are one state, so words share suffixes
    as well as prefixes. An arc's output is the number of words that sort
    before it from its state; the outputs along a word add up to the word's
    place in the list of ids.

    Layout, in 32-bit integers: number of states, arcs and words; then first
    arc of each state, final flag of each state, bytes, targets and outputs
    of the arcs, first id of each word, and the ids.
    """
    known: dict[tuple, int] = {}
    arcs_of: list[tuple] = []
    sizes: list[int] = []
    path: list[tuple[list, list[bool]]] = [([], [False])]  # open states of the last word: arcs, final
    last, starts, ids = b"", array("I", [0]), array("I")

    def close(state: tuple[list, list[bool]]) -> int:
        key = (state[1][0], tuple(state[0]))
        if key not in known:
            known[key] = len(arcs_of)
            arcs_of.append(key)
            sizes.append(key[0] + sum(sizes[t] for _, t in key[1]))
        return known[key]

    for word, output in entries:
        same = 0
        while same < min(len(word), len(last)) and word[same] == last[same]:
            same += 1
        while len(path) > same + 1:
            done = close(path.pop())
            path[-1][0].append((last[len(path) - 1], done))
        path.extend(([], [False]) for _ in word[same:])
        path[-1][1][0] = True
        last = word
        ids.extend(output)
        starts.append(len(ids))
    while len(path) > 1:
        done = close(path.pop())
        path[-1][0].append((last[len(path) - 1], done))
    root = close(path[0])
    first, final, label, target, skip = array("I", [0]), array("I"), array("I"), array("I"), array("I")
    for ends, arcs in arcs_of:
        before = int(ends)
        for byte, to in arcs:
            label.append(byte), target.append(to), skip.append(before)
            before += sizes[to]
        first.append(len(label)), final.append(ends)
    head = array("I", [len(final), len(label), len(starts) - 1, root])
    return b"".join(x.tobytes() for x in (head, first, final, label, target, skip, starts, ids))


class Lexicon:
    """Looks words up in a compiled lexicon file without loading it."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            data = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)).cast("I")
        states, arcs, words, self.root = data[:4]
        at, parts = 4, []
        for n in (states + 1, states, arcs, arcs, arcs, words + 1):
            parts.append(data[at : at + n])
            at += n
        self.first, self.final, self.label, self.target, self.skip, self.starts = parts
        self.ids = data[at:]

    def get(self, word: bytes) -> list[int] | None:
        """The ids of `word`, or None if it is not in the lexicon."""
        state, place = self.root, 0
        label, first, target = self.label, self.first, self.target
        for byte in word:
            low, high = first[state], first[state + 1]
            while low < high:
                middle = (low + high) // 2
                if label[middle] < byte:
                    low = middle + 1
                else:
                    high = middle
            if low == first[state + 1] or label[low] != byte:
                return None
            place += self.skip[low]
            state = target[low]
        return self.ids[self.starts[place] : self.starts[place + 1]].tolist() if self.final[state] else None
