"""Probabilistic automata inferred from example strings by state merging."""

from __future__ import annotations

import numpy as np

SYMBOLS = 128


class Automaton:
    """A deterministic automaton with a probability for each symbol and for the end.

    The examples form a prefix tree. In breadth-first order, each state is
    merged with the first kept state whose behaviour doesn't differ from its own
    by more than chance allows (Hoeffding's bound at level ``alpha``); if there
    is none, it is kept. Symbols outside ASCII count as code 127.
    """

    def __init__(self, examples: list[str], alpha: float = 0.05):
        self.next: list[dict[int, int]] = [{}]
        self.times: list[dict[int, int]] = [{}]
        self.ends, self.seen = [0], [0]
        self.spread = np.sqrt(0.5 * np.log(2 / alpha))
        for text in examples:
            self._add(codes(text))
        kept, todo = [0], sorted(self.next[0].items())
        where = {child: (0, symbol) for symbol, child in todo}
        todo = [child for _, child in todo]
        while todo:
            state = todo.pop(0)
            for old in kept:
                if self._alike(old, state):
                    self._merge(old, state, where[state])
                    break
            else:
                kept.append(state)
            known = {*kept, *todo}
            for old in kept:
                for symbol, child in sorted(self.next[old].items()):
                    if child not in known:
                        known.add(child)
                        where[child] = (old, symbol)
                        todo.append(child)
        self._tables(kept)

    def _add(self, text: np.ndarray) -> None:
        state = 0
        for symbol in text.tolist():
            self.seen[state] += 1
            self.times[state][symbol] = self.times[state].get(symbol, 0) + 1
            if symbol not in self.next[state]:
                self.next[state][symbol] = len(self.next)
                self.next.append({})
                self.times.append({})
                self.ends.append(0)
                self.seen.append(0)
            state = self.next[state][symbol]
        self.seen[state] += 1
        self.ends[state] += 1

    def _alike(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.seen[a], self.seen[b]
            bound = self.spread * (n ** -0.5 + m ** -0.5)
            if bound >= 1:
                continue
            if abs(self.ends[a] / n - self.ends[b] / m) > bound or any(
                    abs(self.times[a].get(s, 0) / n - self.times[b].get(s, 0) / m) > bound for s in self.times[a].keys() | self.times[b].keys()):
                return False
            pairs += [(self.next[a][s], self.next[b][s]) for s in self.next[b] if s in self.next[a]]
        return True

    def _merge(self, old: int, state: int, parent: tuple[int, int]) -> None:
        """Lead the way to ``state`` to ``old`` and fold its subtree in."""
        self.next[parent[0]][parent[1]] = old
        pairs = [(old, state)]
        while pairs:
            a, b = pairs.pop()
            self.seen[a] += self.seen[b]
            self.ends[a] += self.ends[b]
            for symbol, times in self.times[b].items():
                self.times[a][symbol] = self.times[a].get(symbol, 0) + times
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
                else:
                    self.next[a][symbol] = self.next[b][symbol]

    def _tables(self, kept: list[int]) -> None:
        number = {state: i for i, state in enumerate(kept)}
        self.to = np.zeros((len(kept), SYMBOLS), np.int32)
        chance, self.end = np.full((len(kept), SYMBOLS), 0.05), np.zeros(len(kept))
        for i, state in enumerate(kept):
            for symbol, times in self.times[state].items():
                chance[i, symbol] += times
                self.to[i, symbol] = number[self.next[state][symbol]]
            total = chance[i].sum() + self.ends[state] + 0.05
            chance[i] /= total
            self.end[i] = np.log((self.ends[state] + 0.05) / total)
        self.chance = np.log(chance)
        del self.next, self.times, self.ends, self.seen

    def likelihood(self, texts: list[str]) -> np.ndarray:
        """Mean log probability per symbol, the end included, of each text."""
        if not texts:
            return np.zeros(0)
        out, order = np.zeros(len(texts)), np.argsort([len(t) for t in texts], kind="stable")
        for part in np.array_split(order, max(1, len(texts) // 1024)):
            rows = [codes(texts[i]) for i in part]
            sizes, state, total = np.array([len(r) for r in rows]), np.zeros(len(part), np.int32), np.zeros(len(part))
            flat, first = np.concatenate(rows), np.cumsum(sizes) - sizes
            for t in range(sizes.max()):
                live = np.searchsorted(sizes, t, "right")
                symbol = flat[first[live:] + t]
                total[live:] += self.chance[state[live:], symbol]
                state[live:] = self.to[state[live:], symbol]
            out[part] = (total + self.end[state]) / (sizes + 1)
        return out


def codes(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), SYMBOLS - 1)
