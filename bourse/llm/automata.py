"""Probabilistic automata inferred from example strings by state merging (ALERGIA)."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from os.path import commonprefix


class Automaton:
    """A deterministic automaton with a probability for each next character and for the end."""

    def __init__(self, examples: list[str], confidence: float = 0.005, floor: float = 1e-12):
        """Infer the automaton.

        The examples form a prefix tree.  States are visited from the root
        outwards, and each is merged into the latest kept state with compatible
        frequencies (Hoeffding bound at ``confidence``), or else kept.  Rare states
        suit every state, so the order keeps random parts apart from fixed beginnings.
        Nothing is merged into the start state, since a format begins only once.
        ``floor`` is the probability of a character that a state never saw.
        """
        self._moves: list[dict[str, int]] = [{}]
        self._flow: list[dict[str, int]] = [{}]
        self._seen, self._ends = [0], [0]
        for text in examples:
            state = 0
            self._seen[0] += 1
            for ch in text:
                if ch not in self._moves[state]:
                    self._moves[state][ch] = len(self._moves)
                    self._moves.append({})
                    self._flow.append({})
                    self._seen.append(0)
                    self._ends.append(0)
                self._flow[state][ch] = self._flow[state].get(ch, 0) + 1
                state = self._moves[state][ch]
                self._seen[state] += 1
            self._ends[state] += 1
        self._bound = math.sqrt(0.5 * math.log(2 / confidence))
        self._merge_states()
        log = lambda n, state: math.log(max(n / self._seen[state], floor))
        self.steps = [
            {ch: (to, log(self._flow[s][ch], s)) for ch, to in moves.items()} for s, moves in enumerate(self._moves)
        ]
        self.unseen = math.log(floor)
        # All examples begin with this.
        self.head = commonprefix(examples)
        # Examples score at least this much for each character.
        self.least = min((self.score(text) for text in examples), default=0.0)

    def _differ(self, a: int, na: int, b: int, nb: int) -> bool:
        return abs(a / na - b / nb) > self._bound * (1 / math.sqrt(na) + 1 / math.sqrt(nb))

    def _compatible(self, one: int, two: int) -> bool:
        """Whether two states and all that follows them have like frequencies."""
        queue = [(one, two)]
        while queue:
            a, b = queue.pop()
            na, nb = self._seen[a], self._seen[b]
            if self._differ(self._ends[a], na, self._ends[b], nb):
                return False
            for ch in self._flow[a].keys() | self._flow[b].keys():
                if self._differ(self._flow[a].get(ch, 0), na, self._flow[b].get(ch, 0), nb):
                    return False
                if ch in self._moves[a] and ch in self._moves[b]:
                    queue.append((self._moves[a][ch], self._moves[b][ch]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to a state and those that follow it."""
        queue = [(into, tree)]
        while queue:
            a, b = queue.pop()
            self._seen[a] += self._seen[b]
            self._ends[a] += self._ends[b]
            for ch, to in self._moves[b].items():
                self._flow[a][ch] = self._flow[a].get(ch, 0) + self._flow[b][ch]
                if ch in self._moves[a]:
                    queue.append((self._moves[a][ch], to))
                else:
                    self._moves[a][ch] = to

    def _merge_states(self) -> None:
        kept, known = [0], {0}
        border = deque((0, ch) for ch in sorted(self._moves[0]))
        while border:
            parent, ch = border.popleft()
            state = self._moves[parent][ch]
            if state in known:
                continue
            into = next((k for k in reversed(kept[1:]) if self._compatible(k, state)), None)
            if into is None:
                kept.append(state)
                known.add(state)
                border.extend((state, c) for c in sorted(self._moves[state]))
            else:
                self._moves[parent][ch] = into
                self._fold(into, state)
                border.extend((k, c) for k in kept for c in sorted(self._moves[k]) if self._moves[k][c] not in known)

    def score(self, text: str, least: float = -math.inf) -> float:
        """Mean log-probability of the characters; minus infinity once ``least`` is out of reach."""
        state, total, room = 0, 0.0, least * len(text)
        for ch in text:
            step = self.steps[state].get(ch)
            if step is None:
                total += self.unseen
            else:
                state, gain = step
                total += gain
            if total < room:
                return -math.inf
        return total / max(1, len(text))

    def beginnings(self, text: str, start: int, stop: int, least: float) -> Iterator[int]:
        """Ends of all beginnings of ``text[start:stop]`` that score ``least`` or more.

        A mark that was never seen in its place ends the search; letters and digits only lower the score.
        """
        state, total, room = 0, 0.0, least * (stop - start)
        for at in range(start, stop):
            step = self.steps[state].get(text[at])
            if step is None:
                if not text[at].isalnum():
                    return
                total += self.unseen
            else:
                state, gain = step
                total += gain
            if total < room:
                return
            if total >= least * (at + 1 - start):
                yield at + 1
