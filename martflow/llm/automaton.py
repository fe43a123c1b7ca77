"""Compiles several byte patterns into one minimal deterministic automaton.

Patterns know literals, ``\\xNN`` and escaped characters, ``[...]`` with ranges,
``(...)`` with ``|``, and ``? * +``. That is a subset of Python's ``re``, so the
same text can also be given to that module.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass
class Nfa:
    """States with byte moves and free moves; ``begin`` and ``end`` have one state per pattern."""

    moves: list[list[tuple[frozenset[int], int]]] = field(default_factory=list)
    free: list[list[int]] = field(default_factory=list)
    begin: list[int] = field(default_factory=list)
    end: list[int] = field(default_factory=list)

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def backwards(self) -> Nfa:
        """The automaton of the reversed patterns."""
        turned = Nfa([[] for _ in self.moves], [[] for _ in self.free], self.end, self.begin)
        for state, moves in enumerate(self.moves):
            for byte_set, target in moves:
                turned.moves[target].append((byte_set, state))
            for target in self.free[state]:
                turned.free[target].append(state)
        return turned


class _Pattern:
    """Reads one pattern and adds its states to an automaton."""

    def __init__(self, nfa: Nfa, text: str, ignore_case: bool):
        self.nfa, self.text, self.at, self.ignore_case = nfa, text, 0, ignore_case

    def peek(self) -> str:
        return self.text[self.at:self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def choice(self) -> tuple[int, int]:
        begin, end = self.nfa.state(), self.nfa.state()
        while True:
            first, last = self.sequence()
            self.nfa.free[begin].append(first)
            self.nfa.free[last].append(end)
            if self.peek() != "|":
                return begin, end
            self.take()

    def sequence(self) -> tuple[int, int]:
        begin = end = self.nfa.state()
        while self.peek() not in ("", "|", ")"):
            first, last = self.repeated()
            self.nfa.free[end].append(first)
            end = last
        return begin, end

    def repeated(self) -> tuple[int, int]:
        first, last = self.single()
        if self.peek() and self.peek() in "?*+":
            sign = self.take()
            begin, end = self.nfa.state(), self.nfa.state()
            self.nfa.free[begin].append(first)
            self.nfa.free[last].append(end)
            if sign in "?*":
                self.nfa.free[begin].append(end)
            if sign in "*+":
                self.nfa.free[last].append(first)
            return begin, end
        return first, last

    def single(self) -> tuple[int, int]:
        if self.peek() == "(":
            self.take()
            ends = self.choice()
            self.take()
            return ends
        byte_set = self.byte_class() if self.peek() == "[" else {self.byte()}
        if self.ignore_case:
            byte_set |= {ord(chr(b).swapcase()) for b in byte_set if b < 128}
        first, last = self.nfa.state(), self.nfa.state()
        self.nfa.moves[first].append((frozenset(byte_set), last))
        return first, last

    def byte(self) -> int:
        char = self.take()
        if char != "\\":
            return ord(char)
        char = self.take()
        if char != "x":
            return ord(char)
        return int(self.take() + self.take(), 16)

    def byte_class(self) -> set[int]:
        self.take()
        found: set[int] = set()
        while self.peek() != "]":
            low = high = self.byte()
            if self.peek() == "-" and self.text[self.at + 1] != "]":
                self.take()
                high = self.byte()
            found.update(range(low, high + 1))
        self.take()
        return found


def pattern_nfa(patterns: list[tuple[str, bool]]) -> Nfa:
    """One automaton with all patterns, each given with whether it ignores letter case."""
    nfa = Nfa()
    for text, ignore_case in patterns:
        begin, end = _Pattern(nfa, text, ignore_case).choice()
        nfa.begin.append(begin)
        nfa.end.append(end)
    return nfa


@dataclass
class Dfa:
    """``step[256 * state + byte]`` is the next state; ``accepts[state]`` the patterns that match.

    State ``start[i]`` is where a search begins. ``alike[byte]`` is the first byte that
    no pattern tells apart from it.
    """

    step: list[int]
    accepts: list[frozenset[int]]
    start: list[int]
    alike: list[int]


def _reach(nfa: Nfa, states: set[int]) -> frozenset[int]:
    found, todo = set(states), list(states)
    while todo:
        for target in nfa.free[todo.pop()]:
            if target not in found:
                found.add(target)
                todo.append(target)
    return frozenset(found)


def determinize(nfa: Nfa, anywhere: bool) -> Dfa:
    """Subset construction.

    With ``anywhere``, matches may begin at every byte and there is one start state;
    else there is one for each pattern, which matches from there only.
    """
    restart = _reach(nfa, set(nfa.begin)) if anywhere else frozenset()
    starts = [restart] if anywhere else [_reach(nfa, {b}) for b in nfa.begin]
    rule_of = {end: rule for rule, end in enumerate(nfa.end)}
    byte_sets = {byte_set for moves in nfa.moves for byte_set, _ in moves}
    seen: dict[frozenset, int] = {}
    alike = [seen.setdefault(frozenset(s for s in byte_sets if b in s), b) for b in range(256)]
    number = {state: i for i, state in enumerate(dict.fromkeys(starts))}
    subsets, step = list(number), []
    for subset in subsets:  # grows while it is read
        moves = [move for state in subset for move in nfa.moves[state]]
        after = {}
        for byte in seen.values():
            reached = _reach(nfa, {t for byte_set, t in moves if byte in byte_set}) | restart
            if reached not in number:
                number[reached] = len(subsets)
                subsets.append(reached)
            after[byte] = number[reached]
        step += [after[byte] for byte in alike]
    accepts = [frozenset(rule_of[s] for s in subset if s in rule_of) for subset in subsets]
    return Dfa(step, accepts, [number[s] for s in starts], alike)


def minimize(dfa: Dfa) -> Dfa:
    """Joins the states that no further input can tell apart."""
    labels: dict = {}
    group = [labels.setdefault(accepted, len(labels)) for accepted in dfa.accepts]
    different = sorted(set(dfa.alike))
    count = 0
    while count < len(set(group)):
        count, finer = len(set(group)), {}
        group = [finer.setdefault((group[state], *(group[dfa.step[256 * state + byte]]
                                                   for byte in different)), len(finer))
                 for state in range(len(group))]
    first = {}
    for state, label in enumerate(group):
        first.setdefault(label, state)
    order = {label: i for i, label in enumerate(first)}
    step = [order[group[t]] for state in first.values()
            for t in dfa.step[256 * state:256 * state + 256]]
    return Dfa(step, [dfa.accepts[s] for s in first.values()],
               [order[group[s]] for s in dfa.start], dfa.alike)
