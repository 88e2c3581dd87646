"""Fuzzy lookup of words in a lexicon of word stems and short words."""

from __future__ import annotations

from typing import NamedTuple

#: Stems shorter than this must match exactly: one edit would make them other common words.
MIN_FUZZY = 5
CACHE_WORDS = 100_000


class Match(NamedTuple):
    stem: str
    edits: int


class FuzzyLexicon:
    """Finds the stem that a word begins with, allowing for one misspelled letter.

    ``whole`` are words that must match exactly and as a whole, being too short for stems.

    The stems form a trie. A Levenshtein automaton for one edit is run over it: its states are sets
    of (trie node, edits so far), and the step from one state to the next on a letter is worked
    out when a word first asks for it and then kept. Most words reach the dead state after a few
    letters, so a lookup costs a few dictionary reads however many stems there are.
    """

    def __init__(self, stems: list[str], max_edits: int = 1, whole: list[str] = ()):
        self.max_edits = max_edits
        self.whole = {word: Match(word, 0) for word in whole}
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[str | None] = [None]
        for stem in stems:
            node = 0
            for letter in stem:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                node = self.children[node][letter]
            self.ends[node] = stem
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.accepted: list[Match | None] = []
        self.dead = self._number(frozenset())
        self.start = self._number(self._with_omissions({(0, 0)}))
        self.cache: dict[str, Match | None] = {}

    def _with_omissions(self, places: set[tuple[int, int]]) -> frozenset:
        """Also the places reached if the word leaves out letters of the stem."""
        todo = list(places)
        while todo:
            node, edits = todo.pop()
            if edits < self.max_edits:
                new = {(child, edits + 1) for child in self.children[node].values()} - places
                places |= new
                todo += new
        return frozenset(places)

    def _number(self, state: frozenset) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
            ends = [(e, -len(s), s) for node, e in state if (s := self.ends[node]) and (not e or len(s) >= MIN_FUZZY)]
            best = min(ends, default=None)
            self.accepted.append(Match(best[2], best[0]) if best else None)
        return self.numbers[state]

    def _step(self, state: int, letter: str) -> int:
        places = set()
        for node, edits in self.states[state]:
            if letter in self.children[node]:
                places.add((self.children[node][letter], edits))
            if edits < self.max_edits:
                places.add((node, edits + 1))
                places.update((child, edits + 1) for child in self.children[node].values())
        self.steps[state][letter] = following = self._number(self._with_omissions(places))
        return following

    def _search(self, word: str) -> Match | None:
        state, best = self.start, None
        for letter in word:
            state = self.steps[state].get(letter, -1) if letter in self.steps[state] else self._step(state, letter)
            if state == self.dead:
                break
            found = self.accepted[state]
            if found and (best is None or (found.edits, -len(found.stem)) < (best.edits, -len(best.stem))):
                best = found
        return best

    def match(self, word: str) -> Match | None:
        """The stem with the fewest edits, and among those the longest; None if there is none."""
        try:
            return self.cache[word]
        except KeyError:
            if len(self.cache) >= CACHE_WORDS:
                self.cache.clear()
            found = self.cache[word] = self.whole.get(bare(word)) or self._search(word.lstrip(LEADING))
            return found


LEADING = "\"'`([{<*_~.,;:!?¡¿«»„“”‘’-"


def bare(word: str) -> str:
    """``word`` without the signs around it."""
    return word.strip(LEADING + ")]}>")
