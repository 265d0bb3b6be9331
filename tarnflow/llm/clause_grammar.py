"""Weighted finite-state transducers that score clauses for insults and threats.

The lexicon maps each word of a clause to a symbol. A cascade of small transducers, composed
into one, rewrites some symbols as attacks and scales their weights by context: "you idiot" is
upweighted, "not an idiot" and "she said idiot" are downweighted, and "kill" scores only when it
has a target. A second cascade scans the output in reverse to detect quotes with trailing attribution.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Collection, Hashable, Iterable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import ahocorasick

from tarnflow.workers import register_module_by_value

register_module_by_value(__name__)

(
    WORD,
    INSULT,
    VIOLENCE,
    TARGET,
    POSSESSIVE,
    PERSONAL,
    NEGATION,
    REPORT,
    PAUSE,
    QUOTE,
    QUOTED,
    ATTACK,
) = range(12)

# An attack symbol is ATTACK plus a bitmask of these context flags.
FLAGS = AIMED, NEGATED, REPORTED = 1, 2, 4
SYMBOLS = range(ATTACK + 8)

# English cue words and punctuation, keyed by symbol. Training may add more.
CUES = {
    VIOLENCE: "beat burn choke destroy hang hurt kill murder punch shoot stab strangle",
    TARGET: "him them u ya you you're yourself",
    POSSESSIVE: "her his their your",
    PERSONAL: "children face family father head husband kids mother neck wife",
    NEGATION: "ain't aren't didn't don't hardly isn't never nobody not wasn't won't wouldn't",
    REPORT: "alleged called claimed quoted reported reportedly said says tweeted wrote",
    PAUSE: ", : —",
    QUOTE: "' \" “ ”",
}
# Seed lexicon of English insults. Training adjusts their weights and adds more.
INSULTS = """asshole bastard bitch clown cretin disgusting dumb dumbass fool idiot idiots imbecile jerk loser losers
moron morons pathetic scum scumbag stupid trash vermin worthless""".split()

# A term is either a whole word followed by this marker, or a stem matched as a word prefix.
WORD_END = "$"
STEM_LENGTHS = (5, 6, 7)
THREAT = "<threat>"

# The number of following words that a target or negation cue applies to.
CUE_WINDOW = 4

_CLAUSE = re.compile(r"""(?:[^.!?;\n]++|[!?](?=['"”]))++""")
_TOKEN = re.compile(r"""[^\W\d_]+(?:'(?:t|re)\b)?|[,:—"“”]|(?<!\w)'|'(?!\w)""")


class FlagWeights(NamedTuple):
    """The weights of the arcs that set each of the `FLAGS`."""

    aimed: float = 2.0
    negated: float = 0.1
    reported: float = 0.25


class Attack(NamedTuple):
    """A match: its term or `THREAT`, its `FLAGS` and weight, and the plain words in the window `before` it."""

    term: str
    flags: int
    weight: float
    before: list[str]


class Transducer(NamedTuple):
    """A deterministic transducer starting at state 0. `arcs[state][symbol]` is `(next_state, output, weight)`."""

    arcs: list[list[tuple[int, int, float]]]

    @classmethod
    def of(
        cls,
        start: Hashable,
        transition: Callable[[Hashable, int], tuple[Hashable, int, float]],
    ) -> Transducer:
        """Build a transducer by tabulating `transition` over all states reachable from `start`."""
        states, arcs = [start], []
        while len(arcs) < len(states):
            transitions = [transition(states[len(arcs)], symbol) for symbol in SYMBOLS]
            states += dict.fromkeys(
                state for state, _, _ in transitions if state not in states
            )
            arcs.append(
                [
                    (states.index(state), output, weight)
                    for state, output, weight in transitions
                ]
            )
        return cls(arcs)

    def then(self, other: Transducer) -> Transducer:
        """Compose with `other`, which consumes this transducer's output. Weights are multiplied."""

        def transition(
            states: tuple[int, int], symbol: int
        ) -> tuple[Hashable, int, float]:
            next_state, intermediate_symbol, weight = self.arcs[states[0]][symbol]
            other_next_state, output, other_weight = other.arcs[states[1]][
                intermediate_symbol
            ]
            return (next_state, other_next_state), output, weight * other_weight

        return Transducer.of((0, 0), transition)

    def run(self, symbols: Iterable[int]) -> Iterator[tuple[int, float]]:
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight


def within(
    window: float,
    cue: int,
    rewrites: Mapping[int, int],
    weight: float = 1.0,
    until: Collection[int] = (),
) -> Transducer:
    """Build a transducer that applies `rewrites` with `weight` up to `window` words after `cue`.

    Any symbol in `until` ends the window early.
    """

    def transition(remaining: float, symbol: int) -> tuple[Hashable, int, float]:
        state = (
            window
            if symbol == cue
            else (
                0
                if symbol in until
                else max(0, remaining - (symbol not in (PAUSE, QUOTE)))
            )
        )
        return (
            (state, rewrites[symbol], weight)
            if remaining and symbol in rewrites
            else (state, symbol, 1.0)
        )

    return Transducer.of(0, transition)


def build_attack_transducers(
    flag_weights: FlagWeights,
) -> tuple[Transducer, Transducer]:
    """Build the forward cascade, which scans a clause, and the backward cascade, which scans its output in reverse."""

    def build_flag_rewrites(flag: int) -> dict[int, int]:
        return {
            ATTACK + flags: ATTACK + flags + flag
            for flags in range(8)
            if not flags & flag
        }

    forward_rules = [
        within(1, POSSESSIVE, {PERSONAL: TARGET, PAUSE: TARGET}, until=[PAUSE]),
        within(2, VIOLENCE, {TARGET: ATTACK}, until=[PAUSE]),
        within(CUE_WINDOW, TARGET, {INSULT: ATTACK + AIMED}, flag_weights.aimed),
        Transducer.of(
            0, lambda _, symbol: (0, ATTACK if symbol == INSULT else symbol, 1.0)
        ),
        within(
            CUE_WINDOW,
            NEGATION,
            build_flag_rewrites(NEGATED),
            flag_weights.negated,
            until=[PAUSE],
        ),
        within(math.inf, REPORT, build_flag_rewrites(REPORTED), flag_weights.reported),
    ]
    backward_rules = [
        within(3, REPORT, {QUOTE: QUOTED}, until=[QUOTE]),
        within(
            math.inf,
            QUOTED,
            build_flag_rewrites(REPORTED),
            flag_weights.reported,
            until=[QUOTE],
        ),
    ]
    return reduce(Transducer.then, forward_rules), reduce(
        Transducer.then, backward_rules
    )


class ClauseMatcher:
    """Applies the grammar to clauses that contain an insult term or a violence cue."""

    def __init__(
        self,
        terms: Iterable[str],
        flag_weights: FlagWeights = FlagWeights(),
        more_cues: Iterable[tuple[str, int]] = (),
    ):
        self.terms = frozenset(terms) - {THREAT}
        self.cues = dict(more_cues) | {
            word: symbol for symbol, words in CUES.items() for word in words.split()
        }
        self.forwards, self.backwards = build_attack_transducers(flag_weights)
        self.triggers = ahocorasick.Automaton()
        for term in [*self.terms, *CUES[VIOLENCE].split()]:
            self.triggers.add_word(term.removesuffix(WORD_END), True)
        self.triggers.make_automaton()

    def attacks(self, text: str) -> Counter[str]:
        """Return the total attack weight for each matched term, including `THREAT`."""
        weights_by_term: Counter[str] = Counter()
        for attack in self.matches(text):
            weights_by_term[attack.term] += attack.weight
        return weights_by_term

    def matches(self, text: str) -> Iterator[Attack]:
        text = text.lower().replace("’", "'").replace("‘", "'")
        for clause in filter(
            self._triggered, _CLAUSE.findall(text) if self._triggered(text) else []
        ):
            words = [*_TOKEN.findall(clause), ","]
            insult_terms = [self._terms_of(word) for word in words]
            symbols = [
                INSULT if terms else self.cues.get(word, WORD)
                for word, terms in zip(words, insult_terms)
            ]
            outputs, forward_weights = zip(*self.forwards.run(symbols))
            for pos, (output, backward_weight) in enumerate(
                reversed(list(self.backwards.run(reversed(outputs))))
            ):
                if output >= ATTACK:
                    preceding_words = [
                        words[i]
                        for i in range(max(0, pos - CUE_WINDOW), pos)
                        if symbols[i] == WORD
                    ]
                    for term in insult_terms[pos] or [THREAT]:
                        yield Attack(
                            term,
                            output - ATTACK,
                            forward_weights[pos] * backward_weight,
                            preceding_words,
                        )

    def _triggered(self, text: str) -> bool:
        return next(self.triggers.iter(text), None) is not None

    def _terms_of(self, word: str) -> list[str]:
        return sorted(
            self.terms.intersection(
                [word + WORD_END, *(word[:n] for n in STEM_LENGTHS if len(word) >= n)]
            )
        )
