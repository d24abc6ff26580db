"""Language identification by cross-parsing: the language whose text explains a document in fewest phrases wins.

For each language, a suffix automaton of some labelled texts knows every
substring of them. A document is parsed greedily into the longest phrases
that the automaton knows (Ziv and Merhav's cross-parsing). A phrase costs the
logarithm of the length of the language's text, so the sum over a document
estimates how many bits it takes, given that language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropcast.llm.sampling import sample_labelled

#: Labelled documents per language that are learned from, each in whole.
SAMPLE_DOCUMENTS = 50
#: Documents are parsed in rows of this many symbols, side by side; each row begins a phrase.
ROW = 256
SYMBOLS_A_BATCH = 1 << 21
UNDETERMINED = "und"
#: Symbol numbers: the end of a row or text, any run of other characters, and letters that no language has.
PAD, SPACE, UNKNOWN = 0, 1, 2


@cache
def letter_mask() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(point).isalpha() for point in range(0x110000)), bool, 0x110000)


def symbols(text: str, numbers: np.ndarray) -> np.ndarray:
    """A text as symbol numbers: lower-case letters, with one ``SPACE`` for each run of anything else."""
    found = numbers[np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")]
    space = found == SPACE
    space[1:] &= space[:-1].copy()
    if len(space):
        space[0] = False
    return found[~space]


def suffix_automaton(sequence: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring; state 0 is the start."""
    transitions, links, longest, last = [{}], [-1], [0], 0
    for symbol in sequence:
        new = len(transitions)
        transitions.append({})
        links.append(0)
        longest.append(longest[last] + 1)
        state = last
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = new
            state = links[state]
        if state >= 0:
            target = transitions[state][symbol]
            if longest[target] == longest[state] + 1:
                links[new] = target
            else:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                links.append(links[target])
                longest.append(longest[state] + 1)
                links[target] = links[new] = clone
                while state >= 0 and transitions[state].get(symbol) == target:
                    transitions[state][symbol] = clone
                    state = links[state]
        last = new
    return transitions


class Transitions:
    """An automaton's transitions in flat arrays that hold only those that exist.

    The transition of a state by a symbol lies at ``base[state] + symbol``, if
    ``owner`` names that state there. States share the arrays, as the
    transitions of one fill the gaps between those of others.
    """

    def __init__(self, automaton: list[dict[int, int]], width: int) -> None:
        self.base = np.zeros(len(automaton), np.int32)
        taken, slot = bytearray(b"\1" * width + bytes(4 * width)), width
        several = [state for state, targets in enumerate(automaton) if len(targets) > 1]
        for state in sorted(several, key=lambda state: -len(automaton[state])):
            lowest = min(automaton[state])
            steps = [symbol - lowest for symbol in automaton[state]]
            while True:
                if len(taken) < slot + 3 * width:
                    taken.extend(bytes(len(taken)))
                slot = taken.find(0, slot)
                if not any(taken[slot + step] for step in steps):
                    break
                slot += 1
            for step in steps:
                taken[slot + step] = 1
            self.base[state] = slot - lowest
        single = [(state, *targets) for state, targets in enumerate(automaton) if len(targets) == 1]
        taken.extend(bytes(len(single)))
        states, only = np.array(single, np.int64).reshape(-1, 2).T
        self.base[states] = np.flatnonzero(np.frombuffer(taken, np.uint8) == 0)[: len(single)] - only

        every = [(state, symbol, to) for state, targets in enumerate(automaton) for symbol, to in targets.items()]
        states, by, targets = np.array(every, np.int64).reshape(-1, 3).T
        at = self.base[states] + by
        size = max(int(self.base.max()), 0) + width
        self.owner, self.target = np.full(size, -1, np.int32), np.zeros(size, np.int32)
        self.owner[at], self.target[at] = states, targets
        self.first = np.zeros(width, np.int32)
        self.first[list(automaton[0])] = list(automaton[0].values())

    def misses(self, columns: np.ndarray) -> np.ndarray:
        """How often each row of symbols, given column by column, leaves the automaton and begins anew."""
        state = np.zeros(columns.shape[1], np.int32)
        missed = np.zeros(columns.shape[1], np.int64)
        for column in columns:
            at = self.base[state] + column
            known = self.owner[at] == state
            state = np.where(known, self.target[at], self.first[column])
            missed += ~known
        return missed


class CrossParser:
    """One suffix automaton per language, learned from the language's texts."""

    def __init__(self, texts: dict[str, list[str]]) -> None:
        self.languages = sorted(texts)
        letters = sorted({letter for own in texts.values() for text in own for letter in set(text.lower()) if letter.isalpha()})
        self.letters = np.array([ord(letter) for letter in letters], np.int64)
        self.width = len(letters) + 3
        self.automata, self.phrase_bits, numbers = [], [], self.numbers()
        for language in self.languages:
            sequence = [symbol for text in texts[language] for symbol in (*symbols(text, numbers).tolist(), PAD)]
            automaton = suffix_automaton(sequence)
            for targets in automaton:
                targets.pop(PAD, None)
            self.automata.append(Transitions(automaton, self.width))
            self.phrase_bits.append(math.log2(len(sequence) + 2))

    def numbers(self) -> np.ndarray:
        """Symbol number by code point."""
        numbers = np.where(letter_mask(), UNKNOWN, SPACE).astype(np.uint8 if self.width < 256 else np.int32)
        numbers[self.letters] = np.arange(3, self.width)
        return numbers

    def phrases(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Phrases begun per (sequence, language)."""
        rows = [max(1, -(-len(sequence) // ROW)) for sequence in sequences]
        grid = np.full((sum(rows), ROW), PAD, np.int32)
        at = np.cumsum([0, *rows])
        for sequence, row in zip(sequences, at[:-1], strict=True):
            grid.reshape(-1)[row * ROW : row * ROW + len(sequence)] = sequence
        columns = np.ascontiguousarray(grid.T)
        # Every row begins a phrase; no automaton knows the padding, which begins none.
        begun = 1 - (columns == PAD).sum(axis=0)
        counts = [np.add.reduceat(begun + automaton.misses(columns), at[:-1]) for automaton in self.automata]
        return np.stack(counts, axis=1)

    def predict(self, sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The best language's position and its share of the likelihood, for each sequence."""
        bits = self.phrases(sequences) * np.array(self.phrase_bits)
        best = bits.argmin(axis=1)
        return best, 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)


GUESS = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


class LanguageModel:
    """Predicts the language of a text column; made by ``learn_languages``."""

    def __init__(self, documents: DataFrame, texts: dict[str, list[str]]) -> None:
        shared = documents.sparkSession.sparkContext.broadcast(CrossParser(texts))

        @F.arrow_udf("struct<lang_pred:string,score:double>")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            parser = shared.value
            numbers = parser.numbers()
            for texts in batches:
                guesses: list[dict] = [{"lang_pred": UNDETERMINED, "score": 0.0}] * len(texts)
                waiting, held = [], 0

                def settle() -> None:
                    best, share = parser.predict([sequence for _, sequence in waiting])
                    for (at, _), language, score in zip(waiting, best, share, strict=True):
                        guesses[at] = {"lang_pred": parser.languages[language], "score": float(score)}
                    waiting.clear()

                for at, text in enumerate(texts):
                    sequence = symbols(text.as_py() or "", numbers)
                    if parser.languages and (sequence != SPACE).any():
                        waiting.append((at, sequence))
                        held += len(sequence)
                    if held >= SYMBOLS_A_BATCH:
                        settle()
                        held = 0
                if waiting:
                    settle()
                yield pa.array(guesses, GUESS)

        self._predict = predict

    def predict(self, text: Column) -> Column:
        """(lang_pred, score): ``und`` and 0 for texts that are null or have no letter; ties go to the first name.

        The score is the language's share of the likelihood over all languages.
        """
        return self._predict(text)


def learn_languages(
    labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang"
) -> LanguageModel:
    """Fit a model on about ``SAMPLE_DOCUMENTS`` whole documents per language, which the driver gathers.

    A hash of the id chooses them. Rows with a null id, text or language teach
    nothing. Of rows that repeat an id and language, the least text counts.
    With no labelled row at all, every prediction is ``und``.
    """
    rows = labelled.select(id_column, text_column, language_column).dropna()
    sample = F.broadcast(sample_labelled(rows, id_column, language_column, SAMPLE_DOCUMENTS))
    found = rows.join(sample, [id_column, language_column]).groupBy(id_column, language_column).agg(F.min(text_column))
    texts: dict[str, list[str]] = {}
    for _, language, text in sorted(found.collect()):
        texts.setdefault(language, []).append(text)
    return LanguageModel(labelled, texts)
