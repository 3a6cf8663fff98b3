"""Compile text templates into a single word-level nondeterministic finite automaton (NFA).

The markup follows SPDX license templates:

- `<<beginOptional>> ... <<endOptional>>` is a region that may be omitted entirely. Regions nest.
- `<<var;name="holder";min=1;max=12>>` is a wildcard that matches from `min` (default 0) to `max`
  (default 20) words. Other attributes, such as `original` and `match`, are ignored.

All other words are mandatory and must match exactly. Case and punctuation are ignored.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourbook.llm.words import Words, build_byte_table

# Words are runs of ASCII letters, digits and non-ASCII characters.
NORMALIZED_BYTE_TABLE = build_byte_table(
    set(range(128)) - set((string.ascii_lowercase + string.digits).encode()), lower=True
)

_TAG = re.compile(r'<<(\w+)((?:"[^"]*"|[^">])*)>>')
_ATTRIBUTE = re.compile(r'(\w+)\s*=\s*("[^"]*"|[^;]*)')
_DEFAULT_MAX_WORDS = 20

# Sentinels that a state can expect instead of a word id. Unknown words also map to _ANY.
_ANY, _END = -1, -2
_START = -1


class Automaton:
    """An NFA that matches all templates in one pass over a text by tracking all active states."""

    def __init__(self, templates: Sequence[str]):
        self._numbers: dict[bytes, int] = {}
        self._waits: list[int | None] = []
        self._skips: dict[int, list[int]] = {_START: []}
        for template in templates:
            self._skips[_START].append(len(self._waits))
            self._compile(template)

        end_states = [
            state for state, symbol in enumerate(self._waits) if symbol == _END
        ]
        self._moves, self._accepts = {}, {}
        for state in range(_START, len(self._waits)):
            closure = self._reached_by_skips(state)
            self._moves[state] = self._moves_from(closure)
            self._accepts.update(
                (state, end_states.index(end))
                for end in closure.intersection(end_states)
            )
        if _START in self._accepts or self._moves[_START][_ANY]:
            raise ValueError(
                "a template needs a mandatory word, ahead of any replaceable region"
            )
        self._opening_words, self._opening_pairs = self._openings()

    def find(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, template index, start, end) for each match.

        Spans are end-exclusive word indices in the text. Only the longest match is yielded for
        each template and start.
        """
        vocabulary = pa.array(list(self._numbers), pa.large_binary())
        word_ids = pc.index_in(words.to_arrow(), vocabulary).fill_null(_ANY).to_numpy()
        known_indices = np.flatnonzero(word_ids != _ANY)
        bigrams = self._pair(
            word_ids[known_indices].astype(np.int64),
            np.append(word_ids, _ANY)[known_indices + 1],
        )
        is_candidate = np.isin(word_ids[known_indices], self._opening_words) | np.isin(
            bigrams, self._opening_pairs
        )

        # Run the automaton only from positions where a template can start, until no state is active.
        resume_position = 0
        for start in known_indices[is_candidate].tolist():
            if start >= resume_position:
                text_index = int(np.searchsorted(words.firsts, start, "right")) - 1
                text_start, text_end = words.firsts[
                    text_index : text_index + 2
                ].tolist()
                matches, resume_position = self._run(
                    memoryview(word_ids), start, text_end
                )
                for (match_start, template_index), match_end in sorted(matches.items()):
                    yield text_index, template_index, match_start - text_start, match_end - text_start

    def _run(self, word_ids: memoryview, position: int, stop: int) -> tuple[dict, int]:
        matches, active_states = {}, {}
        while position < stop:
            active_states[_START] = position
            next_states = {}
            for state, match_start in active_states.items():
                transitions = self._moves[state]
                for target in transitions.get(word_ids[position], transitions[_ANY]):
                    next_states.setdefault(target, match_start)
            active_states = next_states
            position = position + 1
            for state in active_states.keys() & self._accepts.keys():
                matches[active_states[state], self._accepts[state]] = position
            if not active_states:
                break
        return matches, position

    def _compile(self, template: str) -> None:
        """Append one state per word, with epsilon transitions that bypass optional words."""
        branch_stack = []
        parts = _TAG.split(template)
        self._add_words(parts[0])
        for tag, attributes, literal in zip(parts[1::3], parts[2::3], parts[3::3]):
            if tag == "beginOptional":
                branch_stack.append(self._add_branch())
            elif tag == "endOptional" and branch_stack:
                self._skips[branch_stack.pop()].append(len(self._waits))
            elif tag == "var":
                self._add_variable(dict(_ATTRIBUTE.findall(attributes)))
            else:
                raise ValueError(f"unexpected <<{tag}>> in template {template!r:.60}")
            self._add_words(literal)
        if branch_stack:
            raise ValueError(
                f"an optional region never ends in template {template!r:.60}"
            )
        self._waits.append(_END)

    def _add_branch(self) -> int:
        """Add a state that consumes no word, so nested regions can be skipped independently."""
        state = len(self._waits)
        self._waits.append(None)
        self._skips[state] = [state + 1]
        return state

    def _add_words(self, literal: str) -> None:
        for word in literal.encode().translate(NORMALIZED_BYTE_TABLE).split():
            self._waits.append(self._numbers.setdefault(word, len(self._numbers)))

    def _add_variable(self, attributes: dict[str, str]) -> None:
        min_words = int(attributes.get("min", "0").strip('"'))
        max_words = int(attributes.get("max", str(_DEFAULT_MAX_WORDS)).strip('"'))
        if not 0 <= min_words <= max_words:
            raise ValueError(f"no region holds from {min_words} to {max_words} words")
        start = len(self._waits)
        self._waits += [_ANY] * max_words
        self._skips.update(
            (state, [start + max_words])
            for state in range(start + min_words, start + max_words)
        )

    def _reached_by_skips(self, state: int) -> set[int]:
        visited, stack = set(), [state]
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self._skips.get(state, [])
        return visited - {_START}

    def _moves_from(self, states: set[int]) -> dict[int, list[int]]:
        """Map each word id to its next states, with `_ANY` as the fallback for all other words."""
        transitions = {
            _ANY: [state + 1 for state in states if self._waits[state] == _ANY]
        }
        for state in states:
            if self._waits[state] not in (None, _ANY, _END):
                transitions.setdefault(
                    self._waits[state], transitions[_ANY].copy()
                ).append(state + 1)
        return transitions

    def _openings(self) -> tuple[list[int], list[int]]:
        """Return the unigrams (regardless of the next word) and bigrams that can start a match."""
        unigrams, bigrams = [], []
        for word_id, states in self._moves[_START].items():
            if any(
                state in self._accepts or self._moves[state][_ANY] for state in states
            ):
                unigrams.append(word_id)
            next_ids = {
                next_id for state in states for next_id in self._moves[state]
            } - {_ANY}
            bigrams += [self._pair(word_id, next_id) for next_id in next_ids]
        return unigrams, bigrams

    def _pair(self, word_id, next_id):
        return word_id * (len(self._numbers) + 1) + next_id + 1
