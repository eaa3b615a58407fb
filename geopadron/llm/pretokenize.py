r"""Pre-tokenization for byte-level BPE, without a regular expression.

Texts are split into pieces that correspond to the matches of the GPT-2 pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point gets a class from a lookup table, refined with two code points of lookahead. Each class defines a
transition function of a small finite automaton. Function composition is associative, so the state at every
position is computed with a vectorized parallel prefix scan rather than a loop over characters.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Code points with the Unicode White_Space property.
WHITE_SPACE = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
# Contraction suffixes that form one piece with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

(
    LETTER,
    NUMBER,
    OTHER,
    BLANK,
    LEADING_SPACE,
    LAST_BLANK,
    QUOTE_AND_ONE,
    QUOTE_AND_TWO,
) = CLASSES = range(8)
(
    IN_LETTERS,
    IN_NUMBERS,
    IN_OTHERS,
    IN_BLANKS,
    AFTER_SPACE,
    BETWEEN,
    NEEDS_ONE,
    NEEDS_TWO,
) = STATES = range(8)


def transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state for a character of the given class, and whether that character starts a piece."""
    if char_class == LETTER and state in (NEEDS_ONE, NEEDS_TWO):
        return (NEEDS_ONE if state == NEEDS_TWO else BETWEEN), False
    if char_class in (QUOTE_AND_ONE, QUOTE_AND_TWO):
        if state in (IN_OTHERS, AFTER_SPACE):
            return IN_OTHERS, False
        return (NEEDS_ONE if char_class == QUOTE_AND_ONE else NEEDS_TWO), True
    if char_class in (LEADING_SPACE, LAST_BLANK):
        return (AFTER_SPACE if char_class == LEADING_SPACE else BETWEEN), True
    next_state = {
        LETTER: IN_LETTERS,
        NUMBER: IN_NUMBERS,
        OTHER: IN_OTHERS,
        BLANK: IN_BLANKS,
    }[char_class]
    return next_state, state not in (next_state, AFTER_SPACE)


class Pretokenizer:
    """GPT-2 pre-tokenizer with precomputed tables of code point classes and transition function compositions."""

    def __init__(self):
        self._classes = _code_point_classes()
        self._starts = np.array(
            [
                [transition(state, char_class)[1] for char_class in CLASSES]
                for state in STATES
            ]
        )
        # For n < len(STATES), function id n is the constant function that maps every state to state n.
        functions = [(state,) * len(STATES) for state in STATES]
        steps = [
            tuple(transition(state, char_class)[0] for state in STATES)
            for char_class in CLASSES
        ]
        functions += [step for step in dict.fromkeys(steps) if step not in functions]
        for function in functions:
            functions += {_compose_transitions(function, step) for step in steps} - set(
                functions
            )
        function_ids = {function: index for index, function in enumerate(functions)}
        self._steps = np.array([function_ids[step] for step in steps], np.uint8)
        self._composed = np.array(
            [
                [
                    function_ids[_compose_transitions(first, second)]
                    for second in functions
                ]
                for first in functions
            ],
            np.uint8,
        )

    def piece_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return piece start offsets plus the end offset, for concatenated UTF-8 texts delimited by ``offsets``."""
        byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        is_boundary = np.zeros(len(code_points) + 2, bool)
        is_boundary[np.searchsorted(byte_offsets, offsets)] = True
        classes = self._classify(code_points, is_boundary)
        text_starts = np.flatnonzero(is_boundary[:-2])

        prefixes = self._steps.take(classes)
        prefixes[text_starts] = self._composed[BETWEEN, prefixes[text_starts]]
        stride = 1
        while prefixes.max(initial=0) >= len(STATES):
            prefixes[stride:] = _lookup_entries(
                self._composed, prefixes[:-stride], prefixes[stride:]
            )
            stride *= 2

        prev_states = np.roll(prefixes, 1)
        prev_states[text_starts] = BETWEEN
        return np.append(
            byte_offsets[_lookup_entries(self._starts, prev_states, classes)], len(data)
        )

    def _classify(self, code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        classes = self._classes.take(code_points)
        is_whitespace = classes == BLANK
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-2]
        )
        classes[last_whitespace] = np.where(
            code_points[last_whitespace] == ord(" "), LEADING_SPACE, LAST_BLANK
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for lookahead, char in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + lookahead]]
                matches = matches[code_points[matches + lookahead] == ord(char)]
            classes[matches] = QUOTE_AND_ONE if len(suffix) == 1 else QUOTE_AND_TWO
        return classes


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _lookup_entries(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    return table.take(rows.astype(np.uint16) * np.uint16(table.shape[1]) + columns)


def _code_point_classes() -> np.ndarray:
    """Classify code points with Arrow, whose Unicode tables are newer than Python's and match current tokenizers."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    encoded = np.frombuffer(
        code_points.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    offsets = np.append(np.flatnonzero(encoded & 0xC0 != 0x80), len(encoded)).astype(
        np.int32
    )
    characters = pa.StringArray.from_buffers(
        len(code_points), pa.py_buffer(offsets), pa.py_buffer(encoded)
    )
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    classes[code_points[np.array(pc.utf8_is_numeric(characters))]] = NUMBER
    classes[code_points[np.array(pc.utf8_is_alpha(characters))]] = LETTER
    classes[list(WHITE_SPACE)] = BLANK
    return classes
