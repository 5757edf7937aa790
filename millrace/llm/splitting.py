r"""Vectorised, regex-free pre-tokenization of text batches for byte-level BPE.

Text is split into pieces that BPE merges independently. The pieces are the matches of the standard pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each byte is mapped to a symbol using its code point's class and a lookahead. Each symbol defines a transition
function of a small finite automaton. Function composition is associative, so a parallel prefix scan computes the
state before every byte in O(log n) array operations. The state and symbol determine whether a piece starts there.
"""

import sys
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.batches import Ragged

# The code points with the Unicode property White_Space.
_WHITE_SPACE = [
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
]
# Contraction suffixes that form a separate piece together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class Symbol(IntEnum):
    LETTER = 0
    NUMBER = 1
    OTHER = 2
    BLANK = 3
    LAST_SPACE = 4  # a space directly before a non-whitespace character
    LAST_BLANK = 5  # other whitespace directly before a non-whitespace character
    SHORT_CONTRACTION = 6  # the apostrophe of a one-letter contraction
    LONG_CONTRACTION = 7
    CONTINUATION = 8  # a UTF-8 continuation byte


class State(IntEnum):
    """Automaton states. The first four represent runs of the ``Symbol`` with the same value."""

    LETTERS = 0
    NUMBERS = 1
    OTHERS = 2
    BLANKS = 3
    AFTER_SPACE = 4
    BETWEEN_PIECES = 5
    ONE_LETTER_DUE = 6
    TWO_LETTERS_DUE = 7


def find_piece_starts(texts: Ragged) -> np.ndarray:
    """Return the start offset of each piece in the UTF-8 bytes of ``texts``, in ascending order."""
    composition, result_states, starts_piece = _automaton()
    symbols = _classify_symbols(texts)
    # Shift by one so that the scan gives the state before each byte. Every text begins with a reset.
    transitions = np.concatenate([np.zeros(1, np.uint8), symbols])
    transitions[texts.offsets] = len(Symbol)
    states = result_states.take(_scan(transitions[:-1], composition))
    return np.flatnonzero(_look_up(starts_piece, states, symbols))


def find_chunk_starts(texts: Ragged) -> np.ndarray:
    """Return coarser boundaries shared by all tokenizers that split on whitespace and between letters and punctuation.

    A chunk starts at whitespace that follows non-whitespace, and at a dot or comma that follows an ASCII letter.
    """
    data = texts.values
    classes = _classify_bytes(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (classes[1:] == Symbol.BLANK.value) & (
        classes[:-1] != Symbol.BLANK.value
    )
    is_ascii_letter = (classes == Symbol.LETTER.value) & (data < 0x80)
    is_boundary[1:-1] |= (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    ) & is_ascii_letter[:-1]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary[:-1])


def _transition(state: State, symbol: Symbol) -> tuple[State, bool]:
    """Return the next state and whether the symbol starts a piece."""
    if symbol is Symbol.CONTINUATION:
        return state, False
    if symbol is Symbol.LETTER and state is State.TWO_LETTERS_DUE:
        return State.ONE_LETTER_DUE, False
    if symbol is Symbol.LETTER and state is State.ONE_LETTER_DUE:
        return State.BETWEEN_PIECES, False
    if symbol is Symbol.LAST_SPACE:
        return State.AFTER_SPACE, True
    if symbol is Symbol.LAST_BLANK:
        return State.BETWEEN_PIECES, True
    if symbol in (Symbol.SHORT_CONTRACTION, Symbol.LONG_CONTRACTION):
        if state in (State.OTHERS, State.AFTER_SPACE):
            return State.OTHERS, False
        return (
            State.ONE_LETTER_DUE
            if symbol is Symbol.SHORT_CONTRACTION
            else State.TWO_LETTERS_DUE
        ), True
    return State(symbol), state not in (State(symbol), State.AFTER_SPACE)


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the lookup tables, assigning ids to the symbol transitions, then the reset, then all their compositions.

    Returns the composition table, the state each transition reaches from ``BETWEEN_PIECES``, and a table of which
    (state, symbol) pairs start a piece.
    """

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    generators = [
        tuple(_transition(state, symbol)[0] for state in State) for symbol in Symbol
    ]
    generators.append((State.BETWEEN_PIECES,) * len(State))
    transitions = list(generators)
    for transition in transitions:
        transitions.extend(
            sorted(
                {compose(transition, generator) for generator in generators}
                - set(transitions)
            )
        )
    ids = {transition: i for i, transition in enumerate(transitions)}
    return (
        np.array(
            [
                [ids[compose(first, second)] for second in transitions]
                for first in transitions
            ],
            np.uint8,
        ),
        np.array(
            [transition[State.BETWEEN_PIECES] for transition in transitions], np.uint8
        ),
        np.array(
            [[_transition(state, symbol)[1] for symbol in Symbol] for state in State]
        ),
    )


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.ravel().take(rows.astype(np.uint16) * table.shape[1] + columns)


def _scan(transitions: np.ndarray, composition: np.ndarray) -> np.ndarray:
    """Compute an inclusive prefix scan by recursively composing adjacent pairs. Total work is linear."""
    if len(transitions) < 2:
        return transitions
    prefixes = transitions.copy()
    prefixes[1::2] = _scan(
        _look_up(composition, transitions[:-1:2], transitions[1::2]), composition
    )
    prefixes[2::2] = _look_up(composition, prefixes[1:-1:2], transitions[2::2])
    return prefixes


@cache
def _code_point_classes() -> np.ndarray:
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1]
    classes = np.full(sys.maxunicode + 1, Symbol.OTHER, np.uint8)
    for batch in np.array_split(code_points, 16):
        characters = pa.array(map(chr, batch.tolist()), pa.string())
        classes[batch[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)]] = (
            Symbol.LETTER
        )
        classes[
            batch[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)]
        ] = Symbol.NUMBER
    classes[_WHITE_SPACE] = Symbol.BLANK
    return classes


def _utf8_widths(lead_bytes: np.ndarray) -> np.ndarray:
    return (
        1
        + (lead_bytes >= 0xC0).view(np.uint8)
        + (lead_bytes >= 0xE0)
        + (lead_bytes >= 0xF0)
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class of each byte's code point. The input must be valid UTF-8."""
    table = _code_point_classes()
    classes = table.take(data)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = _utf8_widths(data[lead_offsets])
    for width in (2, 3, 4):
        offsets = lead_offsets[widths == width] + np.arange(width)[:, None]
        code_points = (data[offsets[0]] & 0x7F >> width).astype(np.int32)
        for continuation_offsets in offsets[1:]:
            code_points = code_points << 6 | data[continuation_offsets] & 0x3F
        classes[offsets] = table[code_points]
    return classes


def _classify_symbols(texts: Ragged) -> np.ndarray:
    """Refine character classes into symbols using the pattern's lookahead, which never crosses a text boundary."""
    data = texts.values
    symbols = _classify_bytes(data)
    continues_text = np.ones(len(data) + 1, bool)
    continues_text[texts.offsets] = False

    whitespace_offsets = np.flatnonzero(symbols == Symbol.BLANK.value)
    ends = whitespace_offsets + _utf8_widths(data[whitespace_offsets])
    last_in_run = whitespace_offsets[
        continues_text[ends] & (symbols.take(ends, mode="clip") != Symbol.BLANK.value)
    ]
    symbols[last_in_run] = np.where(
        data[last_in_run] == ord(" "), Symbol.LAST_SPACE, Symbol.LAST_BLANK
    )

    apostrophes = np.flatnonzero(data == ord("'"))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[
                continues_text[matches + offset]
                & (data.take(matches + offset, mode="clip") == letter)
            ]
        symbols[matches] = (
            Symbol.SHORT_CONTRACTION if len(suffix) == 1 else Symbol.LONG_CONTRACTION
        )

    symbols[data & 0xC0 == 0x80] = Symbol.CONTINUATION
    return symbols
