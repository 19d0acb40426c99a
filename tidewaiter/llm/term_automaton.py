"""Term frequency counting for a fixed vocabulary, using a single Aho-Corasick automaton.

Terms are separated by non-alphanumeric ASCII characters, and A-Z is lowercased. Normalization
replaces every separator in a text with a space, and the automaton stores each term with a space on
either side. This padding restricts matches to whole terms, so every match is one occurrence.
"""

import re
from collections.abc import Sequence
from hashlib import sha256
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# A text's total term count, including repeats, and the indices and counts of the matched `terms`.
HITS_TYPE = pa.struct(
    [
        ("length", pa.int64()),
        ("terms", pa.list_(pa.int32())),
        ("counts", pa.list_(pa.int32())),
    ]
)

# The automaton is serialized and freed recursively, so longer terms are matched by their digests.
MAX_UNHASHED_TERM_LENGTH = 255
_OVERLONG_TERM_PATTERN = re.compile(
    rb"(?<= )[^ ]{%d,}" % (MAX_UNHASHED_TERM_LENGTH + 1)
)
# Sentinel key added if the automaton contains a digest. Uppercase never matches normalized text.
_HAS_DIGESTS = "DIGESTS"

_IS_SEPARATOR = [not re.match(TERM_PATTERN, chr(byte)) for byte in range(256)]
_NORMALIZATION_TABLE = bytes(
    0x20 if is_separator else byte for byte, is_separator in enumerate(_IS_SEPARATOR)
).lower()
_SEPARATOR_MASK_TABLE = b"".join(
    b" " if is_separator else b"x" for is_separator in _IS_SEPARATOR
)


def build_automaton(terms: Sequence[bytes]) -> ahocorasick.Automaton:
    """Build an automaton over UTF-8 bytes that maps already normalized `terms` to their indices."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for index, term in enumerate(terms):
        automaton.add_word(
            _hash_overlong_terms(b" %b " % term).decode("latin-1"), index
        )
        if len(term) > MAX_UNHASHED_TERM_LENGTH:
            automaton.add_word(_HAS_DIGESTS, index)
    automaton.make_automaton()
    return automaton


def count_terms(automaton: ahocorasick.Automaton, texts: pa.Array) -> list[tuple]:
    """Return each text's term counts as a `HITS_TYPE` tuple. Null texts have no matches."""
    has_digests, hits = _HAS_DIGESTS in automaton, []
    for text in texts.cast(pa.large_binary()).to_pylist():
        padded = b" %b " % (text or b"").translate(_NORMALIZATION_TABLE)
        padded = _hash_overlong_terms(padded) if has_digests else padded
        matches = automaton.iter(padded.decode("latin-1"))
        term_indices = np.fromiter(map(itemgetter(1), matches), np.int32)
        terms, counts = np.unique(term_indices, return_counts=True)
        hits.append(
            (
                padded.translate(_SEPARATOR_MASK_TABLE).count(b" x"),
                terms,
                counts.astype(np.int32),
            )
        )
    return hits


def _hash_overlong_terms(padded: bytes) -> bytes:
    return _OVERLONG_TERM_PATTERN.sub(
        lambda match: b"#" + sha256(match[0]).hexdigest().encode(), padded
    )
