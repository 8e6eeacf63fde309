"""Tokenization, feature extraction and graph construction for the PII CRF.

Every word is a node; punctuation is only used as context. After a cue, a compound of any number
of words joined by single punctuation marks, such as a hyphenated key, is treated as one unit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from chargemart.llm.arrays import run_start_mask, hash_spans, mix64, lengths_to_offsets
from chargemart.llm.skip_chain import FEATURE_BITS, TokenGraph

# Words that often appear shortly before PII, in English, German, French and Spanish.
CUES = {
    "title": "mr mrs ms dr prof herr frau monsieur madame mme señor señora sra".split(),
    "greeting": "dear hi hello hallo liebe lieber bonjour chère hola estimado estimada".split(),
    "closing": "regards sincerely cheers grüße cordialement saludos atentamente".split(),
    "naming": "name surname vorname nachname nom prénom nombre apellido author patient".split(),
    "introducing": "named contact signed heiße appelle llamo".split(),
    "secret": "password passwd pwd token secret api_key apikey pin passwort contraseña".split(),
    "account": "user username login account ssn passport iban benutzer utilisateur usuario".split(),
}
# Additional tokens that the features distinguish, with one token class per group.
_CUE_CONNECTORS = [
    "is ist est es number id".split(),
    [":", "="],
    ["."],
    [","],
    ['"', "'"],
    ["-"],
    ["\n"],
]
# Lowercase words that describe a value rather than being one, as in "the password is wrong".
_NON_VALUE_WORDS = """a an the not no now still also only just very too so in on at of to for by from with
    being your my his her its our their this that what required optional missing empty wrong
    incorrect correct invalid valid expired locked blocked disabled enabled active inactive closed
    open set used stored sent saved changed created deleted logged needed unknown weak strong
    nicht kein keine ein eine der die das falsch ungültig gesperrt abgelaufen erforderlich
    un une le la les pas en requis invalide obligatoire el una muy incorrecta incorrecto
    obligatorio obligatoria""".split()
_JOINERS = "-./+@$#%*!~"
# Lookback window for cues, in tokens, and the number of preceding tokens used as features.
REACH, _CONTEXT = 7, 3

_LOWER, _UPPER, _DIGIT, _MARK = 1, 2, 4, 8
_WORD = _LOWER | _UPPER | _DIGIT
_STARTS_UPPER, _FIRST_CLASS = 16, 32
_TITLE = _FIRST_CLASS + list(CUES).index("title")
_FIRST_LINK = _FIRST_CLASS + len(CUES)
_STATING, _ASSIGNING, _POINT, _QUOTE, _BREAK = (
    _FIRST_LINK + [group[0] for group in _CUE_CONNECTORS].index(token)
    for token in ("is", ":", ".", '"', "\n")
)
_REMARK = _FIRST_LINK + len(_CUE_CONNECTORS)
# Number of node states: standalone, a repeat of a cued mention, or introduced by a cue itself.
_STANDINGS = 3
_LENGTH_STEPS = [2, 3, 5, 8, 13, 20, 32]
_MIN_STEM = 3


@dataclass(frozen=True)
class TokenMentions:
    """A graph with each node's text index, code point span and adjacency to the previous node."""

    graph: TokenGraph
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    adjoins: np.ndarray


class MentionFinder:
    """Token graph builder. Its lookup tables cover all code points, so create one per task."""

    def __init__(self) -> None:
        code_points = np.arange(0x110000, dtype=np.uint32)
        characters = code_points.view("U1")
        is_upper = np.strings.isupper(characters)
        kind_masks = {
            _UPPER: is_upper,
            _LOWER: np.strings.isalpha(characters) | (code_points == ord("_")),
            _DIGIT: np.strings.isdecimal(characters),
            0: np.strings.isspace(characters) & (code_points != ord("\n")),
        }
        self._kinds = np.select(
            list(kind_masks.values()), list(kind_masks), _MARK
        ).astype(np.uint8)
        code_points[is_upper] = [
            ord(chr(code_point).lower()[0]) for code_point in code_points[is_upper]
        ]
        # One byte per lowercased character is enough to distinguish the words within a text.
        self._folded = np.where(
            code_points < 128, code_points, code_points % 127 + 128
        ).astype(np.uint8)
        groups = [*CUES.values(), *_CUE_CONNECTORS, _NON_VALUE_WORDS]
        lexicon = [word for group in groups for word in group]
        offsets = lengths_to_offsets(np.array([len(word) for word in lexicon]))
        hashes = hash_spans(
            self._folded[_code_points("".join(lexicon))], offsets[:-1], offsets[1:]
        )
        classes = _FIRST_CLASS + np.repeat(np.arange(len(groups)), [*map(len, groups)])
        self._listed = np.sort(hashes)
        self._listed_classes = classes[np.argsort(hashes)]

    def find(self, texts: Sequence[str]) -> TokenMentions:
        """Tokenize the texts and build their token graph.

        Texts are padded with newlines so that context windows never cross document boundaries.
        """
        code_points = _code_points(("\n" * REACH).join(["", *texts, ""]))
        offsets = REACH + lengths_to_offsets(
            np.array([len(text) + REACH for text in texts])
        )
        char_kinds = self._kinds.take(code_points)
        folded = self._folded.take(code_points)

        starts, ends = _token_spans(char_kinds)
        token_hashes = hash_spans(folded, starts, ends)
        shapes = (
            np.bitwise_or.reduceat(char_kinds, starts)
            | (char_kinds[starts] == _UPPER) * _STARTS_UPPER
        )
        classes = self._classes(token_hashes, shapes)
        nodes = np.flatnonzero(shapes & _WORD)

        starts = starts[nodes]
        ends = ends[nodes]
        is_lower = shapes[nodes] == _LOWER
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        separators = np.where(
            starts == np.roll(ends, 1) + 1, code_points[starts - 1], 0
        )
        is_continuation = np.isin(separators, _code_points(_JOINERS))
        is_continuation &= (separators != ord(".")) | (classes[nodes - 2] != _TITLE)
        is_adjacent = (
            is_continuation
            | (separators == ord("'"))
            | (nodes == np.roll(nodes, 1) + 1)
        )

        compound_starts = np.flatnonzero(~is_continuation)
        compound_ids = np.cumsum(~is_continuation) - 1
        first, last = (
            compound_starts[compound_ids],
            np.append(compound_starts[1:], len(nodes))[compound_ids] - 1,
        )
        in_compound = first < last
        compound_shapes = np.bitwise_or.reduceat(shapes[nodes], compound_starts)[
            compound_ids
        ]
        uses_compound_shape = in_compound & _is_lowercase_word(classes[nodes])
        classes[nodes[uses_compound_shape]] = compound_shapes[uses_compound_shape]
        left_context = np.array([classes[nodes - lag] for lag in range(1, REACH + 1)])
        cue, distance = _nearest_cue(left_context)

        in_cued_compound = in_compound & (cue[first] > 0)
        first, last = (
            np.where(in_cued_compound, bound, np.arange(len(nodes)))
            for bound in (first, last)
        )
        node_classes = np.where(in_cued_compound, compound_shapes, classes[nodes])
        left_context, cue, distance = (
            left_context.take(first, axis=1),
            cue[first],
            distance[first],
        )
        is_introduced = (cue > 0) & (
            (compound_shapes != _LOWER) | _has_value_prefix(left_context)
        )

        keys = hash_spans(folded, starts, _stem_ends(char_kinds, starts, ends)) + mix64(
            doc_indices
        )
        # The "live" inside an API key is not evidence about the standalone word "live".
        introduced_keys = keys[is_introduced & ~(is_lower & is_continuation)]
        keys += is_lower & ~in_compound & ~np.isin(keys, introduced_keys)
        node_weights, skip_edges = _skip_edges(keys, is_introduced)
        # A repeat takes its label from the cued mention. Chain edges to lowercase neighbours
        # would each add non-PII evidence, causing frequent names to be missed.
        is_repeat = node_weights < 1
        is_cued = (cue > 0) & ~is_repeat
        drop_edge = (is_repeat | np.roll(is_repeat, 1)) & (
            is_lower | np.roll(is_lower, 1)
        )
        chain_nodes = np.flatnonzero(is_adjacent & ~drop_edge)

        templates = [
            [token_hashes[nodes[first]]],
            [
                node_classes,
                np.searchsorted(_LENGTH_STEPS, ends[last] - starts[first], "right"),
            ],
            [node_classes, classes[nodes[last] + 1]],
            [node_classes, cue],
            [cue, distance, left_context[0]],
            *([*left_context[:width]] for width in range(_CONTEXT + 1)),
            *([node_classes, *left_context[:width]] for width in range(_CONTEXT + 1)),
        ]
        features = _hash_features(
            templates, standing=np.where(is_introduced, 2, is_repeat)
        )
        graph = TokenGraph(
            features,
            node_weights,
            is_cued,
            [np.array([chain_nodes - 1, chain_nodes]), *skip_edges],
        )
        return TokenMentions(
            graph,
            doc_indices,
            starts - offsets[doc_indices],
            ends - offsets[doc_indices],
            is_adjacent,
        )

    def _classes(self, token_hashes: np.ndarray, shapes: np.ndarray) -> np.ndarray:
        """Return each token's lexicon class, falling back to its word shape."""
        indices = np.minimum(
            np.searchsorted(self._listed, token_hashes), len(self._listed) - 1
        )
        groups = self._listed_classes[indices].astype(np.uint8)
        in_lexicon = (self._listed[indices] == token_hashes) & (
            (groups != _REMARK) | (shapes == _LOWER)
        )
        return np.where(in_lexicon, groups, shapes)


def _token_spans(char_kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return token starts and ends. A token is an alphanumeric run or one punctuation mark."""
    in_word = (char_kinds & _WORD) > 0
    continues_word = np.concatenate([[False], in_word[:-1] & in_word[1:], [False]])
    in_token = char_kinds > 0
    return (
        np.flatnonzero(in_token & ~continues_word[:-1]),
        np.flatnonzero(in_token & ~continues_word[1:]) + 1,
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _is_lowercase_word(classes: np.ndarray) -> np.ndarray:
    return (classes == _LOWER) | (classes == _REMARK)


def _has_value_prefix(left_context: np.ndarray) -> np.ndarray:
    """Return whether each node follows "is", ":", "=" or an abbreviated title.

    In these positions, even a lowercase word is likely to be a value.
    """
    is_assignment = np.isin(left_context[:2], [_STATING, _ASSIGNING])
    follows_title = (left_context[0] == _POINT) & (left_context[1] == _TITLE)
    return (
        is_assignment[0]
        | (is_assignment[1] & np.isin(left_context[0], [_QUOTE, _BREAK]))
        | follows_title
    )


def _nearest_cue(left_context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the class (0 if none) and distance of each node's nearest preceding cue.

    The search stops at the first ordinary lowercase word.
    """
    is_cue = (left_context >= _FIRST_CLASS) & (left_context < _FIRST_CLASS + len(CUES))
    is_cue &= ~np.logical_or.accumulate(_is_lowercase_word(left_context))
    distance = is_cue.argmax(axis=0)
    return (left_context * is_cue)[distance, np.arange(len(distance))], distance


def _hash_features(
    templates: list[list[np.ndarray]], standing: np.ndarray
) -> np.ndarray:
    """Hash features into a disjoint bucket range per template and node state (``standing``)."""
    n_buckets = 2**FEATURE_BITS // (_STANDINGS * len(templates))
    rows = []
    for template_index, parts in enumerate(templates):
        key = np.zeros(len(standing), np.uint64)
        for part in parts:
            key = (key << 8) + part.astype(np.uint64)
        bucket = ((mix64(key) >> 32) * n_buckets >> 32).view(np.int64)
        rows.append((template_index * _STANDINGS + standing) * n_buckets + bucket)
    return np.array(rows)


def _stem_ends(
    char_kinds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return token ends without trailing digits, if at least ``_MIN_STEM`` characters remain.

    Together with case folding, this matches tokens that differ only in case or numeric suffix.
    """
    is_digit = char_kinds == _DIGIT
    number_starts = np.append(0, np.flatnonzero(is_digit & run_start_mask(is_digit)))
    suffix_starts = number_starts[np.searchsorted(number_starts, ends) - 1]
    return np.where(
        is_digit[ends - 1] & (suffix_starts >= starts + _MIN_STEM), suffix_starts, ends
    )


def _skip_edges(
    keys: np.ndarray, is_cued: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return node weights and the skip edges between mentions with the same key.

    Each mention is linked to the first cued mention and to the previous mention. This adds at most
    two edges per mention while propagating a cue to all of them in one step. Uncued repeats of a
    cued mention are weighted by 1 / group size so that frequent use does not outweigh the cue.
    """
    order = np.argsort(keys, kind="stable")
    is_first = run_start_mask(keys[order])
    groups = np.empty_like(order)
    groups[order] = np.cumsum(is_first) - 1
    repeat_indices = np.flatnonzero(~is_first)
    nodes = np.arange(len(keys))
    first_cued = np.full(len(keys), len(keys))
    np.minimum.at(first_cued, groups[is_cued], nodes[is_cued])
    anchors = first_cued[groups]
    has_anchor = (anchors < len(keys)) & (anchors != nodes)
    node_weights = np.where(
        has_anchor & ~is_cued, 1 / np.bincount(groups)[groups], 1
    ).astype(np.float32)
    edges_to_previous = np.array([order[repeat_indices - 1], order[repeat_indices]])
    return node_weights, [
        np.array([anchors[has_anchor], nodes[has_anchor]]),
        edges_to_previous,
    ]
