"""Deobfuscate leetspeak, inserted separators and repeated characters by noisy-channel decoding.

Each observed character can be kept, replaced with a lookalike letter or deleted, and each candidate
has a cost. The Viterbi algorithm finds the path through this lattice that minimises the sum of the
candidate costs and the negative log probability under a character language model.

The model resets its context at word boundaries, so each distinct span in a batch is decoded only
once. Decoding is vectorised across spans, one character position at a time.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from wardtally.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
)
from wardtally.llm.characters import (
    BOUNDARY,
    CharacterModel,
    advance_contexts,
    code_points,
    letter_table,
)
from wardtally.llm.workers import prepare_workers

# Maps each leetspeak digit or symbol to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Characters inserted between letters to obfuscate a word.
SEPARATORS = " *-./_~"

# Candidate costs, as negative log probabilities.
_LOOKALIKE_COST = 2.0
_SYMBOL_IN_WORD_COST = 9.0
_SPACED_OUT_COST = 3.0
_JOINING_COST = 4.0
_DOUBLING_COST = 4.0

_NO_SYMBOL = -1
# Longer spans are decoded in pieces, which caps the number of Viterbi steps per batch.
_MAX_PIECE_LENGTH = 256


def deobfuscate_text(documents: DataFrame, model: CharacterModel) -> DataFrame:
    """Add a ``restored`` column with the most likely original of the full text, in lowercase.

    Words are separated by single spaces. Null or blank text becomes an empty string.
    """
    prepare_workers(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("string")
    def deobfuscate_udf(texts: pa.Array) -> pa.Array:
        return deobfuscate_batch(texts, broadcast_model.value)

    return documents.withColumn("restored", deobfuscate_udf(make_valid_utf8("text")))


def deobfuscate_batch(texts: pa.Array, model: CharacterModel) -> pa.Array:
    """Deobfuscate one Arrow batch of texts. See ``deobfuscate_text``."""
    spans, span_offsets = _split_spans(pc.utf8_lower(texts.fill_null("")))
    encoded = spans.dictionary_encode()
    points, offsets = code_points(encoded.dictionary)
    candidates, costs = build_lattice(points, offsets)
    emitted = candidates[
        np.arange(len(points)), find_best_paths(candidates, costs, offsets, model)
    ]
    emitted[offsets[1:] - 1] = ord("\n")
    lines = emitted[emitted != _NO_SYMBOL].astype("<u4").tobytes().decode("utf-32-le")
    decoded = pc.split_pattern(pa.array([lines]), "\n").flatten()
    return pc.binary_join(list_array(decoded.take(encoded.indices), span_offsets), " ")


def build_lattice(
    points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates per character and their costs, which are infinite where unavailable.

    Candidate 0 keeps the character, 1 deletes it, and 2 and 3 substitute lookalike letters.
    """
    candidates = np.full((len(points), 4), _NO_SYMBOL, np.int32)
    costs = np.full((len(points), 4), np.inf, np.float32)
    candidates[:, 0], costs[:, 0] = points, 0
    is_letter = letter_table()[points]
    letter_cumsum = lengths_to_offsets(is_letter)

    non_letters = np.flatnonzero(~is_letter)
    span_end_idx = offsets.searchsorted(non_letters, "right")
    follows_letter = (
        letter_cumsum[non_letters] > letter_cumsum[offsets[span_end_idx - 1]]
    )
    precedes_letter = letter_cumsum[non_letters] < letter_cumsum[offsets[span_end_idx]]
    # Spans without letters, such as numbers, are left unchanged, as is each span's trailing space.
    is_editable = (follows_letter | precedes_letter) & (
        non_letters + 1 < offsets[span_end_idx]
    )
    is_letter_like = is_letter.copy()
    for symbol, replacements in LOOKALIKES.items():
        is_match = is_editable & (points[non_letters] == ord(symbol))
        is_letter_like[non_letters[is_match]] = True
        for candidate_id, letter in enumerate(replacements, 2):
            candidates[non_letters[is_match], candidate_id] = ord(letter)
            costs[non_letters[is_match], candidate_id] = _LOOKALIKE_COST
        is_punctuation = {"!": ~precedes_letter, "(": ~follows_letter}.get(
            symbol, np.False_
        )
        costs[non_letters[is_match & ~is_punctuation], 0] = _SYMBOL_IN_WORD_COST

    sep_idx = non_letters[
        is_editable & np.isin(points[non_letters], list(map(ord, SEPARATORS)))
    ]
    sep_idx = sep_idx[is_letter_like[sep_idx - 1] & is_letter_like[sep_idx + 1]]
    is_spaced_out = np.isin(sep_idx - 2, sep_idx) | np.isin(sep_idx + 2, sep_idx)
    costs[sep_idx, 0] = np.where(is_spaced_out, _SPACED_OUT_COST, 0)
    costs[sep_idx, 1] = np.where(is_spaced_out, 0, _JOINING_COST)

    is_repeat = ~is_run_start(points)
    repeats = np.flatnonzero(is_repeat & is_letter_like)
    costs[repeats, 0] = 0
    costs[repeats, 1] = np.where(
        is_repeat[repeats - 1] | is_repeat[repeats + 1], 0, _DOUBLING_COST
    )
    return candidates, costs


def find_best_paths(
    candidates: np.ndarray,
    costs: np.ndarray,
    offsets: np.ndarray,
    model: CharacterModel,
) -> np.ndarray:
    """Return each character's candidate index on the lowest-cost Viterbi path through its span."""
    n_pieces = -(-np.diff(offsets) // _MAX_PIECE_LENGTH)
    starts = (
        np.repeat(offsets[:-1], n_pieces)
        + concat_ranges(n_pieces * 0, n_pieces) * _MAX_PIECE_LENGTH
    )
    stops = np.append(starts[1:], len(candidates))
    ambiguous_cumsum = lengths_to_offsets(
        np.isfinite(costs[:, 1]) | np.isfinite(costs[:, 2])
    )
    is_ambiguous = ambiguous_cumsum[stops] > ambiguous_cumsum[starts]

    # Each hypothesis is the lowest-cost path to a (position, context) state.
    positions = starts[is_ambiguous]
    stops = stops[is_ambiguous]
    contexts = np.zeros_like(positions)
    path_costs = np.zeros(len(positions))
    backpointers = []
    while len(positions):
        parents, candidate_ids = np.nonzero(np.isfinite(costs[positions]))
        positions = positions[parents]
        stops = stops[parents]
        contexts = contexts[parents]
        emitted = candidates[positions, candidate_ids].astype(np.int64)
        symbols = np.where(letter_table()[emitted], emitted, BOUNDARY)
        surprisals = np.where(
            emitted == _NO_SYMBOL, 0, model.surprise(contexts, symbols)
        )
        path_costs = path_costs[parents] + costs[positions, candidate_ids] + surprisals
        contexts = np.where(
            emitted == _NO_SYMBOL, contexts, advance_contexts(contexts, symbols)
        )
        contexts[positions + 1 == stops] = 0
        order = np.lexsort((path_costs, contexts, positions))
        best = order[is_run_start(positions[order], contexts[order])]
        is_active = positions[best] + 1 < stops[best]
        backpointers.append(
            (positions[best], candidate_ids[best], parents[best], is_active)
        )
        best = best[is_active]
        positions = positions[best] + 1
        stops = stops[best]
        contexts = contexts[best]
        path_costs = path_costs[best]

    best_path = np.zeros(len(candidates), np.int64)
    parent_idx = np.zeros(0, np.int64)
    for positions, candidate_ids, parents, is_active in reversed(backpointers):
        path_idx = np.append(
            np.flatnonzero(is_active)[parent_idx], np.flatnonzero(~is_active)
        )
        best_path[positions[path_idx]] = candidate_ids[path_idx]
        parent_idx = parents[path_idx]
    return best_path


def _split_spans(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into spans and return them with each text's offset.

    A span is one word, or a run of three or more single-character words.
    """
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    is_single_char = pc.utf8_length(pc.utf8_trim(words, ".,;:?\"')")).to_numpy() == 1
    extends_run = np.append(is_single_char & np.roll(is_single_char, 1), False)
    extends_run[offsets] = False
    continues_span = extends_run & (np.roll(extends_run, 1) | np.roll(extends_run, -1))
    bounds = np.flatnonzero(~continues_span)
    return pc.binary_join(list_array(words, bounds), " "), bounds.searchsorted(offsets)
