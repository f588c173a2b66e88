"""Test Viterbi decoding against exhaustive search, and toxicity scoring on unseen text.

The insults and their obfuscated forms are synthetic test data.
"""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpora
from tests.llm.corpora import create_corpus_df, edge_case_rows, generate_text
from wardtally.llm.characters import (
    BOUNDARY,
    advance_contexts,
    code_points,
    letter_table,
)
from wardtally.llm.deobfuscation import (
    find_best_paths,
    build_lattice,
    deobfuscate_batch,
)
from wardtally.llm.toxicity import score_toxicity, train_toxicity_model

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["idiot", "loser", "stupid", "worthless"]
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "L0$3R": "loser",
    "10ser": "loser",
    "stup!d!!": "stupid!!",
    "i d i o t.": "idiot.",
    "s.t.u.p.i.d": "stupid",
    "l-0-s-3-r": "loser",
    "stuuuuupiiid": "stupid",
    "w o r t h l e s s": "worthless",
    "worthlesssss": "worthless",
    "id1111ot": "idiot",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(15)
    rows = []
    labels = [(None, 1), (9004, None), (0, 0)]
    for n in range(300):
        words = [
            *generate_text(rng, 60).split(),
            "good",
            "book",
            *rng.sample(INSULTS, 2 * (n % 5 == 0)),
        ]
        rng.shuffle(words)
        rows.append((n, " ".join(words)))
        labels.append((n, int(n % 5 == 0)))
    documents_df = corpora.with_conflicting_columns(
        create_corpus_df(spark, rows + edge_case_rows()), "label", "toxic"
    )
    return train_toxicity_model(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=250
    )


def path_cost(candidates, costs, path, char_model):
    context, total_cost = np.zeros(1, np.int64), 0.0
    for position, candidate_index in enumerate(path):
        total_cost += costs[position, candidate_index]
        if (code_point := int(candidates[position, candidate_index])) >= 0:
            symbol = np.array([code_point if letter_table()[code_point] else BOUNDARY])
            total_cost += char_model.surprise(context, symbol)[0]
            context = advance_contexts(context, symbol)
    return total_cost


def test_viterbi_finds_minimum_cost_path(model):
    rng = random.Random(16)
    spans = ["".join(rng.choices("ido1t0.!s", k=rng.randint(1, 7))) for _ in range(150)]
    points, offsets = code_points(pa.array(spans))
    candidates, costs = build_lattice(points, offsets)
    best_paths = find_best_paths(candidates, costs, offsets, model.characters)
    for span in map(slice, offsets, offsets[1:]):
        paths = [
            best_paths[span],
            *product(*(np.flatnonzero(np.isfinite(x)) for x in costs[span])),
        ]
        path_costs = [
            path_cost(candidates[span], costs[span], x, model.characters) for x in paths
        ]
        assert path_costs[0] == pytest.approx(min(path_costs), abs=1e-3)


def test_restores_obfuscated_words(model):
    restored = deobfuscate_batch(
        pa.array([f"Ker\n {text} dra" for text in OBFUSCATION_CASES]), model.characters
    )
    assert restored.to_pylist() == [
        f"ker {word} dra" for word in OBFUSCATION_CASES.values()
    ]


def test_plain_text_is_unchanged(model):
    texts = ["good book, 2024: 1 2 3 (ker) ba-mi! $5 réñu", "", "a", "b", "c"]
    assert deobfuscate_batch(
        pa.array([*texts, None]), model.characters
    ).to_pylist() == [*texts, ""]


def test_detects_obfuscated_insults_at_end_of_long_texts(spark, model):
    rng = random.Random(17)
    rows = [(-1 - n, generate_text(rng, rng.choice([5, 5000]))) for n in range(20)]
    rows += [
        (n, f"{generate_text(rng, 3000)} {first} ker {second}")
        for n, (first, second) in enumerate(
            product(OBFUSCATION_CASES, OBFUSCATION_CASES)
        )
        if OBFUSCATION_CASES[first][0] < OBFUSCATION_CASES[second][0]
    ]
    for row in score_toxicity(create_corpus_df(spark, rows), model).collect():
        assert (row.score >= 0.5) == (row.doc_id >= 0), row.text[-40:]


def test_detects_unseen_insult_variants_by_stem(spark, model):
    rows = [(1, "ker idiotic dra stupidest mi losers"), (2, "ker dra mi")]
    scored_rows = score_toxicity(create_corpus_df(spark, rows), model).collect()
    assert {row.doc_id: row.score >= 0.5 for row in scored_rows} == {1: True, 2: False}


def test_edge_case_rows(spark, model):
    documents_df = corpora.with_conflicting_columns(
        create_corpus_df(spark, edge_case_rows()), "score", "restored"
    )
    scored_rows = score_toxicity(documents_df, model).collect()
    assert len(scored_rows) == len(edge_case_rows()) and all(
        0 < row.score < 0.5 for row in scored_rows
    )
    corpora.assert_conflicting_columns_preserved(scored_rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "ba")]])
def test_returns_default_score_with_insufficient_training_data(spark, rows):
    labels_df = spark.createDataFrame([(row[0], 0) for row in rows], LABELS_SCHEMA)
    documents_df = create_corpus_df(spark, rows)
    scored_rows = score_toxicity(
        documents_df, train_toxicity_model(documents_df, labels_df)
    ).collect()
    assert [row.score for row in scored_rows] == pytest.approx([0.2] * len(rows))
