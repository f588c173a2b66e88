"""Test perplexity against a reference Kneser-Ney model, and quality filtering on unseen text."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm import corpora
from tests.llm.corpora import create_corpus_df, edge_case_rows, generate_text
from wardtally.llm.kneser_ney import encode_symbols, train_language_model
from wardtally.llm.quality import classify_quality, filter_trusted_documents

OTHER_SYLLABLES = "zy qua ech wi sto fra".split()


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_freqs = Counter(counts.values())
            self.discounts[n] = [
                0,
                *(self.discount(count_freqs, count) for count in (1, 2, 3)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def discount(count_freqs, count):
        if not count_freqs[count] or not count_freqs[1] + count_freqs[2]:
            return count / 2
        ratio = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
        estimate = (
            count - (count + 1) * ratio * count_freqs[count + 1] / count_freqs[count]
        )
        return estimate if 0 < estimate < count else count / 2

    def grams(self, text):
        padded = [None] * (self.order - 1) + list(encode_symbols(text.encode()))
        return list(zip(*(padded[offset:] for offset in range(self.order))))

    def chance(self, ngram):
        if not ngram:
            return 1 / 256
        next_counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not next_counts:
            return self.chance(ngram[1:])
        ngram_count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(count, 3)] for count in next_counts.values())
        mass = (
            ngram_count
            - discounts[min(ngram_count, 3)]
            + backoff_mass * self.chance(ngram[1:])
        )
        return mass / sum(next_counts.values())

    def perplexity(self, text):
        ngrams = Counter(self.grams(text))
        log_prob = sum(
            count * math.log(self.chance(ngram)) for ngram, count in ngrams.items()
        )
        return math.exp(-log_prob / ngrams.total())


def test_encode_symbols():
    assert encode_symbols(b" No no\n 42 ") == b"No no 00\xff"
    assert encode_symbols(b"no no")[2:] == encode_symbols(b"yes\tyes")[3:]


@pytest.mark.parametrize("order", [2, 7])
def test_perplexity_matches_reference_on_edge_cases(spark, as_if_large, order):
    rng = random.Random(13)
    texts = {
        "en": [generate_text(rng, 50) for _ in range(20)],
        None: [generate_text(rng, 30, OTHER_SYLLABLES) for _ in range(3)],
    }
    reference_models = {
        lang: ReferenceKneserNeyModel(lang_texts, order)
        for lang, lang_texts in texts.items()
    }
    pooled_model = ReferenceKneserNeyModel(
        [text for lang_texts in texts.values() for text in lang_texts], order
    )
    trusted_rows = [
        (0, text, lang)
        for lang, lang_texts in texts.items()
        for text in [*lang_texts, None, " "]
    ]
    model = train_language_model(create_corpus_df(spark, trusted_rows), order)
    documents_df = corpora.with_conflicting_columns(
        create_corpus_df(spark, trusted_rows + edge_case_rows()), "perplexity"
    )
    classified_rows = classify_quality(
        documents_df, model, block_bytes=20_000
    ).collect()
    assert len(classified_rows) == len(trusted_rows + edge_case_rows())
    for row in classified_rows:
        if not (row.text or "").strip():
            assert (row.perplexity, row.kept) == (None, False)
        else:
            reference_model = reference_models.get(row.lang, pooled_model)
            assert row.perplexity == pytest.approx(
                reference_model.perplexity(row.text), 1e-5
            )
            assert row.kept == (
                row.min_perplexity <= row.perplexity <= row.max_perplexity
            )
    corpora.assert_conflicting_columns_preserved(classified_rows)


def test_keeps_unseen_prose_and_rejects_junk(spark):
    rng = random.Random(14)
    clean_rows = [(n, generate_text(rng, 150), "en") for n in range(120)]
    clean_rows += [
        (n, generate_text(rng, 150, OTHER_SYLLABLES), "de") for n in range(120, 180)
    ]
    # Deliberately corrupted text for this test.
    words = generate_text(rng, 80).split()
    junk_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        f"{words[0]} " * 200,
        clean_rows[-1][1],
    ]
    documents_df = create_corpus_df(
        spark, clean_rows + [(1000 + n, text) for n, text in enumerate(junk_texts)]
    )
    labels = [(n, 1) for n in range(0, 180, 2)] + [
        (1000, 1),
        (1000, 0),
        (1001, None),
        (None, 1),
    ]
    trusted_df = filter_trusted_documents(
        documents_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    assert trusted_df.count() == 90
    model = train_language_model(trusted_df)
    accepted_rows = classify_quality(documents_df, model).filter("kept").collect()
    assert sorted(row.doc_id for row in accepted_rows) == list(range(180))
    lower_half_rows = (
        classify_quality(documents_df, model, quantiles=(0, 0.5), margin=1)
        .filter("kept")
        .collect()
    )
    assert Counter(row.lang for row in lower_half_rows) == pytest.approx(
        {"en": 62, "de": 30}, abs=4
    )


def test_heavily_duplicated_junk_does_not_shift_thresholds(spark):
    rng = random.Random(19)
    clean_rows = [(n, generate_text(rng, 150)) for n in range(100)]
    # Deliberately corrupted text for this test.
    junk_text = " | ".join(generate_text(rng, 80).upper().split())
    documents_df = create_corpus_df(
        spark, clean_rows + [(1000 + n % 3 * n, junk_text) for n in range(900)]
    )
    model = train_language_model(create_corpus_df(spark, clean_rows[::2]))
    accepted_rows = (
        classify_quality(documents_df, model, block_bytes=100_000)
        .filter("kept")
        .collect()
    )
    assert sorted(row.doc_id for row in accepted_rows) == list(range(100))


def test_rejects_high_volumes_of_varied_junk_and_keeps_prose(spark):
    rng = random.Random(20)
    clean_texts = [generate_text(rng, 150) for _ in range(100)]
    # Deliberately corrupted text for this test. Each scenario is isolated in its own language.
    corrupted_texts = [
        " | ".join(generate_text(rng, 80).upper().split()) for _ in range(900)
    ]
    mild_junk = " | ".join(generate_text(rng, 80).split())
    junk_by_lang = {
        "a third near copies": [
            f"{corrupted_texts[0]} {generate_text(rng, 2)}" for _ in range(50)
        ],
        "a third distinct": corrupted_texts[:50],
        "a third repetitive": [
            f"{generate_text(rng, 1)} " * (200 + n) for n in range(50)
        ],
        "nine tenths distinct": corrupted_texts,
    }
    rows = [
        (*x, lang)
        for lang in junk_by_lang
        for x in enumerate([*clean_texts, mild_junk, *junk_by_lang[lang]])
    ]
    clean_rows = [row for row in rows if row[0] < len(clean_texts)]
    model = train_language_model(create_corpus_df(spark, clean_rows[::2]))
    accepted_rows = (
        classify_quality(create_corpus_df(spark, rows), model).filter("kept").collect()
    )
    assert {(row.doc_id, row.lang) for row in accepted_rows} == {
        (n, lang) for n, _, lang in clean_rows
    }


def test_keeps_prose_when_model_overfits_small_training_set(spark):
    rng = random.Random(21)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    clean_rows = [(n, generate_text(rng, 150, syllables)) for n in range(40)]
    model = train_language_model(create_corpus_df(spark, clean_rows[::2]))
    assert all(
        row.kept
        for row in classify_quality(
            create_corpus_df(spark, clean_rows), model
        ).collect()
    )


def test_rejects_only_junk_for_languages_without_trusted_text(spark):
    rng = random.Random(22)
    trusted_rows = [(n, generate_text(rng, 150), "en") for n in range(60)]
    syllables_by_lang = {
        None: corpora.SYLLABLES,
        "eng": corpora.SYLLABLES,
        "de": OTHER_SYLLABLES,
    }
    clean_rows = [
        (n, generate_text(rng, 150, syllables), lang)
        for lang, syllables in syllables_by_lang.items()
        for n in range(20)
    ]
    # Deliberately corrupted text for this test.
    corrupted_texts = [
        " | ".join(generate_text(rng, 80).upper().split()) for _ in range(10)
    ]
    junk_rows = [
        (100, text, lang) for text in corrupted_texts for lang in (None, "eng")
    ]
    junk_rows += [(101, "##%% ~~^^ " * 60, "de")]
    model = train_language_model(create_corpus_df(spark, trusted_rows))
    accepted_rows = (
        classify_quality(
            create_corpus_df(spark, trusted_rows + clean_rows + junk_rows), model
        )
        .filter("kept")
        .collect()
    )
    assert Counter(row[:3] for row in accepted_rows) == Counter(
        trusted_rows + clean_rows
    )


def test_empty_input(spark):
    documents_df = create_corpus_df(spark, [])
    assert (
        classify_quality(documents_df, train_language_model(documents_df)).collect()
        == []
    )
