"""Test text statistics, the Kneser-Ney model against a reference implementation, and the perplexity bounds."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    prose,
    make_corpus_with_duplicates,
    split_words,
)
from tests.support import rows_of
from wardstat.llm.exchange import FAN_OUT_CONFIG_KEY
from wardstat.llm.jobs import quality_verdicts
from wardstat.llm.kneser_ney import fit_language_model, score_texts
from wardstat.llm.text_quality import COUNT_COLUMNS, evaluate_quality
from wardstat.llm.workspace import Workspace
from wardstat.operators.joins import TASK_ROWS_CONFIG_KEY
from wardstat.session import settings_in_force

SCHEMA = "doc_id long, text string, lang string"


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


class ReferenceKneserNeyModel:
    """Dictionary-based interpolated modified Kneser-Ney model for a single language."""

    def __init__(self, texts, min_count, originals=None):
        ngram_counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        support = (
            ngram_counts
            if originals is None
            else Counter(ngram for text in originals for ngram in self.trigrams(text))
        )
        bigram_counts = Counter(ngram[1:] for ngram in ngram_counts.elements())
        dominant_ngrams = {
            part
            for ngram, count in ngram_counts.items()
            if 2 * count > bigram_counts[ngram[1:]]
            for part in (ngram, ngram[1:])
        }
        self.shares = {(): {}}
        for order in (3, 2, 1):
            discounts, successors = self.discounts(
                Counter(ngram_counts.values())
            ), defaultdict(dict)
            for ngram, count in ngram_counts.items():
                is_common = support[ngram] >= min_count if order > 1 else count >= 2
                successors[ngram[:-1]][ngram[-1]] = (
                    count,
                    is_common and "|" not in ngram and ngram not in dominant_ngrams,
                )
            for context, next_words in successors.items():
                total = sum(count for count, _ in next_words.values())
                stored = {
                    word: count
                    for word, (count, is_stored) in next_words.items()
                    if is_stored
                }
                self.shares[context] = {
                    word: (n - discounts[min(n, 3) - 1]) / total
                    for word, n in stored.items()
                }
            ngram_counts, support = (
                Counter(ngram[1:] for ngram in counts)
                for counts in (ngram_counts, support)
            )
        self.backoffs = {
            context: 1 - sum(probs.values()) for context, probs in self.shares.items()
        }
        self.known = set(self.shares[()])

    @staticmethod
    def discounts(count_of_counts):
        if all(count_of_counts[k] for k in (1, 2, 3)):
            scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            estimates = [
                k - (k + 1) * scale * count_of_counts[k + 1] / count_of_counts[k]
                for k in (1, 2, 3)
            ]
            if all(0 < discount < k for k, discount in enumerate(estimates, 1)):
                return estimates
        return 0.5, 1.0, 1.5

    @staticmethod
    def trigrams(text):
        words = (
            "|" if {word[0], word[-1]} & set("#*$%&|<>") else word
            for word in split_words(text)
        )
        tokens = ["", "", *words, "", ""]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.known) + 1)
        )
        return (
            self.shares.get(ngram[:-1], {}).get(ngram[-1], 0)
            + self.backoffs.get(ngram[:-1], 1) * lower_order_prob
        )

    def log_perplexity(self, text):
        return -statistics.fmean(
            math.log(self.probability(ngram)) for ngram in self.trigrams(text)
        )


def test_counts_match_reference(documents):
    rows = make_corpus_with_duplicates(13) + [
        (-99, "a#\n\na#\n a#\na#\r\n \n \n<é>"),
        (-98, prose(random.Random(0), 100_000)),
    ]
    expected = sorted((doc_id, *reference_counts(text)) for doc_id, text in rows)
    assert (
        rows_of(
            evaluate_quality(documents(rows).selectExpr("*", "'aa' AS lang")),
            "doc_id",
            *COUNT_COLUMNS,
        )
        == expected
    )


@pytest.mark.parametrize(("min_count", "fan_out"), [(1, "4096"), (3, "4096"), (3, "4")])
def test_perplexity_matches_reference_for_seen_and_unseen_texts(
    spark, table, min_count, fan_out
):
    rng = random.Random(14)
    corpus = {
        "aa": [text or "" for _, text in make_corpus_with_duplicates(15)]
        + ["| a -- b% <c"] * 3,
        "bb": [prose(rng, 30)],
    }
    train_rows = [
        (language, text) for language, texts in corpus.items() for text in texts
    ]
    eval_rows = train_rows + [
        (language, prose(rng, 80)) for language in ("aa", "bb", "cc")
    ]
    with settings_in_force(
        spark, {TASK_ROWS_CONFIG_KEY: "200", FAN_OUT_CONFIG_KEY: fan_out}
    ), Workspace(spark) as workspace:
        model = fit_language_model(
            table(train_rows, "language string, text string"),
            workspace,
            min_count=min_count,
        )
        texts_df = table(
            [(key, *row) for key, row in enumerate(eval_rows)],
            "key long, language string, text string",
        )
        actual = rows_of(score_texts(texts_df, model))
    assert model.copies and model.sharding.passes > 1
    reference_models = {
        language: ReferenceKneserNeyModel(corpus.get(language, []), min_count)
        for language in ("aa", "bb", "cc")
    }
    for (language, text), (_, n_tokens, score) in zip(eval_rows, actual, strict=True):
        assert n_tokens == len(reference_models[language].trigrams(text))
        assert score == pytest.approx(
            reference_models[language].log_perplexity(text), abs=0.003
        )
    context = reference_models["aa"].trigrams(train_rows[0][1])[2][1:]
    words = {
        ngram[-1]
        for text in corpus["aa"]
        for ngram in ReferenceKneserNeyModel.trigrams(text)
    }
    # At the unigram level, all out-of-vocabulary words share one token, so count its probability only once.
    overcounted_mass = (
        len(words - reference_models["aa"].known) - 1
    ) * reference_models["aa"].probability((*context, "unknown"))
    assert sum(
        reference_models["aa"].probability((*context, word)) for word in words
    ) - overcounted_mass == pytest.approx(1)


def assert_scores_match_reference(spark, table, corpus, **options):
    rows = [(language, text) for language, texts in corpus.items() for text in texts]
    texts_df = table(
        [(key, *row) for key, row in enumerate(rows)],
        "key long, language string, text string",
    )
    with Workspace(spark) as workspace:
        actual = rows_of(
            score_texts(texts_df, fit_language_model(texts_df, workspace, **options))
        )
    reference_models = {
        language: ReferenceKneserNeyModel(texts, 3)
        for language, texts in corpus.items()
    }
    for (language, text), (_, _, score) in zip(rows, actual, strict=True):
        assert score == pytest.approx(
            reference_models[language].log_perplexity(text), abs=0.003
        )


def test_large_vocabulary_includes_all_words_with_two_predecessors(spark, table):
    rng = random.Random(18)
    words = rng.sample([f"w{n}" for n in range(140_000)] * 2, 280_000)
    texts = [
        " ".join(words[start : start + 1000]) for start in range(0, len(words), 1000)
    ]
    assert_scores_match_reference(
        spark, table, {"aa": texts + [prose(rng, 200) for _ in range(30)]}
    )


def test_unranked_word_scores_match_reference(spark, table):
    corpus = {
        name: [text or "" for _, text in make_corpus_with_duplicates(seed)]
        for name, seed in (("aa", 19), ("bb", 20))
    }
    with settings_in_force(spark, {TASK_ROWS_CONFIG_KEY: "1000"}):
        assert_scores_match_reference(spark, table, corpus, ranked_words=20)


def test_perplexity_bounds_reject_both_extremes_and_keep_duplicates(table):
    rng = random.Random(16)
    top_words = [
        word for word, _ in Counter(split_words(prose(rng, 5000))).most_common(9)
    ]
    # Synthetic outliers: random strings from no real language, and a text of only the most frequent words.
    gibberish = [
        " ".join(f"{rng.getrandbits(40):x}" for _ in range(150)) for _ in range(12)
    ]
    repetitive_text = " ".join(rng.choices(top_words, k=150))
    clean_texts = [prose(rng, rng.randint(60, 300)) for _ in range(150)] + [
        prose(rng, 200)
    ] * 10
    rows = [(text, "aa") for text in [*clean_texts, gibberish[0], repetitive_text]] + [
        (text, None) for text in gibberish[1:]
    ]
    quality_df = evaluate_quality(
        table([(n, *row) for n, row in enumerate(rows)], SCHEMA)
    )
    rejected = rows_of(
        quality_df.filter("NOT kept").selectExpr(
            "doc_id", "base_failed", "perplexity > upper_perplexity"
        )
    )
    assert rejected == [
        (len(clean_texts), False, True),
        (len(clean_texts) + 1, False, False),
    ]


@pytest.mark.parametrize(("edits", "size"), [(0, 75), (2, 75), (2, 600)])
def test_large_duplicate_cluster_does_not_shift_perplexity_bounds(table, edits, size):
    rng = random.Random(17)
    # Synthetic outlier: random strings from no real language.
    gibberish = " ".join(f"{rng.getrandbits(40):x}" for _ in range(200))
    texts = [gibberish, *(prose(rng, 200) for _ in range(149))]
    duplicates = [replace_random_words(rng, texts[1], edits) for _ in range(size)]
    rows = [(text, "aa") for text in texts] + [
        (text, "bb") for text in texts + duplicates
    ]
    quality_df = evaluate_quality(
        table([(n, *row) for n, row in enumerate(rows)], SCHEMA)
    )
    log_exprs = "ln(perplexity)", "ln(lower_perplexity)", "ln(upper_perplexity)"
    actual = rows_of(quality_df.selectExpr("doc_id", "kept", *log_exprs))
    assert len(actual) == len(rows)
    assert [doc_id for doc_id, kept, *_ in actual if not kept] == [0, len(texts)]
    baseline = actual[1]
    with_duplicates = actual[len(texts) + 1]
    if edits:
        assert with_duplicates[3:] == pytest.approx(baseline[3:], abs=0.25)
    else:
        assert with_duplicates[2:] == pytest.approx(baseline[2:])


def test_model_does_not_overfit_heavily_edited_copies_or_shared_passages(table):
    rng = random.Random(24)
    template = prose(rng, 300)
    passage = prose(rng, 80)
    texts = [prose(rng, 300) for _ in range(300)] + [
        replace_random_words(rng, template, 25) for _ in range(60)
    ]
    texts += [f"{prose(rng, 100)} {passage}" for _ in range(60)]
    assert (
        evaluate_quality(
            table([(n, text, "aa") for n, text in enumerate(texts)], SCHEMA)
        )
        .filter("NOT kept")
        .isEmpty()
    )


def test_perplexity_bounds_scale_by_total_word_count_up_to_cap(table):
    rng = random.Random(21)
    # Synthetic low-quality text in which half the words are separators.
    delimited_text = " | ".join(split_words(prose(rng, 101)))
    texts = [
        delimited_text,
        prose(rng, 100),
        prose(rng, 5),
        *(prose(rng, 200) for _ in range(40)),
    ]
    quality_df = evaluate_quality(
        table([(n, text, "aa") for n, text in enumerate(texts)], SCHEMA)
    )
    widths = [
        width
        for _, width in rows_of(
            quality_df.selectExpr("doc_id", "ln(upper_perplexity / lower_perplexity)")
        )
    ]
    assert [width / widths[-1] for width in widths[:3]] == pytest.approx(
        [1, math.sqrt(2), 2], abs=0.01
    )


def test_perplexity_bounds_and_verdicts_match_reference(spark, table, tmp_path):
    rng = random.Random(22)

    # Synthetic low-quality texts: near-duplicate random strings, symbol-only words, and only the most frequent words.
    def make_symbol_text(n_words):
        return " ".join(
            "".join(rng.choices("!#$+-/=?@^_|~", k=rng.randint(1, 6)))
            for _ in range(n_words)
        )

    gibberish = " ".join(f"{rng.getrandbits(40):x}" for _ in range(200))
    top_words = [
        word for word, _ in Counter(split_words(prose(rng, 5000))).most_common(9)
    ]
    low_quality_texts = [
        gibberish,
        make_symbol_text(500),
        f"{prose(rng, 60)} {make_symbol_text(2000)}",
        " ".join(rng.choices(top_words, k=150)),
    ]
    originals = [
        *low_quality_texts,
        "too short",
        *(prose(rng, rng.randint(50, 400)) for _ in range(150)),
    ]
    distinct_texts = originals + [
        replace_random_words(rng, text, 1)
        for text in (gibberish, max(originals[5:], key=len)) * 4
    ]
    texts = [*distinct_texts, distinct_texts[9], distinct_texts[0]]
    table([(n, text, "aa") for n, text in enumerate(texts)], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    model = ReferenceKneserNeyModel(distinct_texts, 3, originals)
    calibration_texts = [text for text in originals if text != "too short"]
    _, median, upper_quartile = statistics.quantiles(
        map(model.log_perplexity, calibration_texts), method="inclusive"
    )
    median_words = statistics.median(
        len(split_words(text)) for text in calibration_texts
    )
    verdicts = sorted(quality_verdicts(spark, str(tmp_path)).collect())
    for text, row in zip(texts, verdicts, strict=True):
        margin = max(4 * (upper_quartile - median) / 0.6745, 1) * min(
            max(median_words / row.n_words, 1) ** 0.5, 2
        )
        score = model.log_perplexity(text)
        bounds = (row.lower_perplexity, row.upper_perplexity)
        assert list(map(math.log, (row.perplexity, *bounds))) == pytest.approx(
            [score, median - margin, median + margin], abs=0.02
        )
        assert row.kept == (text != "too short" and abs(score - median) <= margin)
    assert [row.doc_id for row in verdicts if not row.kept] == [
        0,
        1,
        2,
        3,
        4,
        155,
        157,
        159,
        161,
        164,
    ]
    assert verdicts[3].perplexity < verdicts[3].lower_perplexity


def test_fits_separate_models_for_thousands_of_languages(spark, table):
    rng = random.Random(23)
    corpus = {
        f"language {n}": [" ".join(rng.choices("abc", k=rng.randrange(30)))]
        for n in range(5000)
    }
    assert_scores_match_reference(spark, table, corpus)


@pytest.mark.usefixtures("any_size")
def test_handles_edge_case_texts_duplicate_and_null_ids_and_column_collisions(table):
    fifty_word_text = " ".join(f"w{n}" for n in range(50))
    rows = [(1, text, None) for text in [*EDGE_CASE_TEXTS, fifty_word_text[3:]]] + [
        (None, fifty_word_text, "aa")
    ] * 2
    quality_df = evaluate_quality(
        table(rows, SCHEMA).selectExpr("*", "'?' AS kept", "'?' AS language")
    )
    actual = rows_of(quality_df, "doc_id", "base_failed", "kept", "language")
    assert (
        actual
        == [(1, True, False, "?")] * (len(EDGE_CASE_TEXTS) + 1)
        + [(None, False, True, "?")] * 2
    )


def test_empty_input_returns_no_rows(table):
    assert rows_of(evaluate_quality(table([], SCHEMA))) == []
