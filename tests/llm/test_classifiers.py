"""Test the language, quality and toxicity classifiers. All texts and insults are synthetic."""

import re
from collections import Counter
from dataclasses import replace
from fnmatch import fnmatch
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tenderscreen.llm.crf import ChainCrf
from tenderscreen.llm.fitting import minimise, training_sample
from tenderscreen.llm.folding import fold
from tenderscreen.llm.language import (
    FtrlParams,
    count_ngrams,
    fit_language_model,
    fit_temperature,
    identify_language,
)
from tenderscreen.llm.quality import describe_lines, fit_quality_model, score_quality
from tenderscreen.llm.toxicity import Lexicon, fit_lexicon, score_toxicity
from tests.building import collect_by_key, collect_dicts, make_df, collect_sorted_tuples
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    random_text,
)

LABELS_SCHEMA = "doc_id long, label int"
EDGE_CASE_LABELS = [(1, 1), (2, 0), (None, 1), (3, None), (6, 0), (6, 0), (99_999, 1)]
ALPHABETS = {"aa": "abcdefgh", "bb": "cdefghij", "ru": "абвгдежз"}


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = make_documents_df(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(2000)] * 2
    )
    labels = make_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id < 30)) for doc_id in range(2000)]
    )
    sample = collect_sorted_tuples(
        training_sample(docs, labels, 100), "doc_id", "label"
    )
    assert Counter(label for _, label in sample) == {0: 50, 1: 30}
    repartitioned_sample = training_sample(
        docs.repartition(5), labels.repartition(4), 100
    )
    assert collect_sorted_tuples(repartitioned_sample, "doc_id", "label") == sample


def test_minimise_respects_lower_bound():
    optimum = minimise(
        lambda params: (params - [3, -2]) * [1, 1e6], np.ones(2), 100, lowest=0
    )
    assert optimum == pytest.approx([3, 0], abs=1e-6)


def test_sparse_model_identifies_languages_and_marks_letterless_text_undetermined(
    spark,
):
    languages = list(ALPHABETS)
    rows = [
        (
            doc_id,
            random_text(doc_id, 40, ALPHABETS[languages[doc_id % 3]]),
            languages[doc_id % 3],
        )
        for doc_id in range(150)
    ]
    model = fit_language_model(
        make_edge_case_documents_df(
            spark, *rows[10:120], (8, None, "zz"), (9, "1", "zz")
        )
    )
    assert model.languages == languages
    training_features = count_ngrams(
        pa.array([text for _, text, _ in rows[10:120]])
    ).features
    assert 0 < len(model.weights) < 0.5 * len(np.unique(training_features))

    held_out = [(doc_id, text.upper(), lang) for doc_id, text, lang in rows[120:]]
    predictions = collect_dicts(
        identify_language(make_edge_case_documents_df(spark, *held_out), model)
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) + len(held_out)
    for row in predictions:
        if row["lang"]:
            assert row["lang_pred"] == row["lang"] and 0.7 < row["score"] <= 1
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] != "und") == (row["score"] > 0) == has_letter


def test_ngrams_and_line_features_are_independent_of_batching():
    texts = ["Ab ab.\n\nab ab ab", "", "ab ab.\nЖж 7"]
    full_batch = pa.array(texts)
    single_row_batches = [pa.array([text]) for text in texts]
    for featurize in (count_ngrams, describe_lines):
        expected = np.concatenate(
            [featurize(batch).features for batch in single_row_batches]
        )
        assert np.array_equal(featurize(full_batch).features, expected)


def test_ngram_counts_match_naive_substring_counts():
    text = f"{random_text(11, 12)} Ёж, ёж 42!"
    padded = "  " + re.sub(r"[\W\d]", " ", text.lower()) + "  "
    expected = Counter(
        padded[i : i + n] for i in range(len(padded) - 2) for n in (1, 2, 3)
    )
    assert sorted(count_ngrams(pa.array([text])).counts) == sorted(expected.values())


def test_weights_match_per_coordinate_ftrl_reference(spark):
    rows = [
        (doc_id, random_text(doc_id, 6, ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 4)
    ]
    docs = make_documents_df(spark, rows)
    params = FtrlParams()
    model = fit_language_model(docs)
    sample = training_sample(docs, docs.withColumnRenamed("lang", "label"), 5000)
    examples = []
    for row in sorted(collect_dicts(sample), key=lambda row: row["draw"]):
        ngrams = count_ngrams(pa.array([row["text"]]))
        examples.append((dict(zip(ngrams.features, ngrams.counts)), row["label"]))
    doc_freq = Counter(feature for counts, _ in examples for feature in counts)
    z, n = Counter(), Counter()

    def compute_weight(key):
        denominator = (params.beta + n[key] ** 0.5) / params.alpha + params.l2
        return (
            0
            if abs(z[key]) <= params.l1
            else (np.sign(z[key]) * params.l1 - z[key]) / denominator
        )

    for counts, label in examples * params.epochs:
        x = {
            f: (1 + np.log(c)) * (1 + np.log(9 / (1 + doc_freq[f])))
            for f, c in counts.items()
        }
        x = dict(zip(x, [*x.values()] / np.linalg.norm([*x.values()])))
        exp_logits = {
            lang: np.exp(sum(compute_weight((f, lang)) * x[f] for f in x))
            for lang in model.languages
        }
        for key in product(x, exp_logits):
            gradient = x[key[0]] * (
                exp_logits[key[1]] / sum(exp_logits.values()) - (key[1] == label)
            )
            sigma = ((n[key] + gradient**2) ** 0.5 - n[key] ** 0.5) / params.alpha
            z[key], n[key] = (
                z[key] + gradient - sigma * compute_weight(key),
                n[key] + gradient**2,
            )
    expected = [compute_weight(key) for key in product(doc_freq, model.languages)]
    assert model.weights[model.rows[list(doc_freq)]].ravel() == pytest.approx(
        expected, abs=1e-3
    )

    zero_weight_model = replace(model, weights=np.zeros_like(model.weights))
    assert set(
        collect_sorted_tuples(
            identify_language(docs, zero_weight_model), "lang_pred", "score"
        )
    ) == {("aa", 0.5)}
    with pytest.raises(ValueError, match="1 classes"):
        fit_language_model(docs, max_languages=1)


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(8)
    logits = rng.normal(size=(5000, 3)) * 2
    targets = np.argmax(logits + rng.gumbel(size=logits.shape), axis=1)
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.08)


def test_forward_backward_matches_brute_force_enumeration():
    features = np.random.default_rng(9).normal(size=(9, 2))
    is_start = np.isin(np.arange(9), [0, 5, 6])
    crf = ChainCrf(np.array([1.5, -0.5]), 0.8)
    labellings = np.array(list(product([0, 1], repeat=9)))
    agreements = ((labellings[:, 1:] == labellings[:, :-1]) & ~is_start[1:]).sum(axis=1)
    potentials = np.exp(labellings @ features @ crf.weights + crf.coupling * agreements)
    marginals, expected_agreements = crf.expectations(features, is_start)
    assert marginals == pytest.approx(potentials @ labellings / potentials.sum())
    assert expected_agreements == pytest.approx(
        potentials @ agreements / potentials.sum()
    )


def make_lines(seed, is_good, n_lines=4):
    texts = [random_text(seed * 10 + line, 8 + 3 * line) for line in range(n_lines)]
    return [
        f"{text.capitalize()}." if is_good else text.replace(" ", " ### ")
        for text in texts
    ]


def test_quality_model_labels_lines_and_weights_them_by_length(spark):
    rows = [
        (doc_id, "\n".join(make_lines(doc_id, doc_id % 2))) for doc_id in range(10, 130)
    ]
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, doc_id % 2) for doc_id, _ in rows] + EDGE_CASE_LABELS,
    )
    model = fit_quality_model(make_edge_case_documents_df(spark, *rows), labels)
    assert model.field.coupling > 0

    good_lines = make_lines(200, True)
    bad_lines = make_lines(201, False, 3)
    mixed_doc = (200, "\n".join([*good_lines, "", *bad_lines]))
    scored = score_quality(make_edge_case_documents_df(spark, mixed_doc), model)
    result = {row["doc_id"]: row for row in collect_dicts(scored)}
    line_labels = {line["number"]: line["good"] for line in result[200]["lines"]}
    assert line_labels == {number: number < 4 for number in (0, 1, 2, 3, 5, 6, 7)}
    good_fraction = len("".join(good_lines)) / len("".join(good_lines + bad_lines))
    assert result[200]["score"] == pytest.approx(good_fraction, abs=0.03)
    assert [
        (result[doc_id]["score"], result[doc_id]["lines"]) for doc_id in (1, 2, 3)
    ] == [(0, [])] * 3
    assert len(result[7]["lines"]) == 2000


def test_oversized_labelled_documents_do_not_affect_quality_model(spark):
    rows = [
        (doc_id, "\n".join(make_lines(doc_id, doc_id % 2))) for doc_id in range(10, 50)
    ]
    labels = make_df(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(7, 50)]
    )
    fitted_weights = [
        fit_quality_model(
            make_documents_df(spark, docs), labels, max_lines=2000
        ).field.weights
        for docs in (rows, [*rows, (7, LONG_TEXT), (8, LONG_TEXT)])
    ]
    assert fitted_weights[0].any() and np.array_equal(*fitted_weights)


def test_fitted_crf_maximises_brute_force_likelihood():
    features = np.random.default_rng(10).normal(size=(8, 2))
    is_start = np.isin(np.arange(8), [0, 5])
    labels = np.array([1, 1, 1, 0, 0, 1, 0, 0], bool)

    def objective(params):
        def score(labelling):
            agreements = ((labelling[1:] == labelling[:-1]) & ~is_start[1:]).sum()
            return labelling @ features @ params[:2] + params[2] * agreements

        scores = [score(np.array(labelling)) for labelling in product([0, 1], repeat=8)]
        return score(labels) - np.logaddexp.reduce(scores) - params @ params / 2

    crf = ChainCrf.fit(features, is_start, labels, l2=1, steps=100)
    optimum = np.append(crf.weights, crf.coupling)
    assert all(
        objective(optimum + step / 1000) < objective(optimum)
        for step in [*np.eye(3), *-np.eye(3)]
    )


def test_lexicon_scores_match_brute_force():
    lexicon = Lexicon({"ab": 1.0, "ba*": 0.5, "ab ba": 2.0}, ["bb ab", "ab ba aa*"])
    texts = [random_text(seed, 300, "ab") + " bb ab ba ab ba aab" for seed in range(20)]

    def find_spans(entry, words):
        patterns = entry.split()
        windows = (
            range(start, start + len(patterns))
            for start in range(len(words) - len(patterns) + 1)
        )
        return [
            set(window)
            for window in windows
            if all(map(fnmatch, [words[i] for i in window], patterns))
        ]

    def score(words):
        exception_spans = [
            span for entry in lexicon.exceptions for span in find_spans(entry, words)
        ]
        hits = [
            (span, weight)
            for term, weight in lexicon.weights.items()
            for span in find_spans(term, words)
        ]
        total_weight = sum(
            weight
            for span, weight in hits
            if not any(span <= other for other in exception_spans)
        )
        return 1 / (1 + np.exp(4 - 400 * total_weight / (len(words) + 60)))

    result = lexicon.find(pa.array(texts)).scores(np.array([*lexicon.weights.values()]))
    assert result == pytest.approx(
        [score(normalized.split()) for normalized in fold(pa.array(texts))]
    )


def test_toxicity_handles_obfuscation_exceptions_and_document_length(spark):
    cases = {
        "You 1D10T!": ["idiot*"],
        "\N{CYRILLIC SMALL LETTER DZE}\N{CYRILLIC SMALL LETTER ES}um": ["scum"],
        "ＬＯＳＥＲ, l\N{ZERO WIDTH SPACE}0$3r$$$": ["loser"],
        "kill\n  yourself": ["kill yourself"],
        "An oxymoron, a closer look and 1055 scummy ponds": [],
        "Empty the TR4SH-can; pond scum is idiot-proof": [],
        "the trash can is trash": ["trash"],
    }
    insult = "stupid worthless moron"
    docs = make_documents_df(
        spark, enumerate([*cases, insult, f"{insult} {random_text(1, 5000)}"])
    )
    result = collect_by_key(score_toxicity(docs), "doc_id")
    assert [result[doc_id]["terms"] for doc_id in range(len(cases))] == list(
        cases.values()
    )
    assert [result[doc_id]["toxic"] for doc_id in (0, 4, 5, 7, 8)] == [
        True,
        False,
        False,
        True,
        False,
    ]


def test_lexicon_learns_stems_and_ignores_words_from_duplicated_documents(spark):
    def make_text(doc_id):
        slurs = " ".join(f"zorq{word}" for word in random_text(doc_id + 500, 2).split())
        return f"{random_text(doc_id, 60)} {slurs if doc_id % 4 == 0 else 'clown'}"

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(10, 200)]
    duplicates = [
        (doc_id, f"{make_text(12)} vuvuzela") for doc_id in range(400, 800, 4)
    ]
    labels = [
        (doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows + duplicates
    ] + EDGE_CASE_LABELS
    lexicon = fit_lexicon(
        make_edge_case_documents_df(spark, *rows, *duplicates),
        make_df(spark, LABELS_SCHEMA, labels),
    )
    assert lexicon.weights.keys() - Lexicon().weights.keys() == {"zorq*"}
    assert lexicon.weights.get("clown", 0) < 0.1

    held_out = [(doc_id, make_text(doc_id)) for doc_id in range(200, 240)]
    result = collect_dicts(
        score_toxicity(make_edge_case_documents_df(spark, *held_out), lexicon)
    )
    assert len(result) == len(EDGE_CASE_ROWS) + len(held_out)
    assert sorted(row["doc_id"] for row in result if row["toxic"]) == list(
        range(200, 240, 4)
    )


@pytest.mark.parametrize(
    ("insult", "footer"),
    [("zorq zorq zorq zorq", random_text(1, 300)), ("you are a zorq of course", "")],
)
def test_lexicon_learns_term_despite_shared_footer_or_repeated_phrase(
    spark, insult, footer
):
    rows = [
        (doc_id, f"{random_text(doc_id, 20)} {insult * (doc_id % 5 == 0)}\n{footer}")
        for doc_id in range(10, 400)
    ]
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(10, 300)],
    )
    result = score_toxicity(
        make_documents_df(spark, rows),
        fit_lexicon(make_documents_df(spark, rows), labels),
    )
    assert {row["doc_id"] for row in collect_dicts(result) if row["toxic"]} == set(
        range(10, 400, 5)
    )


def test_classifiers_handle_empty_training_and_scoring_inputs(spark):
    empty_docs = make_documents_df(spark, [])
    empty_labels = make_df(spark, LABELS_SCHEMA, [])
    single_doc = make_documents_df(spark, [(1, "Some words.")])
    language_model = fit_language_model(empty_docs)
    quality_model = fit_quality_model(empty_docs, empty_labels)
    assert collect_sorted_tuples(
        identify_language(single_doc, language_model), "lang_pred", "score"
    ) == [("und", 0)]
    assert collect_sorted_tuples(score_quality(single_doc, quality_model), "score") == [
        (0.5,)
    ]
    assert fit_lexicon(empty_docs, empty_labels) == Lexicon()
    assert not collect_dicts(identify_language(empty_docs, language_model))
    assert not collect_dicts(score_quality(empty_docs, quality_model))
    assert not collect_dicts(score_toxicity(empty_docs))
