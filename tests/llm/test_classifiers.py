"""Classifiers by held-out accuracy on the test tables, and on odd rows."""

import os
import random

import numpy as np
import pytest

from followcast.llm import language, quality, toxicity
from followcast.llm.cleaning import run_stages, without_near_duplicates, without_toxic


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def _ranked(rows, labels):
    """Share of pairs with different labels that scores put in the right order, ties by half."""
    good = np.array([r.score for r in rows if labels.get(r.doc_id) == 1])
    bad = np.array([r.score for r in rows if labels.get(r.doc_id) == 0])
    return np.mean((good[:, None] > bad) + 0.5 * (good[:, None] == bad))


def test_languages(spark, folder):
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in language.predicted_languages(spark, folder).collect() if r.held_out]
    assert np.mean([r.lang_pred == known[r.doc_id] for r in rows]) > 0.99


@pytest.mark.parametrize(
    "score,label,least", [(quality.document_quality, "quality", 0.99), (toxicity.document_toxicity, "toxic", 0.95)]
)
def test_scores_rank_held_out_documents(spark, folder, score, label, least):
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = score(spark, folder).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert _ranked([r for r in rows if r.held_out], labels) > least


def test_odd_texts_and_missing_labels(spark):
    # Invented rows, with columns that clash with results.
    rows = [(1, None, None, 1.0), (2, "", "en", 1.0), (3, "?! 12", None, 1.0), (None, "words " * 9000, None, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = language.identify_languages(docs, *language.language_profiles(docs)).collect()
    assert [r.lang_pred for r in found if r.doc_id] == ["und"] * 3
    assert quality.score_quality(docs, quality.fit_quality(docs, labels)).count() == 4
    scores = [r.score for r in toxicity.score_toxicity(docs, *toxicity.fit_toxicity(docs, labels)).collect()]
    assert len(scores) == 4 and max(scores) < 0.5


def test_misspelled_and_quoted_terms():
    # Mild insults, made up for the test.
    lexicon = toxicity.Lexicon(["idiot", "numbskull"], ["idiot", "numbskull"])
    assert lexicon.kind("idiots") == 1 and lexicon.kind("idjot") == 2 and lexicon.kind("idot") == 2
    assert lexicon.kind("nunbskul") == 2 and lexicon.kind("riot") == 0 and lexicon.kind("") == 0
    assert lexicon.strengths("You idiot!") == (1.0, 0.0)
    assert lexicon.strengths('They said "idiot" to me.') == (toxicity.QUOTED, 0.0)


def test_long_quotations_are_quotations():
    # Mild insults, made up for the test.
    lexicon = toxicity.Lexicon(["idiot"], ["idiot"])
    speech = "and so it went on for a while " * 20
    assert lexicon.strengths(f'They read out "{speech} you idiot {speech}" to us.') == (toxicity.QUOTED, 0.0)
    assert lexicon.strengths(f'An inch is 1" long.\n\nYou idiot!\n\nSo it "is".') == (1.0, 0.0)


def test_reports_with_many_quoted_terms_are_not_toxic(spark):
    # Mild insults and reports of them, made up for the test.
    lexicon = toxicity.Lexicon(["idiot", "numbskull"], ["idiot", "numbskull"])
    report = 'One wrote "you idiot" and another "what a numbskull" before the chat was closed. ' * 40
    assert lexicon.strengths(report) == (toxicity.QUOTED, 0.0)
    docs = spark.createDataFrame([(1, report), (2, report + "You idiot!")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, lexicon, toxicity.USUAL).collect()}
    assert scores[1] < 0.5 < scores[2]


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspellings_are_all_words_within_the_edits_of_a_term():
    rnd = random.Random(8)
    word = lambda low, high: "".join(rnd.choices("abc", k=rnd.randint(low, high)))
    terms = sorted({word(3, 9) for _ in range(12)})
    lexicon = toxicity.Lexicon([], terms)
    edits = lambda term: 0 if len(term) < 5 else 1 if len(term) < 8 else 2
    for x in {word(1, 11) for _ in range(3000)}:
        near = any(_distance(x, term) <= edits(term) for term in terms)
        assert lexicon.kind(x) == (1 if x in terms else 2 if near else 0), x


def test_reports_are_told_from_abuse_by_the_words_around_a_term(spark):
    # Mild insults and reports of them, made up for the test.
    rnd = random.Random(5)
    terms = ["idiot", "numbskull", "nitwit", "blockhead"]
    usual = ["".join(rnd.choices("mnprstaeiou", k=6)) for _ in range(800)]
    filler = lambda: " ".join(rnd.choices(usual, k=15))
    abuse = ["you are such a {}", "shut up you {}", "what a {} you are"]
    reports = ["he called me a {} and was banned for it", "the judge fined her for saying {} in court"]

    def texts(shapes, n):
        return [f"{filler()} {rnd.choice(shapes).format(rnd.choice(terms))} {filler()}" for _ in range(n)]

    learned = [(x, 1) for x in texts(abuse, 900)] + [(x, 0) for x in texts(reports, 100)] + [(filler(), 0) for _ in range(2500)]
    docs = spark.createDataFrame([(k, x) for k, (x, _) in enumerate(learned)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, y) for k, (_, y) in enumerate(learned)], "doc_id long, toxic int")
    lexicon, weights = toxicity.fit_toxicity(docs, labels)
    new = texts(abuse, 100) + texts(reports, 100)
    rows = spark.createDataFrame(list(enumerate(new)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(rows, lexicon, weights).collect()}
    assert min(scores[k] for k in range(100)) > 0.5 > max(scores[k] for k in range(100, 200))


def test_learns_rare_and_short_terms(spark):
    # Invented words; each of 121 terms stands in less than a hundredth of the toxic texts.
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choices("abcdefgh", k=7))
    usual, terms = [word() for _ in range(2000)], ["zog", *("z" + word() for _ in range(120))]
    rows = [(k, " ".join([terms[k % 121]] * (k < 3000) + rnd.choices(usual, k=12)), int(k < 3000)) for k in range(9000)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    assert all(lexicon.kind(x) == 1 for x in terms) and lexicon.kind("zogging") == 0
    assert not any(lexicon.kind(x) == 1 for x in usual)


def test_stages_keep_clean_documents(spark, sf001):
    stages = [("toxicity", without_toxic), ("near_duplicates", without_near_duplicates)]
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = run_stages(spark, sf001, stages)
    assert kept.columns == docs.columns and 0.7 * docs.count() < kept.count() < docs.count()
