"""The lexicon automaton against edit distances, and the scores on held-out texts.

All texts are made up for the test, among them mild insults that stand for toxic language.
"""

import random

import pytest

from tessera.llm.toxicity import (
    LexiconAutomaton, document_toxicity, learn_toxicity, quoted, score_toxicity, text_matches, KnownWords,
)

INSULTS = ["blockhead", "numbskull", "dimwit"]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2])
def test_automaton_finds_what_edit_distances_find(most):
    rng = random.Random(4)
    terms = sorted({"".join(rng.choices("abc", k=rng.randint(3, 6))) for _ in range(12)})
    automaton = LexiconAutomaton(terms, most)
    for _ in range(2000):
        word = "".join(rng.choices("abcd", k=rng.randint(0, 8)))
        beginnings = [word[:n] for n in range(len(word) + 1)]
        near = min((min(edits(b, t) for b in beginnings), -len(t), t) for t in terms)
        # Without a letter there is nothing to match.
        assert automaton.find(word) == ((near[2], near[0]) if near[0] <= most and word else None)


def test_quotation_and_speech_make_a_match_count_less():
    known = KnownWords(LexiconAutomaton(INSULTS))
    share = lambda text: text_matches(text, known)[1][0][3]
    plain = share("you are a dimwit, and that is all there is to it")
    assert plain == 1
    assert share('on the wall stood "what a dimwit" in red paint') < plain
    assert share("the word dimwit is old") < plain
    assert share('the word "dimwit" is old') < share("the word dimwit is old")
    assert not quoted('"so" a dimwit "so"'.split(), 2)


def made_up_corpus(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(400)]
    docs, labels = [], []
    for i in range(900):
        text, toxic = rng.choices(words, k=rng.randint(30, 80)), i % 6 == 0
        for _ in range(4 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(INSULTS))
        docs.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    return spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(labels, "doc_id bigint, toxic int")


def test_learned_terms_and_misspelled_insults(spark, odd_docs):
    docs, labels = made_up_corpus(spark)
    model = learn_toxicity(docs, labels.where("doc_id < 600"))
    assert model.terms == sorted(INSULTS)
    scored = score_toxicity(docs, model).join(labels, "doc_id").where("doc_id >= 600")
    assert scored.where("(toxicity.score >= 0.5) <> (toxic = 1)").count() == 0
    new = [(1, "what a blokhead and numbskul and dimmwit you are"), (2, "what a fine day it is"), (3, None), (4, "")]
    scores = {r.doc_id: r.toxicity.score for r in score_toxicity(spark.createDataFrame(new, docs.schema), model).collect()}
    assert scores[1] > 0.5 > scores[2] == scores[3] == scores[4]
    odd = score_toxicity(odd_docs, model)
    assert odd.columns == [*odd_docs.columns, "toxicity"]
    assert odd.where("toxicity.score BETWEEN 0 AND 0.5").count() == odd_docs.count()


def test_without_labels_nothing_is_toxic(spark):
    docs, labels = made_up_corpus(spark)
    for some in (labels.limit(0), labels.where("toxic = 0")):
        model = learn_toxicity(docs, some)
        assert score_toxicity(docs, model).where("toxicity.score >= 0.5").count() == 0


def test_held_out_documents(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    judged = document_toxicity(spark, sf_mid).where("held_out").join(labels, "doc_id")
    right = judged.where("predicted = toxic").count()
    assert right >= 0.95 * judged.count()
