import random

from pyspark.sql import functions as F

from riskloom.llm.toxicity import document_score, fit_toxicity, held_out, score_toxicity, train

# Invented words; the insults are made up for the test.
CALM = [f"word{i}" for i in range(300)]
INSULTS = ["grobbel", "snarfoid", "snarfoos", "snarfix"]


def corpus(n, seed=0):
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        sentences = [[pick.choice(CALM) for _ in range(6)] for _ in range(pick.randint(1, 12))]
        toxic = int(pick.random() < 0.3)
        if toxic:
            pick.choice(sentences).insert(2, pick.choice(INSULTS))
        rows.append((i, ". ".join(map(" ".join, sentences)), toxic))
    return rows


def test_held_out_documents_are_judged_right(spark):
    rows = corpus(900)
    docs = spark.createDataFrame([(i, t, 0.5, 1) for i, t, _ in rows], "doc_id long, text string, score double, toxic int")
    # Labels that are null or strange teach nothing.
    labels = spark.createDataFrame([(i, x) for i, _, x in rows] + [(5000, 1), (3, None), (4, 7)], "doc_id long, toxic int")
    scored = {r.doc_id: r for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    unseen = [(i, t, x) for i, t, x in rows if scored[i].held_out]
    assert len(unseen) > 100
    assert sum(scored[i].predicted == x for i, _, x in unseen) > 0.97 * len(unseen)
    for i, text, toxic in unseen:
        if toxic and scored[i].predicted:
            assert any(w in text.split(".")[scored[i].worst_sentence] for w in INSULTS)


def test_unseen_endings_are_recognised():
    rows = corpus(600, seed=1)
    model = train([t for _, t, _ in rows], [x for _, _, x in rows])
    assert max(model.sentence_scores("word1 word2. Word3 snarfelia word4")) > 0.3
    assert max(model.sentence_scores("word1 word2. word3 word4")) < 0.1


def test_long_clean_texts_stay_clean():
    rows = corpus(600, seed=2)
    model = train([t for _, t, _ in rows], [x for _, _, x in rows])
    clean = "word1 word2. 3.14! " * 100_000
    short, long, insulting = (document_score(model.sentence_scores(t), model.bias) for t in ("word1.", clean, f"{clean} snarfix word3."))
    assert abs(long - short) < 1e-6 and long < 0.1 and insulting > 0.5


def test_odd_texts_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "!!!"), (4, "word " * 100_000), (4, "a"), (None, "b")], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    rows = score_toxicity(docs, model).collect()
    assert len(rows) == 6 and all(0 <= r.score < 0.5 and r.predicted == 0 for r in rows)
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_held_out_share(spark):
    share = spark.range(10_000).agg(F.avg(held_out("id").cast("int"))).first()[0]
    assert 0.18 < share < 0.22
