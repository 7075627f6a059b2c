from tabrisk.llm.toxicity import INSULTS, drop_toxic, text_features, toxicity_scores

# Insults and their invented stand-ins are made up for these tests.
CLEAN = "the river runs past the old mill and you can walk along it for hours number {}"
RUDE = "the river is fine but you {} idiot and {} clown should go away now"


def tables(spark):
    rows, marks = [], []
    for i in range(600):
        toxic = i % 4 == 0
        word = "zorkling" if i % 8 == 0 else "stupid"
        rows.append((i, RUDE.format(word, word).replace("idiot", word) if toxic else CLEAN.format(i), 0.5))
        marks.append((i, int(toxic), "x"))
    rows += [(1000, None, 0.1), (1001, "", 0.1), (None, "you stupid stupid idiot", 0.1), (1003, "calm words " * 60_000, None), (0, rows[0][1], 0.5)]
    marks += [(None, 1, "x"), (1000, None, "x"), (1001, 0, None), (1, 0, "x"), (77_777, 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity double")
    return docs, spark.createDataFrame(marks, "doc_id long, toxic int, text string")


def test_held_out_labels_are_predicted(spark):
    docs, labels = tables(spark)
    rows = toxicity_scores(docs, labels).collect()
    assert len(rows) == 605
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 600]
    assert len(held) > 80
    assert all(r.predicted == int(r.doc_id % 4 == 0) for r in held)


def test_rejected_documents_go_and_columns_stay(spark):
    docs, labels = tables(spark)
    kept = drop_toxic(docs, labels)
    assert kept.dtypes == docs.dtypes
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None and i < 600) == [i for i in range(600) if i % 4]
    assert {1000, 1001, 1003} <= set(ids)


def test_without_labels_or_documents(spark):
    docs, labels = tables(spark)
    assert {r.score for r in toxicity_scores(docs, labels.limit(0)).collect()} == {0.0}
    assert toxicity_scores(docs.limit(0), labels).count() == 0
    assert drop_toxic(docs.limit(0), labels.limit(0)).count() == 0


def test_disguised_insults_count():
    heads = frozenset(s[:4] for s in INSULTS)
    plain, hidden = (text_features(t, INSULTS, heads) for t in ("what an idiot you are", "what an id10t you are"))
    assert plain[0] > 0 and hidden[0] > 0 and hidden[6] > 0 and plain[6] == 0
    assert plain[1] > 0
