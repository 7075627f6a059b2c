import time

from tabrisk.llm.decontamination import contaminated_documents, drop_contaminated

ITEM = "A train leaves Paris and travels 120 km in 3 hours before it stops in Lyon for lunch, then 120 km more."
CHANGED = "A train leaves Paris and travels 480 miles in 5 days before it stops in Milan for lunch, then 480 miles more."
CLASHING = "A train leaves Paris and travels 480 km in 5 hours before it stops in Milan for lunch, then 77 km more."
FILLER = "Some other words come first and have nothing to do with what follows. "

BENCHMARK = [
    (1, ITEM, "x"),
    (1, ITEM, "x"),
    (2, "short and odd question", "x"),
    (3, None, "x"),
    (4, "", None),
    (None, "the quick brown fox jumps over the lazy dog beside the river bank", "x"),
    (5, "12 13 14 15 16 17 18 19 20 21 22", "x"),
]
DOCS = [
    (10, FILLER + ITEM + " " + FILLER, 1),
    (11, FILLER + CHANGED, 2),
    (12, FILLER + CLASHING, 3),
    (13, FILLER * 30, 4),
    (14, None, 5),
    (15, "", 6),
    (16, "SHORT and odd, question!", 7),
    (17, (FILLER + ITEM + " " + CHANGED + " ") * 40, 8),
    (18, "the quick brown fox jumps over the lazy dog beside the river bank", 9),
    (19, "90 91 92 93 94 95 96 97 98 99 100", 9),
    (None, ITEM, 9),
    (10, FILLER + ITEM + " " + FILLER, 1),
]


def tables(spark, docs=DOCS, benchmark=BENCHMARK):
    return (
        spark.createDataFrame(docs, "doc_id long, text string, item_id int"),
        spark.createDataFrame(benchmark, "item_id int, text string, doc_id string"),
    )


def test_found_pairs(spark):
    rows = contaminated_documents(*tables(spark)).collect()
    got = {(r.doc_id, r.item_id): r.changed for r in rows}
    assert len(got) == len(rows)
    assert got == {
        (10, 1): False, (11, 1): True, (16, 2): False, (17, 1): True, (18, None): False, (None, 1): False,
    }


def test_values_must_be_replaced_throughout(spark):
    docs, benchmark = tables(spark, [(12, CLASHING, 0)], [(1, ITEM, "x")])
    assert contaminated_documents(docs, benchmark).count() == 0


def test_literal_copies_count_whatever_else_changed(spark):
    copied = f"{ITEM} {FILLER * 3}"
    one_changed = copied.replace("then 120 km", "then 77 km")
    made_equal = "Tom puts 4 red apples and 4 green pears into a basket"
    docs, benchmark = tables(
        spark, [(20, one_changed, 0), (21, made_equal, 0)], [(1, copied, "x"), (2, "Tom puts 3 red apples and 5 green pears into a basket", "x")]
    )
    got = {(r.doc_id, r.item_id, r.changed) for r in contaminated_documents(docs, benchmark).collect()}
    assert got == {(20, 1, True), (21, 2, True)}


def test_items_made_of_values_are_found_as_exact_copies(spark):
    sums, row = "What is 3 + 4 * 5 - 6?", "12 13 14 15 16 17 18 19 20 21 22"
    docs, benchmark = tables(
        spark,
        [(30, FILLER + sums, 0), (31, f"Solve: {row}, please", 0), (32, FILLER + "What is 3 + 4 * 5 - 7?", 0), (33, "0 0 0 0 0 0 0 0 0 0 0", 0)],
        [(1, sums, "x"), (2, row, "x"), (3, "what is 0 0 0 0", "x")],
    )
    got = {(r.doc_id, r.item_id, r.share, r.changed) for r in contaminated_documents(docs, benchmark).collect()}
    assert got == {(30, 1, 1.0, False), (31, 2, 1.0, False)}


def test_documents_without_findings_stay(spark):
    docs, benchmark = tables(spark)
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [12, 13, 14, 15, 19]


def test_empty_tables(spark):
    docs, benchmark = tables(spark)
    none_docs, none_items = docs.limit(0), benchmark.limit(0)
    assert contaminated_documents(none_docs, benchmark).count() == 0
    assert contaminated_documents(docs, none_items).count() == 0
    assert drop_contaminated(docs, none_items).count() == len(DOCS)


def test_given_documents_match_a_plain_search(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    items = [(r.item_id, " ".join(r.text.lower().split())) for r in benchmark.collect()]
    want = {(d.doc_id, i) for d in docs.collect() for i, t in items if t in " ".join(d.text.lower().split())}
    got = {(r.doc_id, r.item_id) for r in contaminated_documents(docs, benchmark).collect()}
    assert got == want and want


def test_copies_in_other_letters_and_lines_are_found(spark):
    copies = [ITEM.lower(), ITEM.upper(), ITEM.replace(" ", "\n"), ITEM.replace(" and ", "\n\n and  "), ITEM.title()]
    docs = [(i, FILLER + c + "\n" + FILLER, 0) for i, c in enumerate(copies)]
    found = contaminated_documents(*tables(spark, docs, [(1, ITEM, "x")])).collect()
    assert sorted((r["doc_id"], r["changed"]) for r in found) == [(i, False) for i in range(len(copies))]


def test_a_shared_instruction_alone_reports_nothing(spark):
    instruction = "Read the following question with care, think about it step by step, and then write down only the letter of the right answer. "
    questions = ["Which river flows through the old town of Heidelberg in Germany?", "Why do whales have to come up to the surface of the sea so often?"]
    benchmark = [(i, instruction + q, "x") for i, q in enumerate(questions)]
    docs = [(0, FILLER + instruction + questions[0], 0), (1, FILLER + instruction + FILLER, 0), (2, questions[1], 0)]
    found = contaminated_documents(*tables(spark, docs, benchmark)).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 0), (2, 1)]


def test_long_words_take_linear_time(spark):
    # Made up for the test: texts without any space, such as encoded data.
    unspaced = "".join(chr(97 + i * i % 26) for i in range(400_000))
    docs, benchmark = tables(spark, [(1, f"{unspaced} {ITEM}", 1), (2, unspaced, 2)])
    began = time.monotonic()
    assert {(r.doc_id, r.item_id) for r in contaminated_documents(docs, benchmark).collect()} == {(1, 1)}
    assert time.monotonic() - began < 40
