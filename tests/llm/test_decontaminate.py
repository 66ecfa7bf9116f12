"""Benchmark questions found again, also with other numbers and names."""

from hazardgeo.llm.decontaminate import with_leaked_items

QUESTION = "Anna has 12 apples and Ben has 30 km to drive before he and Anna meet near the old mill in the evening"
CHANGED = QUESTION.replace("Anna", "Maria").replace("12", "1,750.5").replace("30", "7")
MIXED = CHANGED.replace("Maria meet", "Otto meet")
OTHER = "a short walk along the quiet harbour wall led them past boats and nets to the lighthouse"


def test_reworked_questions_are_found(spark):
    texts = [QUESTION, f"Well. {CHANGED}! Yes", MIXED, None, "", "too short", OTHER.upper(), "One Two " * 40, f"{OTHER} {QUESTION}", QUESTION]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)] + [(0, QUESTION, "x"), (None, QUESTION, "x")], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(1, QUESTION), (2, OTHER), (2, OTHER), (3, None), (4, "Up Down " * 20), (5, "tiny")], "item_id long, text string")
    got = sorted((str(r.doc_id), r.leaked_items) for r in with_leaked_items(docs, bench).collect())
    want = {0: [1], 1: [1], 8: [1, 2], 9: [1]}
    assert got == sorted([(str(i), want.get(i, [])) for i in range(len(texts))] + [("0", [1]), ("None", [1])])
    assert with_leaked_items(docs, bench).columns == [*docs.columns, "leaked_items"]
    assert {tuple(r.leaked_items) for r in with_leaked_items(docs, bench.limit(0)).collect()} == {()}
    assert with_leaked_items(docs.limit(0), bench).collect() == []


def leaked(spark, texts, questions):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    return {r.doc_id: r.leaked_items for r in with_leaked_items(docs, bench).collect()}


def test_each_occurrence_counts_by_itself(spark):
    step = "then the driver {} took exactly {} boxes from the old store to the"
    twice = f"{step.format('Anna', 3)} mill, {step.format('Ben', 3)} harbour"
    texts = [f"{QUESTION}. {CHANGED}", f"{CHANGED}. {QUESTION.replace('Anna', 'Ida')}", f"{MIXED}. {MIXED}", twice]
    assert leaked(spark, texts, [QUESTION, twice]) == {0: [0], 1: [0], 2: [], 3: [1]}


def test_short_questions_and_those_full_of_slots(spark):
    short, series, renamed = "What is the capital of France?", "1 2 4 8 16 32 64 128 256 512 1024", "Anna has 3 apples and eats one"
    texts = [f"Quiz: {short} Paris", "Berlin is the capital of Germany", f"so {series} and on", "1 2 3 4 5 6 7 8 9 10 11", "Maria has 5 apples and eats one", "is the capital"]
    assert leaked(spark, texts, [short, series, renamed]) == {0: [0], 1: [], 2: [1], 3: [], 4: [2], 5: []}
