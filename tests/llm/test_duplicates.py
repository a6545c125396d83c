"""Both set joins against plain Python, on made-up texts with copies, near copies and common passages."""

import random

from corpus_pipeline import drop_near_duplicates
from tickerlake.llm.line_dedup import without_repeated_lines
from tickerlake.llm.near_duplicates import near_duplicates


def _grams(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def _similar(a, b):
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def _texts():
    rng = random.Random(3)
    common = " ".join(f"c{i}" for i in range(20))
    out = [None, "", "\n", "one two", "One  TWO", "one"]
    for _ in range(25):
        lines = [" ".join(f"w{rng.randrange(300)}" for _ in range(rng.randrange(3, 40))) for _ in range(4)] + [common]
        out.append("\n".join(lines))
        for _ in range(rng.randrange(4)):
            words = out[-1].split(" ")
            words[rng.randrange(len(words))] = "changed"
            out.append(" ".join(words))
    return out + out[6:12]


def test_near_duplicates(spark):
    texts = _texts()
    sets = [_grams(t) for t in texts]
    links = [[j for j in range(len(sets)) if j != i and _similar(sets[i], sets[j])] for i in range(len(sets))]
    names = list(range(len(sets)))
    for _ in names:
        names = [min([names[i], *(names[j] for j in links[i])]) for i in range(len(sets))]
    rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).collect()
    want = {(i, len(sets[i]), names[i], len(links[i])) for i in range(len(sets))}
    assert {tuple(r) for r in rows} == want and len(rows) == len(texts)
    assert near_duplicates(spark.createDataFrame([], "id long, text string")).count() == 0


def test_repeated_lines(spark):
    texts, seen, want = _texts(), [], {}
    for i, text in enumerate(texts):
        left = []
        for line in (text or "").split("\n"):
            words = set(line.lower().split())
            if not any(_similar(words, s) for s in seen):
                left.append(line)
            seen.append(words)
        want[i] = None if text is None else "\n".join(left)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.record.doc_id: r.text for r in without_repeated_lines(docs).collect()} == want
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_every_similar_line_is_found(spark):
    """Made-up lines with a single partner each, and long ones with many that only look similar."""
    rng = random.Random(8)
    first = [[f"p{i}x{j}" for j in range(30)] for i in range(300)]
    later = [["changed", *words[1:]] for words in first]
    for i in range(4):
        words = [f"q{i}x{j}" for j in range(400)]
        first.append([*words[:365], *(f"r{i}x{j}" for j in range(35))])
        first += [[*rng.sample(words, 200), *(f"s{i}x{k}x{j}" for j in range(200))] for k in range(30)]
        later.append(words)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(first + later)], "doc_id long, text string")
    gone = {r.record.doc_id for r in without_repeated_lines(docs).where("size(removed_lines) > 0").collect()}
    assert gone == set(range(len(first), len(first) + len(later)))


def test_repeated_lines_of_rows_that_share_an_id(spark):
    rows = [(1, "a b c\nd e f"), (1, "a b c\nd e f"), (2, "a b c\nonly here"), (2, "g h i"), (2, None), (None, "j k\ng h i"), (None, "j k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = [(r.record.doc_id, r.text, r.removed_lines) for r in without_repeated_lines(docs).collect()]
    want = [(1, "a b c\nd e f", []), (1, "", [0, 1]), (2, "only here", [0]), (2, "g h i", []), (2, None, [])]
    want += [(None, "j k", [1]), (None, "", [0])]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_one_row_of_each_group_stays(spark):
    rows = [(7, "a b c"), (7, "a b c"), (7, "only here"), (None, "d e f"), (None, "d e f"), (5, "g h"), (None, "g h"), (9, "g h"), (9, None), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in drop_near_duplicates(spark, docs, "").collect()]
    want = [(7, "a b c"), (7, "only here"), (None, "d e f"), (5, "g h"), (9, None), (9, None)]
    assert sorted(got, key=str) == sorted(want, key=str)
