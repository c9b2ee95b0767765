"""Repeated lines against a brute-force search over all pairs of lines."""

import random

import corpus_pipeline
from dimhistory.llm import line_dedup
from dimhistory.session import new_work_dir


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(docs):
    """Text of every document after each line that repeats an earlier one is removed."""
    seen, out = [], {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        if text is None:
            out[doc_id] = None
            continue
        kept = []
        for line in text.split("\n"):
            if len(line) >= line_dedup.MIN_CHARS:
                repeated = any(edit_distance(line, x) <= line_dedup.MAX_EDITS for x in seen)
                seen.append(line)
                if repeated:
                    continue
            kept.append(line)
        out[doc_id] = "\n".join(kept)
    return out


def made_up_documents(seed=3):
    """Lines of few letters, often repeated with none to four edits."""
    rng = random.Random(seed)
    lines, docs = [], []
    for doc_id in range(60):
        mine = []
        for _ in range(rng.randrange(1, 7)):
            if lines and rng.random() < 0.5:
                line = list(rng.choice(lines))
                for _ in range(rng.choice([0, 0, 1, 2, 3, 4])):
                    at = rng.randrange(len(line) + 1)
                    line[at : at + rng.randrange(2)] = rng.choice(["", "é", "x"])
                line = "".join(line)
            else:
                line = "".join(rng.choice("abcdé ") for _ in range(rng.randrange(15, 45)))
            lines.append(line or "-")
            mine.append(lines[-1])
        docs.append((doc_id, "\n".join(mine)))
    return [*docs, (60, None), (61, ""), (62, "\n\n"), (63, docs[0][1]), (64, "short\nshort")]


def test_equals_brute_force(spark):
    docs = made_up_documents()
    frame = spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, n_lines int")
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(frame).collect()}
    assert got == expected(docs)


def test_equals_brute_force_with_keys_joined_by_shuffle(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BROADCAST_KEYS", 0)
    docs = made_up_documents(5)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.dedup_lines(frame).collect()} == expected(docs)


def test_many_shared_keys_do_not_multiply_the_texts(spark, monkeypatch):
    """Texts that meet no other line are not moved once for each key, even if the keys are too many to broadcast."""
    monkeypatch.setattr(line_dedup, "BROADCAST_KEYS", -1)
    frame = spark.createDataFrame([(1, "one line that is all alone here"), (2, "another text without a match")], "doc_id long, text string")
    joined = []
    join = type(frame).join
    monkeypatch.setattr(type(frame), "join", lambda self, other, on=None, how=None: joined.append((self.columns, on)) or join(self, other, on, how))
    line_dedup.repeated_lines(frame)
    first = next(columns for columns, on in joined if on == "key")
    assert "line" not in first


def test_copies_are_found_though_their_lines_go(spark):
    notice = "this notice stands under every text here, and it is longer than some of them"
    text = "\n".join(f"line number {i} of a text with nothing else in it" * 2 for i in range(1000, 9000, 977))
    copied = f"{text}\n{notice}\nshort end"
    docs = [(1, "one text, which is all its own, is here\n" + notice), (2, copied), (3, copied), (4, copied), (5, "a short text of its own\n" + notice), (6, notice)]
    frame = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, n_removed int")
    folder = new_work_dir(spark, "test_copies")
    frame.write.parquet(f"{folder}/documents.parquet")
    got = corpus_pipeline.lines(spark, frame, folder)
    assert got.columns == frame.columns
    # Only the first copy is left, without the notice; so is a short text that is mostly notice.
    kept = corpus_pipeline.near_duplicates(spark, got, folder)
    assert kept.columns == frame.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {1: docs[0][1], 2: f"{text}\nshort end", 5: "a short text of its own"}


def test_texts_that_are_alike_without_repeated_lines_are_near_duplicates(spark):
    body = " ".join(f"word{i}" for i in range(60))
    frames = [" ".join(f"{name}{i}" for i in range(90)) for name in ("menu", "notice")]
    folder = new_work_dir(spark, "test_cleaned")
    delivered = [(k, f"{frame}\n{body}") for k, frame in enumerate(frames)] + [(2, "a text of its own, with words that no other has")]
    spark.createDataFrame(delivered, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    cleaned = spark.createDataFrame([(0, body), (1, body), delivered[2]], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.near_duplicates(spark, cleaned, folder).collect()} == {0, 2}


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.dedup_lines(frame).count() == 0
