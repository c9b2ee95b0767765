"""Jobs over a folder of small tables, made up here: counts and digests against direct computations."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from dimhistory.llm import queries
from dimhistory.session import new_work_dir

LOWER = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
capitals = lambda text: re.sub("[a-z]", lambda m: m[0].upper(), text)
sha = lambda text: hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(4)
    lexicon = ["".join(rng.choice("abcdefghé") for _ in range(rng.randrange(2, 9))) for _ in range(400)]
    write = lambda n: " ".join(rng.choice(lexicon) + rng.choice(["", "", ".", "\n"]) for _ in range(n))
    items = [(k, write(rng.choice([4, 14, 30]))) for k in range(12)] + [(12, None), (13, "")]
    docs = [(k, write(rng.randrange(60, 200))) for k in range(80)]
    docs += [(100 + k, f"{write(70)} {capitals(items[k][1])} {write(70)}") for k in range(12)]
    docs += [(200, docs[3][1]), (201, docs[3][1]), (300, None), (301, ""), (302, "$ # <b>")]
    folder = new_work_dir(spark, "test_tables")
    frame = spark.createDataFrame([(d, t, "en", "web", len(t or "")) for d, t in docs], "doc_id long, text string, lang string, source string, n_chars long")
    frame.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(d, int(d % 9 > 0), int(d % 5 == 0)) for d, _ in docs[:90]], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, dict(docs), items


def test_token_digests(spark, tables):
    folder, docs, _ = tables
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    for r in queries.document_tokens(spark, folder).collect():
        ids = library.encode(docs[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(docs[r.doc_id] or ""))


def test_benchmark_hits(spark, tables):
    folder, docs, items = tables
    windows = {}
    for item, text in items:
        words = WORDS.findall(LOWER(text))
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(str(item))
    for r in queries.benchmark_hits(spark, folder).collect():
        words, hit, found = WORDS.findall(LOWER(docs[r.doc_id])), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                names = windows.get(tuple(words[k : k + size]))
                if names:
                    hit |= set(range(k, k + size))
                    found |= names
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))


def test_repeated_passages(spark, tables):
    folder, docs, _ = tables
    data = {d: (t or "").encode() for d, t in docs.items()}
    counts = Counter(b[i : i + 400] for b in data.values() for i in range(len(b) - 399))
    for r in queries.repeated_passages(spark, folder).collect():
        text = data[r.doc_id]
        gone = {i + j for i in range(len(text) - 399) if counts[text[i : i + 400]] > 1 for j in range(400)}
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(text), len(gone), sum(i - 1 not in gone for i in gone))
        assert r.kept_sha256 == sha(bytes(b for i, b in enumerate(text) if i not in gone))


def test_quality_counts(spark, tables):
    folder, docs, _ = tables
    for r in queries.document_quality(spark, folder).collect():
        text = docs[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if triples[w] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_repeat_words) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.base_failed and r.kept)


def test_pipeline(spark, tables):
    folder, docs, items = tables
    got = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, folder).collect()}
    copies = {3, 200, 201} & set(got)
    assert len(copies) <= 1 and not {300, 301, 302} & set(got)
    assert not set(got) & {100 + k for k, (_, text) in enumerate(items[:12]) if len(text.split()) >= 10}
    assert len(got) > 40 and all(got.values())
