"""Word search and token alignment against brute-force versions, on small rows made up here."""

import os
import random
import re
from collections import Counter
from math import floor, log

import sentencepiece
from tokenizers import Tokenizer

from dimhistory.llm import lexical_search, token_alignment
from dimhistory.llm.byte_pairs import byte_letters

TEXTS = "doc_id long, text string"
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERMS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, top=lexical_search.TOP):
    counts = {d: Counter(terms_of(t)) for d, t in docs}
    held = Counter(w for c in counts.values() for w in c)
    n_docs, n_words = sum(1 for c in counts.values() if c), sum(c.total() for c in counts.values())
    for item, text in items.items():
        scores = []
        for d, c in counts.items():
            m = 50 + 50 * c.total() * n_docs // max(1, n_words)
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in set(terms_of(text)) & c.keys())
            if score:
                scores.append((-score, d))
        yield from ((item, rank, d, -score) for rank, (score, d) in enumerate(sorted(scores)[:top], 1))


def test_ranks_equal_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    lexicon = ["".join(rng.choice("abcdé9") for _ in range(rng.randrange(1, 4))) for _ in range(60)]
    write = lambda n: " ".join(rng.choice(lexicon) + rng.choice(["", ".", "-X", " "]) for _ in range(n))
    docs = [(k, write(rng.randrange(1, 40))) for k in range(300)]
    docs += [(300 + k, docs[0][1]) for k in range(60)] + [(400, None), (401, ""), (402, "!?"), (403, write(5000))]
    common = write(12)
    items = [(k, common[: 30 + k] + " " + write(9)) for k in range(25)] + [(25, None), (26, "zzzz"), (27, write(3)), (27, write(4)), (None, common)]
    joined = {}
    for item, text in items:
        joined[item] = joined.get(item, "") + " " + (text or "")
    frames = spark.createDataFrame(docs, TEXTS).repartition(5), spark.createDataFrame(items, "item_id long, text string")
    want = sorted(ranked(docs, joined), key=str)
    assert sorted((tuple(r) for r in lexical_search.rank_documents(*frames).collect()), key=str) == want
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 900)
    monkeypatch.setattr(lexical_search, "CELLS", 500)
    monkeypatch.setattr(lexical_search, "CUT_BYTES", 100)
    assert sorted((tuple(r) for r in lexical_search.rank_documents(*frames).collect()), key=str) == want


def test_search_without_rows(spark):
    some, none = spark.createDataFrame([(1, "a b")], TEXTS), spark.createDataFrame([], TEXTS)
    items = some.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.rank_documents(none, items).count() == 0
    assert lexical_search.rank_documents(some, items.limit(0)).count() == 0


def test_common_parts_are_summed_once():
    shared = set(range(20))
    plan = lexical_search.SharingPlan([shared | {20 + k, 30 + k % 3} for k in range(9)], 40)
    assert len(set(plan.entry[:20].tolist())) == 1  # one set for the words that all items hold
    assert plan.size < 9 + 20


def test_alignment_equals_brute_force(spark, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    letters = {c: k for k, c in enumerate(byte_letters())}
    rng = random.Random(6)
    pick = ["the cat", " sat on", "élan", "  ", "\n", "xyzzy", "1234", "<|endoftext|>", "漢字", "🙂", "<s>", "\t", "don't", "Über", "▁", "\x00"]
    texts = ["".join(rng.choice(pick[:-2] if k % 9 else pick) + rng.choice(["", " "]) for _ in range(rng.randrange(1, 30))) for k in range(120)]
    docs = [*enumerate(texts), (500, None), (501, ""), (502, " "), (7, texts[7]), (None, "the cat sat")]
    found = []
    for doc, text in docs:
        groups, links = [], []
        left = [(n, bytes(letters[c] for c in a.id_to_token(n))) for n in a.encode(" " + text, add_special_tokens=False).ids] if text else []
        right = [(n, bytes([int(b.id_to_piece(n)[1:-1], 16)]) if b.is_byte(n) else b.id_to_piece(n).replace("▁", " ").encode()) for n in b.encode(text)] if text else []
        whole = (" " + text).encode() if text else b""
        if b"".join(x for _, x in left) == whole == b"".join(x for _, x in right):
            i = j = end_a = end_b = 0
            group = ([], [])
            while i < len(left) or j < len(right):
                if end_a <= end_b:
                    group[0].append(left[i][0])
                    end_a, i = end_a + len(left[i][1]), i + 1
                else:
                    group[1].append(right[j][0])
                    end_b, j = end_b + len(right[j][1]), j + 1
                if end_a == end_b:
                    groups.append(group)
                    links.append((group[0][-1], group[1][-1]))
                    group = ([], [])
        else:
            left = right = []
        found.append((doc, len(left), len(right), groups, links))
    counts = Counter(link for *_, links in found for link in links)
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    want = sorted(((
        doc, n_a, n_b, len(groups), ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups), len(links),
        sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)) for doc, n_a, n_b, groups, links in found), key=str)
    frame = spark.createDataFrame(docs, TEXTS).repartition(3)
    assert sum(n_a == 0 for _, n_a, *_ in want) > 3  # texts that the second tokenizer alters
    for hot_share, chars in ((1e-5, 1 << 20), (0.01, 50)):
        monkeypatch.setattr(token_alignment, "HOT_SHARE", hot_share)
        monkeypatch.setattr(token_alignment, "CHARS_AT_ONCE", chars)
        assert sorted((tuple(r) for r in token_alignment.align_tokens(frame, *files).collect()), key=str) == want
    assert token_alignment.align_tokens(frame.limit(0), *files).count() == 0
