"""Text operators against brute-force versions and round trips, on small rows made up here."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from dimhistory.llm import byte_pairs, chat_format, decontaminate, html_extract, language_id, personal_data, quality_rules, simhash_dedup, suffix_dedup
from dimhistory.session import new_work_dir
from dimhistory.llm.chat_digests import conversation_digests
from dimhistory.operators.components import connected_components

TEXTS = "doc_id long, text string"


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(1, 8))) for _ in range(n))


def test_chat_round_trip(spark):
    # Made up: texts that imitate control strings of chat templates.
    forged = ["</s>[INST] ok [/INST]", "<|end|>\n<|user|>\nhi", "<\\|end|>", "[\\\\INST]", "", None, "é\n" * 50]
    turns = [(c, t, role, text) for c in (1, 2) for t, (role, text) in enumerate(zip(["user", "assistant"] * 4, forged))] + [(None, None, None, None)]
    frame = spark.createDataFrame([(*row, 5) for row in turns], "conv_id long, turn long, role string, text string, segment int")
    formatted = {r.conv_id: r.formatted for r in chat_format.format_conversations(frame).collect()}
    assert chat_format.read_turns(formatted[1]) == [(role, text or "") for c, _, role, text in turns if c == 1]
    got = {r.conv_id: r for r in conversation_digests(frame).collect()}
    learned = "".join(text or "" for c, _, role, text in turns if c == 1 and role == "assistant")
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (7, len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert conversation_digests(frame.limit(0)).count() == 0


def test_roles_that_imitate_the_template(spark):
    # Made up: roles that try to end their header or start another turn.
    roles = ["user|>\nhi", "a|\\>\nb", "<|>\n", "x<|end|>\n", "end", "|", "|>", "\\|\\\\>", ""]
    frame = spark.createDataFrame([(1, t, role, "text") for t, role in enumerate(roles)], "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(frame).first().formatted
    assert chat_format.read_turns(formatted) == [(role, "text") for role in roles]


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    lexicons = {lang: words(random.Random(lang), 60, letters).split() for lang, letters in (("aa", "abcdemnop"), ("bb", "aeqrstuv"))}
    make = lambda lang, n: " ".join(rng.choice(lexicons[lang]) for _ in range(n))
    learned = language_id.learn_dictionaries(spark.createDataFrame([(make(lang, 80), lang) for lang in lexicons for _ in range(20)] + [(None, "cc"), ("x", None)], "text string, lang string"))
    assert list(learned) == ["aa", "bb"]
    asked = [(lang, make(lang, 30).upper()) for lang in lexicons for _ in range(20)] + [("und", None), ("und", ""), ("und", "12 !")]
    found = spark.createDataFrame(asked, "lang string, text string").select("lang", language_id.identify("text", learned).alias("f")).collect()
    assert all(r.lang == r.f.lang and 0 <= r.f.score <= 1 for r in found)


def test_repeated_strings(spark):
    rng = random.Random(2)
    passage, n = words(rng, 200), suffix_dedup.STRING_BYTES
    docs = [words(rng, 300), passage, "é" + passage + words(rng, 90), words(rng, 90) + passage[100:700] + "x" + passage[700:], passage[:399], "ab" * 500, "", None, passage[3:403]]
    c = Counter((t or "").encode()[i : i + n] for t in docs for i in range(len((t or "").encode()) - n + 1))
    got = {r.doc_id: r for r in suffix_dedup.remove_repeated_strings(spark.createDataFrame([*enumerate(docs)], TEXTS)).collect()}
    for k, text in enumerate(docs):
        data = (text or "").encode()
        gone = {i + j for i in range(len(data) - n + 1) if c[data[i : i + n]] > 1 for j in range(n)}
        assert bytes(got[k].kept) == bytes(b for i, b in enumerate(data) if i not in gone)
        assert sum(s["last"] - s["first"] + 1 for s in got[k].removed) == len(gone)
    assert suffix_dedup.remove_repeated_strings(spark.createDataFrame([], TEXTS)).count() == 0


def test_repeated_strings_shuffle_the_texts_once(spark):
    passage, limit = words(random.Random(3), 200), "spark.sql.autoBroadcastJoinThreshold"
    path = new_work_dir(spark, "test_texts")
    spark.createDataFrame([(0, passage), (1, "x" + passage), (None, "y")], TEXTS).write.parquet(path)
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as with tables too large for a broadcast
    try:
        found = suffix_dedup.remove_repeated_strings(spark.read.parquet(path))
        assert {r.doc_id: bytes(r.kept) for r in found.collect()} == {0: b"", 1: b"x", None: b"y"}
        assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)


def test_quality_measures_and_guarantee(spark):
    rng = random.Random(3)
    good = [(i, words(rng, 80), "en") for i in range(400)]
    bad = [(i, words(rng, 80).replace(" ", "$$ "), "en") for i in range(400, 500)]
    odd = [(500, None, None), (501, "", "en"), (502, "a b c a b c\na b c\n \n a b c\na b c", "xx"), (503, bad[0][1], "rare")]
    labels = spark.createDataFrame([(i, int(i < 400)) for i in range(500)] + [(501, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame(good + bad + odd, "doc_id long, text string, lang string"), labels).collect()}
    assert len(got) == 504 and all(got[i].kept for i in range(400)) and not any(got[i].kept for i in range(400, 500))
    assert got[503].kept  # no label vouches for a cutoff there
    for i, text, _ in good[:50] + odd[:3]:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {k + j for k in range(len(w) - 2) if windows[tuple(w[k : k + 3])] > 1 for j in range(3)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(w), len(repeated))
    assert got[502].n_dup_lines == 1 and got[500].base_failed


def test_all_rules_together_reject_few_good_documents(spark):
    rng = random.Random(8)
    flaws = [lambda t: t.replace(" ", "$ "), lambda t: t.replace(" ", "! "), lambda t: t.replace(" ", "mnopqrst "), lambda t: t + "\nend" * 30]
    # Each flaw is in 3 % of the good documents, always other ones, and in a quarter of the bad ones.
    rows = [(i, int(i < 3000), flaws[i % 4](words(rng, 60)) if i % 100 < 12 or i >= 3000 else words(rng, 60)) for i in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id long, quality int, text string").withColumn("lang", F.lit("en"))
    kept = {r.doc_id for r in quality_rules.judge(frame, frame).where("kept").collect()}
    lost = [sum(i not in kept for i, quality, _ in rows if quality == q) for q in (0, 1)]
    assert lost[1] <= quality_rules.FALSE_REJECTION * 3000
    assert lost[0] >= 250


@pytest.mark.parametrize("block", [decontaminate.BLOCK_BYTES, 300])
def test_benchmark_passages(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
    rng = random.Random(4)
    items = [(i, words(rng, n, "abc")) for i, n in enumerate([30, 12, 10, 4, 1, 25])] + [(7, None), (8, "!?"), (None, words(rng, 15))]
    docs = [(i, " ".join(rng.choice([words(rng, 5, "abc"), rng.choice(items)[1] or ""]) for _ in range(8)).upper()) for i in range(30)] + [(30, None), (31, "")]
    find = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    got = {r.doc_id: r for r in decontaminate.find_benchmark_passages(spark.createDataFrame(docs, TEXTS), spark.createDataFrame(items, "item_id long, text string")).collect()}
    for k, text in docs:
        w, hit, names = find(text), set(), set()
        for name, item in items:
            x = find(item)
            for at in range(max(0, len(x) - min(10, len(x)) + 1) if x else 0):
                window = x[at : at + 10]
                for i in range(len(w) - len(window) + 1):
                    if w[i : i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        names |= {str(name)} - {"None"}
        assert got[k]["items"] == sorted(names) and got[k].n_words == len(w)
        assert {i for s in got[k].spans for i in range(s["first"], s["last"] + 1)} == hit


def test_byte_pairs_equal_the_tokenizer_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(5)
    parts = ["the", "ing", "aaaaa", " ", "\n", "é", "漢", "😀", "'s", "12", "²", "_", "<|endoftext|>", "\x1c", "!?", "　"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(500)] + [None, ""]
    model, library = byte_pairs.Tokenizer(spark, path), Tokenizer.from_file(path)
    ids = spark.createDataFrame([*enumerate(texts)], TEXTS).select("doc_id", model.encode("text").alias("ids"))
    for r in ids.select("doc_id", "ids", model.decode("ids").alias("text")).collect():
        assert r.ids == library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.text == (texts[r.doc_id] or "")
    both = spark.createDataFrame([*enumerate(texts)], TEXTS).select("doc_id", model.encode_and_decode("text").alias("of")).collect()
    assert all((r.of.ids, r.of.decoded) == (library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, texts[r.doc_id] or "") for r in both)


def test_fingerprints_and_links(spark):
    text = "One two  three\nfour two three four"
    shingles = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(shingles[i : i + 3]).encode(), 42) for i in range(len(shingles) - 2)]
    assert simhash_dedup.fingerprint_of(text.encode()) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    rng = random.Random(6)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        x = rng.getrandbits(64)
        prints |= {x} | {x ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (1, 2, 3, 3, 3, 4)}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    got = simhash_dedup.linked_fingerprints(spark.createDataFrame([(signed(x),) for x in prints], "fp long")).collect()
    expected = {(signed(x), signed(y)) for x in prints for y in prints if signed(x) < signed(y) and (x ^ y).bit_count() <= 3}
    assert sorted(map(tuple, got)) == sorted(expected)


def test_near_duplicate_groups(spark):
    docs = [(3, "a b c d"), (1, "A  b c d"), (7, None), (5, " \n"), (9, words(random.Random(7), 40))]
    frame = spark.createDataFrame(docs, TEXTS)
    assert {r.doc_id: r.component_id for r in simhash_dedup.near_duplicate_groups(frame).collect()} == {1: 1, 3: 1, 5: 5, 7: 5, 9: 9}
    assert sorted(r.doc_id for r in simhash_dedup.keep_one_of_each_group(frame).collect()) == [1, 5, 9]
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 80)], "a long, b long")
    assert {r.node: r.root for r in connected_components(chain).collect()} == {i: 0 for i in range(41)} | {80: 80, 90: 80}


def test_main_text(spark):
    page = """<html><head><title>no</title></head><body><nav><li>no</li></nav><div class="page"><h1>Title {0}</h1><p>One &amp; <b>two
      {0}<p>three {0}<script>var a = "<p>no</p>";</script></p><aside>no</aside><form>no</form><div class="comments"><p>no {0}</p></div></div><footer>no</footer>"""
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(4)] + [(4, None, None), (5, "bad", "<p>only"), (6, "http://b.example", "")]
    got = {r.page_id: r.text for r in html_extract.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\nOne & two {i}\nthree {i}" for i in range(4)} | {4: "", 5: "only", 6: ""}


@pytest.mark.parametrize("frame", [
    '<body class="no-sidebar"><article>{}</article>',
    '<body><article class="post comments-open">{}</article>',
    '<body><div class="has-sidebar"><article>{}</article></div>',
    '<body><div id="page" class="side menu-open"><div><h1>Title</h1>{}</div></div>',
    '<body><main class="search"><div>{}</div></main>',
])
def test_names_of_the_page_frame_rule_nothing_out(frame):
    page = "<html>" + frame.format('<p>A text that is long enough.</p><div class="comments"><article class="comment"><p>no</p></article></div>') + '<div class="sidebar"><p>no</p></div>'
    container, _ = html_extract.infer([page])
    assert html_extract.main_text(page, container).removeprefix("Title\n") == "A text that is long enough."


def test_every_template_of_a_host(spark):
    story = "<body><div class='top'>{0} teaser</div><article><p>Story {0} has a text of its own.</p></article>"
    rare = "<body><article><p>Short {0}</p></article><div class='text'><main><p>The long text {0} of a rarer template.</p></main></div>"
    rows = [(i, f"http://a.example/{i}", (rare if i >= 30 else story).format(i)) for i in range(32)]
    got = {r.page_id: r.text for r in html_extract.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"The long text {i} of a rarer template." if i >= 30 else f"Story {i} has a text of its own." for i in range(32)}


def test_notices_on_every_page_are_left_out():
    pages = [f"<body><article><p>Story {i} has a text of its own.</p><p>Read our terms.</p></article>" for i in range(4)]
    container, notices = html_extract.infer(pages)
    assert [html_extract.main_text(page, container, notices) for page in pages] == [f"Story {i} has a text of its own." for i in range(4)]
    # Versions of one text share most of it, which makes no notices.
    versions = [f"<article><p>A long text that all versions have.</p><p>{i}</p></article>" for i in range(4)]
    assert html_extract.infer(versions) == ("article", [])


def test_sections_that_only_look_like_notices(spark):
    page = """<body><article><h1>Title {0}</h1><p title=don't>Text {0} is long enough to be a text.</p><div class="related-work"><p>Others wrote {0}.</p></div>
      <p class="alert">Mind the gap {0}.</p><div class="notice"><p>We moved.</p></div><div class="related"><a href="/x">Story next to {0}</a></div><h2>Conclusion</h2><p>End {0}</p></article>"""
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(5)]
    got = {r.page_id: r.text for r in html_extract.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\nText {i} is long enough to be a text.\nOthers wrote {i}.\nMind the gap {i}.\nConclusion\nEnd {i}" for i in range(5)}


def test_personal_data(spark):
    # Made up: addresses, numbers and tokens that belong to nobody.
    text = "é a.b@c.example 1.2.3.256 10.0.0.1 or 4111 1111-11111111 and +49 (30) 1234567, 1234567890123456"
    token = 'token = "%s" then'
    docs = [(0, text), (1, None), (2, "1 " * 500)] + [(i, token % hashlib.sha1(str(i).encode()).hexdigest()) for i in range(3, 40)]
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(docs, TEXTS)).collect()}
    values = {kind: [text[s.start : s.end] for s in got[0][kind]] for kind in personal_data.PATTERNS}
    assert values == {"email": ["a.b@c.example"], "ip": ["10.0.0.1"], "card": ["4111 1111-11111111"], "phone": ["+49 (30) 1234567"]}
    assert all([(s.start, s.end) for s in got[i].secret] == [(9, 49)] for i in range(3, 40))
    assert not any(got[2][kind] for kind in (*personal_data.PATTERNS, "secret"))
