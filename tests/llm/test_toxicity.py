"""Toxicity scores on held-out texts of invented words."""

import random

from pyspark.sql import functions as F

from dimhistory.llm.toxicity import learn, toxicity

#: Made up: stand-ins for insults.
INSULTS = ["zorbglum", "krafnick", "muxwiddle"]


def test_held_out_texts_with_altered_insults(spark):
    rng = random.Random(3)
    lexicon = ["".join(rng.choice("aeiounrstlmd") for _ in range(rng.randrange(2, 9))) for _ in range(300)]

    def write(insult=None):
        text = [rng.choice(lexicon) for _ in range(rng.randrange(5, 60))]
        if insult:
            text.insert(rng.randrange(len(text)), insult)
        return " ".join(text)

    known = [(k, write(rng.choice(INSULTS) if k % 3 == 0 else None), int(k % 3 == 0)) for k in range(600)]
    docs = spark.createDataFrame([(k, t) for k, t, _ in known] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, y) for k, _, y in known] + [(900, 1), (901, 0), (902, None), (None, 1), (903, 7)], "doc_id long, toxic int")
    model = learn(docs, labels)
    altered = [w[:k] + sign + w[k:] for w in INSULTS for k in (3, 5) for sign in "*-"] + [w + "ish" for w in INSULTS]
    asked = [(write(w), 1) for w in altered * 4] + [(write(), 0) for _ in range(60)] + [(None, 0), ("", 0), ("x" * 100, 0), (write() + " " + write(INSULTS[0]) * 3, 1)]
    frame = spark.createDataFrame(asked, "text string, toxic int")
    found = frame.select("toxic", toxicity(frame, "text", model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in found)
    right = [(r.score >= 0.5) == (r.toxic == 1) for r in found]
    assert sum(right) >= 0.95 * len(right)
    assert learn(docs, labels.where("toxic = 0")) is None and learn(docs.limit(0), labels) is None
    assert frame.select(toxicity(frame, "text", None).alias("s")).where(F.col("s") != 0).count() == 0
