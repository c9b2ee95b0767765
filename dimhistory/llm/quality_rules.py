"""Quality rules whose cutoffs carry a guarantee on rejected good documents.

Every rule compares one measure of a text with a cutoff; a document that fails any rule is
rejected. Labelled documents choose the cutoffs, for each stratum (language). One half of
them proposes steps, each a stricter cutoff for one rule that gains more bad documents than
it costs good ones, and orders them by the good documents they cost. The other half tests
the steps in this order: one is allowed only if an exact binomial test shows, for it and all
before it, that all cutoffs so far together reject at most FALSE_REJECTION of the good
documents. Testing in a fixed order needs no correction inside a stratum; over all strata
the error level is divided by their number (Bonferroni). The allowed step that gains most is
the last one taken: bad documents rejected less good ones. A stratum with too few labels to
prove anything gets no cutoff, and its documents are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

#: Largest share of a stratum's good documents that its rules may reject together, and the chance that any stratum breaks this.
FALSE_REJECTION = 0.05
ERROR_LEVEL = 0.05
#: Each rule's measure and the step between its cutoffs; a text is rejected above the cutoff.
RULES = {
    "symbols": ("n_symbols / n_words", 0.05),
    "exclamations": ("n_exclamations / n_words", 0.05),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.05),
    "repeated_words": ("n_repeat_words / n_words", 0.05),
    "word_length": ("word_chars / n_words", 0.5),
}
CUTOFFS = 100

WORD = r"[^\x20\x09-\x0D]+"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_exclamations", "n_lines", "n_dup_lines", "n_repeat_words"]



def measure(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """Columns ``doc_id, stratum`` and MEASURES, a row for each document.

    Words are runs without ASCII white space. A line is repeated if it has a word and equals
    an earlier line of the text. A repeated word lies in a three-word window that occurs
    more than once in the text. NULL texts count 0 throughout; a NULL stratum is ''.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    out = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(stratum, F.lit("")).alias("stratum"),
        F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)).alias("words"), lines.alias("lines"),
        F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(whole, F.lit("!")).cast("long").alias("n_exclamations"),
    )
    out = out.select(
        "doc_id", "stratum", "n_symbols", "n_exclamations", F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) -> xxhash64(w, words[i + 1], words[i + 2]))").alias("windows"),
    )
    # Sorted with their positions, equal windows are neighbours; most texts have none.
    out = out.withColumn("windows", F.expr("""if(size(array_distinct(windows)) = size(windows), cast(array() as array<struct<h: bigint, i: int>>),
        sort_array(transform(windows, (h, i) -> named_struct('h', h, 'i', i))))"""))
    out = out.withColumn("starts", F.expr("""sort_array(transform(filter(windows, (w, j) ->
        (j > 0 and windows[greatest(j - 1, 0)].h = w.h) or (j < size(windows) - 1 and windows[least(j + 1, size(windows) - 1)].h = w.h)), w -> w.i))"""))
    covered = F.expr("""aggregate(starts, named_struct('n', 0L, 'end', 0), (a, i) ->
        named_struct('n', a.n + least(3, i + 3 - a.end), 'end', i + 3)).n""")
    return out.withColumn("n_repeat_words", covered).select("doc_id", "stratum", *MEASURES)


def base_failed() -> Column:
    """Under 50 words, or over half of the words repeated."""
    return F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")


#: Chance of at most k rejections among n good documents if the true rate were FALSE_REJECTION.
CHANCE = f"""if(k >= n * {FALSE_REJECTION}D, 1D, aggregate(
    if(k = 0, cast(array() as array<bigint>), sequence(1L, k)),
    named_struct('t', n * ln(1 - {FALSE_REJECTION}D), 's', exp(n * ln(1 - {FALSE_REJECTION}D))),
    (a, i) -> named_struct(
        't', a.t + ln((n - i + 1) / i * {FALSE_REJECTION}D / (1 - {FALSE_REJECTION}D)),
        's', a.s + exp(a.t + ln((n - i + 1) / i * {FALSE_REJECTION}D / (1 - {FALSE_REJECTION}D))))).s)"""


def choose_cutoffs(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Columns ``stratum, rule, cutoff`` for the rules that the labels can vouch for.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; others are ignored).
    """
    rated = measured.where(~base_failed()).join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    rated = rated.withColumn("tests", F.xxhash64("doc_id") % 2 == 0)
    rules = ", ".join(f"'{rule}', cast(least({CUTOFFS}, ceil({value} / {step})) as int)" for rule, (value, step) in RULES.items())
    steps = F.expr("case rule " + " ".join(f"when '{rule}' then {step}D" for rule, (_, step) in RULES.items()) + " end")
    counts = (
        rated.where("not tests").selectExpr("stratum", "quality", f"stack({len(RULES)}, {rules}) as (rule, bin)")
        .groupBy("stratum", "rule", "bin").agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
    )
    cell = Window.partitionBy("stratum", "rule")
    strictest_last = cell.orderBy(F.desc("bin"))
    tried = counts.select(
        "stratum", "rule", ((F.col("bin") - 1) * steps).alias("cutoff"), F.sum("good").over(cell).alias("n"),
        F.sum("good").over(strictest_last).alias("k"), F.sum("bad").over(strictest_last).alias("bad"), "bin",
    )
    laxer = F.max(F.col("bad") - F.col("k")).over(strictest_last.rowsBetween(Window.unboundedPreceding, -1))
    useful = tried.withColumn("laxer", F.coalesce(laxer, F.lit(0))).where(f"bad - k > greatest(laxer, 0) and k <= n * {FALSE_REJECTION}D")
    order = F.array_sort(F.collect_list(F.struct("k", (-F.col("bad")).alias("less"), "rule", "cutoff")))
    path = useful.groupBy("stratum").agg(order.alias("path")).checkpoint()
    strata = path.count()

    # The first step that rejects a document; later ones reject it too.
    values = ", ".join(f"'{rule}', cast({value} as double)" for rule, (value, _) in RULES.items())
    first = F.expr("array_min(transform(path, (p, i) -> if(measures[p.rule] > p.cutoff, i, null)))")
    rejected = (
        rated.withColumn("measures", F.expr(f"map({values})")).join(F.broadcast(path), "stratum")
        .groupBy("stratum", F.coalesce(first, F.size("path")).alias("step"))
        .agg(F.sum(F.expr("if(tests, quality, 0)")).alias("good"), F.sum(1 - 2 * F.col("quality")).alias("gain"))
    )
    stratum = Window.partitionBy("stratum")
    so_far = stratum.orderBy("step")
    tested = rejected.select(
        "stratum", "step", F.sum("good").over(stratum).alias("n"), F.sum("good").over(so_far).alias("k"), F.sum("gain").over(so_far).alias("gain"),
    ).withColumn("proven", F.expr(CHANCE) <= ERROR_LEVEL / max(strata, 1))
    allowed = tested.withColumn("proven", F.min("proven").over(so_far)).where("proven and gain > 0")
    last = allowed.groupBy("stratum").agg(F.max_by("step", F.struct("gain", -F.col("step"))).alias("step"))
    taken = path.join(last, "stratum").select("stratum", F.inline(F.expr("slice(path, 1, step + 1)")))
    return taken.groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))


def judge(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """Columns ``doc_id, stratum``, MEASURES, ``base_failed`` and ``kept``, a row for each document.

    Without labels only the base rules decide. An empty table gives an empty result.
    """
    measured = measure(docs, doc_id, text, stratum).checkpoint()
    cutoffs = choose_cutoffs(measured, labels).groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")
    )
    passes = [f"coalesce({value} <= cutoffs['{rule}'], true)" for rule, (value, _) in RULES.items()]
    return measured.join(F.broadcast(cutoffs), "stratum", "left").select(
        "doc_id", "stratum", *MEASURES, base_failed().alias("base_failed"),
        F.when(base_failed(), False).otherwise(F.expr(" and ".join(passes))).alias("kept"),
    )


def keep_good(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """The documents that the rules keep."""
    kept = judge(docs, labels, doc_id, text, stratum).where("kept").select(F.col("doc_id").alias(doc_id))
    return docs.join(kept, doc_id, "left_semi").select(*docs.columns)
