"""Finds personal data: e-mail and IP addresses, card and phone numbers, and secrets.

The first four have a form that a pattern and a check of their digits decide. Secrets
(passwords, keys, tokens) don't: any long code can be one. Several weak labelers vote on each
code: its form, a gazetteer of words before it, and how it is written into its context. Nobody
labels the truth; expectation-maximisation estimates how reliable each labeler is from how
often they agree, and with it how likely each combination of votes means a secret. A naive
Bayes classifier then learns from these likelihoods what secrets look like and decides.
All work on texts is column expressions; only counts of vote patterns and features, whose number
is fixed, come back between the steps.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Patterns. A match begins where a run of its first characters begins or the last match ended,
#: and never gives back characters, so long runs take linear time.
LOCAL, LABEL, CODE = r"[A-Za-z0-9._%+-]", r"[A-Za-z0-9-]", r"[A-Za-z0-9_+/-]"
PATTERNS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@{LABEL}++(?:\.{LABEL}++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a search to be worth while.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][0-9\x20-]{11}[0-9]", "phone": r"\+[0-9]"}
CODE_PATTERN = rf"(?:(?<!{CODE})|\G){CODE}{{16,}}+"
CODE_HINT = rf"{CODE}{{16}}"

#: Words that announce a secret.
GAZETTEER = "token|secret|password|passwd|pwd|passphrase|api[ _-]?key|access[ _-]?key|private[ _-]?key|credentials?|auth|bearer"
#: Characters before a code that are its context.
CONTEXT_CHARS = 24

ASSIGNED = r"""[=:]\s*["']?$"""


def _longest_word(value: Column) -> Column:
    return F.coalesce(F.array_max(F.transform(F.regexp_extract_all(value, F.lit("[A-Za-z]+"), F.lit(0)), F.length)), F.lit(0))


#: The labelers' votes on a code, from the code and the characters before it.
LABELERS = {
    "form": lambda value, before: value.rlike("^[0-9a-fA-F]{32,}$") | (value.rlike("(?:[0-9].*){4}") & value.rlike("[a-zA-Z]") & ~value.rlike("[a-zA-Z]{8}")),
    "gazetteer": lambda value, before: F.lower(before).rlike(f"(?:^|[^a-z])(?:{GAZETTEER})[^a-z]*$"),
    "context": lambda value, before: before.rlike(ASSIGNED),
}
#: What the classifier looks at; each feature has few values.
FEATURES = {
    "length": lambda value, before: F.least(F.floor(F.length(value) / 8), F.lit(10)),
    "digits": lambda value, before: F.floor(10 * F.length(F.regexp_replace(value, "[^0-9]", "")) / F.length(value)),
    "longest_word": lambda value, before: F.least(_longest_word(value), F.lit(12)),
    "assigned": lambda value, before: before.rlike(ASSIGNED).cast("int"),
    "quoted": lambda value, before: before.rlike("[\"']$").cast("int"),
}
EM_ROUNDS = 100
SPAN = "array<struct<start: int, end: int, value: string>>"


def matches(text: Column, pattern: str, hint: str) -> Column:
    """All matches of a pattern with their places in code points, the end exclusive."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    none = F.array().cast(SPAN)

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        span = F.array(F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value")))
        return F.when(part["value"].isNull(), state).otherwise(F.struct(end.alias("at"), F.concat(state["spans"], span).alias("spans")))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(text.rlike(hint), found).otherwise(none)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part_fits = lambda p: p.rlike("^0*(?:[0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$")
        return F.forall(F.split(value, r"\."), part_fits)
    if kind == "card":
        return (F.length(digits) <= 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def patterned(text: Column, kind: str) -> Column:
    """The matches of a kind whose digits are valid."""
    return F.filter(matches(text, PATTERNS[kind], HINTS[kind]), lambda span: _valid(kind, span["value"]))


def codes(text: Column) -> Column:
    """Long runs of letters, digits and a few signs with a digit in them, and the characters before each."""
    with_digit = F.filter(matches(text, CODE_PATTERN, CODE_HINT), lambda span: span["value"].rlike("[0-9]"))
    before = lambda span: F.substring(text, F.greatest(span["start"] - CONTEXT_CHARS + 1, F.lit(1)), F.least(span["start"], F.lit(CONTEXT_CHARS)))
    return F.transform(with_digit, lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end"), span["value"].alias("value"), before(span).alias("before")))


def reliabilities(patterns: dict[tuple[bool, ...], int]) -> dict[tuple[bool, ...], float]:
    """How likely each vote pattern means a secret, by expectation-maximisation over their counts.

    Labelers are taken to err independently. They start out as right four times in five,
    which also settles that agreement of yes votes means a secret; counts are smoothed.
    """
    if not patterns:
        return {}
    n = len(next(iter(patterns)))
    share, yes, no = 0.5, [0.8] * n, [0.2] * n  # of secrets; of a yes vote on a secret, and on something else
    likely: dict[tuple[bool, ...], float] = {}
    for _ in range(EM_ROUNDS):
        for votes in patterns:
            a, b = log(share), log(1 - share)
            for vote, p, q in zip(votes, yes, no, strict=True):
                a += log(p if vote else 1 - p)
                b += log(q if vote else 1 - q)
            likely[votes] = 1 / (1 + exp(min(700, b - a)))
        secret = sum(likely[v] * c for v, c in patterns.items())
        other = sum(patterns.values()) - secret
        share = (secret + 1) / (secret + other + 2)
        yes = [(sum(likely[v] * c for v, c in patterns.items() if v[k]) + 4) / (secret + 5) for k in range(n)]
        no = [(sum((1 - likely[v]) * c for v, c in patterns.items() if v[k]) + 1) / (other + 5) for k in range(n)]
    return likely


def learn_secrets(docs: DataFrame, text: str = "text") -> dict[tuple[str, int], float]:
    """Log odds of a secret for each value of each feature, and ``("", 0)`` for the share of secrets.

    Empty if no text has a code.
    """
    found = docs.select(F.explode(codes(F.col(text))).alias("c")).select("c.value", "c.before")
    seen = (F.col("value"), F.col("before"))
    votes = [f"vote_{name}" for name in LABELERS]
    rated = found.select(*(rule(*seen).alias(f"vote_{name}") for name, rule in LABELERS.items()), *(rule(*seen).cast("int").alias(name) for name, rule in FEATURES.items()))
    counts = rated.groupBy(*votes, *FEATURES).count().checkpoint()  # at most one row for each combination
    patterns = {tuple(r[:-1]): r[-1] for r in counts.groupBy(*votes).agg(F.sum("count")).collect()}
    likely = reliabilities(patterns)
    if not likely:
        return {}
    secret = F.lit(0.0)
    for pattern, p in likely.items():
        same = F.lit(True)
        for vote, value in zip(votes, pattern, strict=True):
            same &= F.col(vote) == value
        secret = F.when(same, p).otherwise(secret)
    pairs = ", ".join(f"'{name}', {name}" for name in FEATURES)
    weighed = counts.select("*", (secret * F.col("count")).alias("yes")).selectExpr("count", "yes", f"stack({len(FEATURES)}, {pairs}) as (feature, value)")
    sums = weighed.groupBy("feature", "value").agg(F.sum("yes").alias("yes"), F.sum("count").alias("n")).collect()
    total = sum(r.n for r in sums) / len(FEATURES)
    yes = sum(r.yes for r in sums) / len(FEATURES)
    odds = {(r.feature, r.value): log((r.yes + 1) / (yes + 2)) - log((r.n - r.yes + 1) / (total - yes + 2)) for r in sums}
    return odds | {("", 0): log((yes + 1) / (total - yes + 1))}


def secrets(text: Column, odds: dict[tuple[str, int], float]) -> Column:
    """The codes that the classifier takes for secrets."""
    if not odds:
        return F.array().cast(SPAN)
    share = odds["", 0]

    def is_secret(code: Column) -> Column:
        score = F.lit(share)
        for name, feature in FEATURES.items():
            table = [F.lit(x) for (of, value), weight in odds.items() if of == name for x in (value, weight)]
            score += F.coalesce(F.try_element_at(F.create_map(*table), feature(code["value"], code["before"]).cast("int")), F.lit(0.0))
        return score > 0

    return F.filter(codes(text), is_secret)


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``doc_id, email, ip, card, phone, secret``, a row for each document.

    Each has the places and texts of what was found, in order; the places are code points,
    the end exclusive. Matches of one kind don't overlap. NULL texts count as empty.
    """
    whole = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    odds = learn_secrets(whole)
    found = [patterned(F.col("text"), kind).alias(kind) for kind in PATTERNS]
    return whole.select("doc_id", *found, secrets(F.col("text"), odds).alias("secret"))
