r"""Personal data in texts by weak supervision, with Spark's own functions only.

Four strict patterns find e-mail addresses, IP addresses, payment cards and phone numbers; what passes
their checks always counts. Looser patterns propose further spans: ``name [at] host [dot] org``, phone
numbers without a country code or after ``00``, IPv6 addresses, and secrets, which are long values given to a name
such as ``api_key``. Four labelers vote on every proposal, each may abstain:

* the pattern: passed the strict checks, failed them, or was found by a loose pattern;
* a gazetteer: known top-level domains, card issuers, area codes and forms of keys;
* the context: a word such as "call" or "password" just before the span;
* the characters: fewer than four different ones make a placeholder such as 000-000-0000.

Expectation-maximisation over the counts of vote patterns (a few dozen rows at any corpus size)
estimates how reliable each labeler is, and a logistic classifier trained on the estimated
probabilities decides which loose spans are added.

The patterns match as the plain ones in ``STRICT`` do, but never go back over text they have read, so
long runs of digits or letters cost linear time and no deep recursion.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.stored import stored

KINDS = ("email", "ip", "card", "phone", "secret")
# Local part from its first character (or from the end of the last match), then @ and a dotted host.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+\x20?[\[(]at[\])]\x20?[a-z0-9-]++"
             r"(?:\x20?(?:\.|[\[(]dot[\])])\x20?[a-z0-9-]++)++",
    "ip": r"(?i)(?<![0-9a-z:.])(?:(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}|(?:[0-9a-f]{1,4}:){1,6}(?::[0-9a-f]{1,4}){1,6})(?![0-9a-z:])",
    "phone": r"(?<![0-9+.-])(?<!\+[0-9]{1,3}\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[.\x20-])[0-9]{3}[.\x20-][0-9]{4}(?![0-9.-])"
             r"|(?<![0-9+.-])(?<!\+[0-9]{1,3}\x20)00[1-9][0-9]{0,2}(?:[\x20-][0-9]{2,8}){2,5}+(?![0-9.-])",
    # The sign before the value is no part of the span.
    "secret": r"[=:]\x20?[\"']?[A-Za-z0-9][A-Za-z0-9_+/.~-]{15,}+",
}
# Openings of keys that are told by their form alone.
KEY_FORMS = r"^(?:AKIA|gh[opsu]_|xox[abp]-|sk-|eyJ)"
SIGN = r"^[=:]\x20?[\"']?"
GUARD = {"email": "@", "ip": ".", "card": None, "phone": "+"}
LOOSE_GUARD = {"email": r"(?i)[\[(]at[\])]", "ip": r"(?i)[0-9a-f]:[0-9a-f]{0,4}:", "phone": r"[0-9]{3}[.\x20-][0-9]{4}|00[1-9][0-9]{0,2}[\x20-][0-9]",
               "secret": r"[=:]\x20?[\"']?[A-Za-z0-9_+/.~-]{16}"}
KNOWN = {  # top-level domains; first digits of public addresses, card issuers and area codes; letters with digits
    "email": r"(?i)(?:com|org|net|edu|gov|io|info|biz|de|fr|es|uk|br|pt|it|eu|us|ca|ch|at)$",
    "ip": r"(?i)^(?!0|127\.|255\.|fe80:)[a-f:]*[0-9]",
    "card": r"^[3-6]",
    "phone": r"^(?:\+[1-9]|00[1-9]|\(?[2-9])",
    "secret": r"^(?=[^0-9]*+[0-9])(?=[^A-Za-z]*+[A-Za-z])",
}
CUES = {
    "email": r"(?i)(?:e-?mail|contact|write|reach|@|correo|courriel)[^.\n]{0,30}$",
    "ip": r"(?i)(?:\bip\b|address|server|host|login)[^.\n]{0,30}$",
    "card": r"(?i)(?:card|visa|credit|payment|tarjeta|carte|karte)[^.\n]{0,30}$",
    "phone": r"(?i)(?:call|phone|tel|mobile|fax|whatsapp|tel[eé]fono)[^\n]{0,30}$",
    "secret": r"(?i)(?:token|secret|passw(?:or)?d|passphrase|credential|(?:api|access|private|auth|secret)[_\x20-]?key)[a-z0-9_]{0,20}[\"'\x20]{0,3}$",
}
LABELERS = ("pattern", "known", "cue", "varied")
PROPOSAL = "struct<start:int,kind:int,stop:int,pattern:int,known:int,cue:int,varied:int>"
CONTEXT = 40
RUN = 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn check."""
    digits = F.reverse(_digits(value))
    def add(total: Column, place: Column) -> Column:
        digit = F.ascii(F.substring(digits, place, F.lit(1))) - 48
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, twice).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    """The strict checks on a match."""
    n = F.length(_digits(value))
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(n.between(14, 19), _luhn(value)).otherwise(False)
    return n.between(10, 15) if kind == "phone" else F.lit(True)


def _scan(items: Column, state: Column, step: Callable[[Column, Column], tuple[Column, Column]], made: str) -> Column:
    """What ``step`` makes of each item and the state before it, as an array of type ``made``.

    ``step`` returns the next state and the new entry. Appending copies an array, so entries are
    gathered in runs first; that keeps the time near linear for texts with very many matches.
    """
    nothing = F.array().cast(f"array<{made}>").alias("made")

    def whole(array: Column) -> Column:
        def run(done: Column, first: Column) -> Column:
            def one(s: Column, item: Column) -> Column:
                following, entry = step(s["state"], item)
                return F.struct(following.alias("state"), F.concat(s["made"], F.array(entry)).alias("made"))
            return F.aggregate(F.slice(array, first, F.lit(RUN)), F.struct(done["state"].alias("state"), nothing), one,
                               lambda s: F.struct(s["state"].alias("state"), F.concat(done["made"], s["made"]).alias("made")))
        return F.aggregate(F.sequence(F.lit(1), F.size(array), F.lit(RUN)), F.struct(state.alias("state"), nothing), run,
                           lambda s: s["made"])

    # The array is bound to a name, or every run would work it out anew.
    return F.when(F.size(items) > 0, F.get(F.transform(F.array(items), whole), F.lit(0)))


def _located(found: Column, between: Column, kind: str) -> Column:
    """(start, value, before) of the matches; ``between`` is the text split at them, so that the lengths
    of all parts before a match give its start in characters. ``before`` is the text just before it,
    back to the match before the last one at most.
    Short numbers are no card proposals."""
    widths = F.zip_with(between, found, lambda gap, value: F.struct(F.length(gap).alias("gap"), F.length(value).alias("value")))
    starts = _scan(F.slice(widths, F.lit(1), F.size(found)), F.lit(0),
                   lambda at, w: (at + w["gap"] + w["value"], at + w["gap"]), "int")
    tail = lambda part: F.right(F.coalesce(part, F.lit("")), F.lit(CONTEXT))
    last = lambda array, i: tail(F.when(i > 0, F.get(array, i - 1)))
    matches = F.transform(starts, lambda start, i: F.struct(
        start.alias("start"), F.get(found, i).alias("value"),
        tail(F.concat(last(between, i), last(found, i), tail(F.get(between, i)))).alias("before")))
    return F.filter(matches, lambda m: F.length(m["value"]) >= 12) if kind == "card" else matches


def proposals(docs: DataFrame) -> DataFrame:
    """(doc_id, proposals): every strict or loose match with its place and the labelers' votes.

    A proposal is (start, kind number, stop) and the votes of LABELERS: 1, -1 or 0 (abstains). A value given
    to an ordinary name fails as a secret, unless it has the form of a key.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    patterns = [(k, "strict", STRICT[k], text.contains(GUARD[k]) if GUARD[k] else text.rlike("[0-9]"))
                for k in STRICT]
    patterns += [(k, "loose", LOOSE[k], text.rlike(LOOSE_GUARD[k])) for k in LOOSE]
    rows = docs.select("doc_id", *[
        F.when(guard, f).alias(f"{name}_{k}_{how}") for k, how, p, guard in patterns
        for name, f in (("found", F.regexp_extract_all(text, F.lit(p), F.lit(0))), ("between", F.split(text, p, -1)))])
    rows = rows.select("doc_id", *[
        _located(F.col(f"found_{k}_{how}"), F.col(f"between_{k}_{how}"), k).alias(f"{k}_{how}") for k, how, *_ in patterns])

    def voted(kind: str, how: str):
        def vote(m: Column) -> Column:
            value = F.regexp_replace(m["value"], SIGN, "") if kind == "secret" else m["value"]
            start = m["start"] + F.length(m["value"]) - F.length(value)
            cue = m["before"].rlike(CUES[kind])
            pattern = F.when(_valid(kind, value), 1).otherwise(-1) if how == "strict" else F.lit(0)
            if kind == "secret":
                pattern = F.when(cue | value.rlike(KEY_FORMS), 0).otherwise(-1)
            return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                            (start + F.length(value)).alias("stop"), pattern.alias("pattern"),
                            F.when(value.rlike(KNOWN[kind]), 1).otherwise(-1).alias("known"),
                            F.when(cue, 1).otherwise(0).alias("cue"),
                            F.when(F.size(F.array_distinct(F.split(value, ""))) < 4, -1).otherwise(0).alias("varied"))
        return F.transform(f"{kind}_{how}", vote)

    kind_type = f"array<{PROPOSAL}>"
    parts = [F.coalesce(voted(k, how).cast(kind_type), F.array().cast(kind_type)) for k, how, *_ in patterns]
    return rows.select("doc_id", F.array_sort(F.concat(*parts)).alias("proposals"))


def estimate_reliability(counts: dict[tuple[int, ...], float], rounds: int = 50
                         ) -> dict[tuple[int, ...], float]:
    """Probability that a proposal is personal data for each pattern of votes, by EM.

    Each labeler has its own chance of every vote for true and for false proposals. Start: the sum
    of the votes; one imagined vote of each kind keeps unseen votes possible.
    """
    belief = {v: 0.5 + 0.45 * max(-1, min(1, sum(v))) for v in counts}
    for _ in range(rounds):
        true = 1 + sum(n * belief[v] for v, n in counts.items())
        false = 1 + sum(n * (1 - belief[v]) for v, n in counts.items())
        chance = {}
        for i, vote in product(range(len(LABELERS)), (-1, 0, 1)):
            same = [(n, belief[v]) for v, n in counts.items() if v[i] == vote]
            lean = 2 if vote else 1  # votes are taken to be better than chance
            chance[i, vote] = ((sum(n * b for n, b in same) + (lean if vote > 0 else 1)) / (true + 3),
                               (sum(n * (1 - b) for n, b in same) + (lean if vote < 0 else 1)) / (false + 3))
        for v in counts:
            yes = math.log(true) + sum(math.log(chance[i, x][0]) for i, x in enumerate(v))
            no = math.log(false) + sum(math.log(chance[i, x][1]) for i, x in enumerate(v))
            belief[v] = 1 / (1 + math.exp(max(-50, min(50, no - yes))))
    return belief


def train_classifier(counts: dict[tuple[int, ...], float], belief: dict[tuple[int, ...], float],
                     rounds: int = 500) -> list[float]:
    """Logistic weights (first the bias, then one a labeler) fitted to the estimated probabilities."""
    weights = [-1.0] + [1.0] * len(LABELERS)
    total = sum(counts.values()) or 1
    for _ in range(rounds):
        slope = [0.01 * (start - w) for w, start in zip(weights, [-1.0] + [1.0] * len(LABELERS))]
        for v, n in counts.items():
            x = (1, *v)
            guess = 1 / (1 + math.exp(-max(-50, min(50, sum(w * f for w, f in zip(weights, x))))))
            slope = [s + n / total * (belief[v] - guess) * f for s, f in zip(slope, x)]
        weights = [w + s for w, s in zip(weights, slope)]
    return weights


def _spelled(spans: Column) -> Column:
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", name(s), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def personal_spans(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Personal data of each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``base`` and ``spans``, both arrays of (start, kind, stop) in characters with the
    stop excluded, in order of start and then of ``KINDS``; and their written forms ``base_text`` and
    ``spans_text`` (``kind:start:stop``, comma-joined). ``spans`` holds ``base`` and the spans that the
    classifier adds. A null or empty text has none; repeated rows stay.
    """
    found = stored(proposals(docs), "proposals")
    votes = (found.select(F.explode("proposals").alias("p")).groupBy(*[f"p.{v}" for v in LABELERS])
             .count().collect())  # at most 81 rows
    counts = {tuple(r[v] for v in LABELERS): float(r["count"]) for r in votes}
    bias, *weights = train_classifier(counts, estimate_reliability(counts))
    level = math.log(least / (1 - least))

    def taken(p: Column) -> Column:
        score = sum((p[name] * w for name, w in zip(LABELERS, weights)), F.lit(bias))
        return (p["pattern"] == 1) | ((p["pattern"] == 0) & (score >= level))

    def apart(spans: Column) -> Column:
        """``spans``, in order, without loose ones that overlap a strict one or an earlier loose one."""
        strict = lambda p: p["pattern"] == 1
        free = lambda stop, p: strict(p) | (p["start"] >= stop)
        behind = lambda stop, p: (F.when(free(stop, p), F.greatest(stop, p["stop"])).otherwise(stop), free(stop, p))
        ahead = lambda start, p: (F.when(strict(p), p["start"]).otherwise(start), strict(p) | (p["stop"] <= start))

        def kept(some: Column, edge: int, step: Callable) -> Column:
            marked = F.zip_with(some, _scan(some, F.lit(edge), step, "boolean"), lambda p, stays: F.when(stays, p))
            return F.filter(marked, lambda p: p.isNotNull())

        return F.reverse(kept(F.reverse(kept(spans, 0, behind)), 2**31 - 1, ahead))

    plain = lambda spans: F.transform(spans, lambda p: F.struct(p["start"].alias("start"), p["kind"].alias("kind"), p["stop"].alias("stop")))
    rows = found.withColumn("base", plain(F.filter("proposals", lambda p: p["pattern"] == 1)))
    chosen = F.filter("proposals", taken)
    added = F.exists("proposals", lambda p: p["pattern"] == 0)
    rows = rows.withColumn("spans", F.when(added, F.coalesce(plain(apart(chosen)), F.slice("base", 1, 0))).otherwise(F.col("base")))
    return rows.select("doc_id", "base", "spans", _spelled(F.col("base")).alias("base_text"),
                       _spelled(F.col("spans")).alias("spans_text"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets (made for disjoint spans)."""
    def step(state: Column, s: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, F.greatest(F.lit(0), s["start"] - state["at"]))
        name = F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
        return F.struct(F.greatest(state["at"], s["stop"]).alias("at"), F.concat(state["out"], kept, F.lit("<"), name, F.lit(">")).alias("out"))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, begin, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
