"""Personal data in documents: fixed patterns, and secrets found by weak supervision.

E-mail and IP addresses, payment cards and phone numbers follow patterns.
Passwords, tokens and keys have no fixed form.  Candidates are long words with
digits, and whatever follows a word like "password" or starts as known keys do.
Several weak labelers vote on each: its form, a list of known key prefixes, and
the words before it.  Expectation-maximisation estimates from all documents how
reliable each labeler is; with the labels that follow, a classifier is fitted
to the words' features, and it decides.  Only counts of vote and feature
combinations, whose number is fixed, leave the executors.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "secret"]
#: Stands for a character that can't belong to a match.  Where a text has it, it is read as ``OTHER``.
GAP = "￿"
OTHER = "\uFFFE"
LOCAL = "[A-Za-z0-9._%+" + GAP + "-]"
LABELERS = ["form", "prefix", "context"]
PLAIN_CUES = r"(?i)(version|page|number|order|invoice|section|chapter|part|item|www|http)\W{0,4}$"
PREFIXES = ["AKIA", "ASIA", "ghp_", "gho_", "xoxb", "xoxp", "sk_live", "AIza"]
#: A word that announces a secret, as in ``aws_secret_access_key``, and what may stand between it and the secret.
CUE = r"(?:pass(?:word|wd|phrase|code)|pwd|secret|token|(?:api|access|private|auth).?key|credential|login)s?(?:_[A-Za-z0-9_]{1,24}+)?(?:\s(?:is|was)(?=\s))?"
#: Every ``CUE`` has one of these in lower case.
CUE_PARTS = ["passw", "passphrase", "passcode", "pwd", "secret", "token", "key", "credential", "login"]
LINK = r"""[\s:=>"'`(\[{*|,-]"""
CUES = rf"(?i){CUE}{LINK}{{1,12}}$"
ASSIGNED = r"[:=][^:=]{0,8}$"
QUOTED = r"""[:=]\s*["'`]$"""
#: Without blanks, quotes and tags, and without the punctuation that ends a clause.
RUN = rf"""[^\s"'`<>{GAP}]*[^\s"'`<>{GAP}.,;:!?()\[\]{{}}*|]"""
SUSPECT = rf"(?<={GAP}){RUN}|(?<![A-Za-z0-9_])(?:(?:{'|'.join(PREFIXES)}){RUN}|[A-Za-z0-9_]{{12,}})"
#: Words of prose and web addresses: letters, perhaps joined by punctuation.
PROSE = r"(?s)^(?:(?!.*\p{L}{16})\p{L}[^0-9]*|(?:https?://|www\.).*)$"
#: Arrays and texts are cut into pieces of this size where something is looked up once for each match.
PIECE = 512


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``spans``: arrays of (start, kind, end), kinds numbered as in ``KINDS``.

    Places count code points, ends are exclusive, spans come in order.  Spans
    of different kinds may overlap, except that a secret overlaps no other.
    Null texts have no spans.  An existing column ``spans`` is replaced.
    """
    text = F.replace(F.coalesce("text", F.lit("")), F.lit(GAP), F.lit(OTHER))
    model = fit(docs.select(text.alias("text")))

    def found(text: Column) -> Column:
        secret = F.filter(_suspects(text), lambda s: _log_odds(s, model) > 0)
        return F.struct(F.concat(*_patterns(text)).alias("base"), secret.alias("secret"))

    return docs.withColumn("spans", _let(_let(text, found), lambda f: F.array_sort(F.concat(f["base"], F.flatten(F.transform(f["secret"], lambda s: _outside(s, f["base"])))))))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as in ``[EMAIL]``; overlapping spans by the first one's."""
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    text = F.col("text")

    def cut(done: Column, s: Column) -> Column:
        more = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.get(names, s["kind"]))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], more).otherwise(done["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("spans", start, cut, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    found = find_personal_data(docs.select("text", F.struct(*docs.columns).alias("row")))
    changed = found.select("row", F.when(F.size("spans") > 0, clean).otherwise(text).alias("clean"))
    return changed.select(*(F.col("clean").alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _outside(s: Column, base: Column) -> Column:
    """The parts of a secret that no span of ``base`` covers."""

    def parts(inner: Column) -> Column:
        starts = F.concat(F.array(s["start"]), F.transform(inner, lambda _, i: F.array_max(F.transform(F.slice(inner, 1, i + 1), lambda b: b["end"]))))
        ends = F.concat(F.transform(inner, lambda b: b["start"]), F.array(s["end"]))
        return F.filter(F.zip_with(starts, ends, lambda start, end: _span(start, 4, end)), lambda part: part["start"] < part["end"])

    return _let(F.array_sort(F.filter(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))), parts)


def _span(start: Column, kind: int, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), F.lit(kind).alias("kind"), end.cast("int").alias("end"))


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, x: total + x)


def _piece_sums(numbers: Column) -> Column:
    """The sum of every ``PIECE`` numbers, so that the sum up to any place takes few steps."""
    return F.transform(F.sequence(F.lit(0), F.floor(F.size(numbers) / PIECE).cast("int")), lambda k: _sum(F.slice(numbers, k * PIECE + 1, PIECE)))


def _pieces(text: Column) -> Column:
    """``text`` in pieces, as finding a place in a long text means reading it from the start."""
    return F.transform(F.sequence(F.lit(0), F.floor(F.length(text) / PIECE).cast("int")), lambda k: F.substring(text, k * PIECE + 1, F.lit(PIECE)))


def _before(pieces: Column, start: Column) -> Column:
    """Up to 64 characters before ``start``."""
    last = F.floor(start / PIECE).cast("int")
    near = F.concat(F.coalesce(F.get(pieces, last - 1), F.lit("")), F.get(pieces, last))
    at = start - F.greatest(last - 1, F.lit(0)) * PIECE
    return F.substring(near, F.greatest(at - 63, F.lit(1)), F.least(at, F.lit(64)))


def _matches(text: Column, pattern: str, valid) -> Column:
    """The valid matches of ``pattern`` as (start, end, word)."""

    def places(m: Column) -> Column:
        words, length = m["words"], F.transform(m["gaps"], lambda gap, i: F.length(gap) + F.coalesce(F.length(F.get(m["words"], i - 1)), F.lit(0)))
        numbered = F.filter(F.transform(words, lambda word, i: F.struct(i.alias("i"), word.alias("word"))), lambda n: valid(n["word"]))
        return _let(length, lambda length: _let(_piece_sums(length), lambda sums: F.transform(numbered, lambda n: place(n, length, sums))))

    def place(n: Column, length: Column, sums: Column) -> Column:
        whole = F.floor(n["i"] / PIECE).cast("int")
        start = _sum(F.slice(sums, 1, whole)) + _sum(F.slice(length, whole * PIECE + 1, n["i"] % PIECE + 1))
        return F.struct(start.alias("start"), (start + F.length(n["word"])).alias("end"), n["word"].alias("word"))

    return _let(F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("words"), F.split(text, pattern).alias("gaps")), places)


def _patterns(text: Column) -> list[Column]:
    """The spans of each fixed pattern.

    Marking separators that can't be inside a match lets plain character runs
    state the patterns, which stay fast on any text.
    """
    digits = lambda word: F.length(F.regexp_replace(word, "[^0-9]", ""))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def spans(kind: int, needs: Column, text: Column, pattern: str, valid) -> Column:
        return F.when(needs, F.transform(_matches(text, pattern, valid), lambda m: _span(m["start"], kind, m["end"]))).otherwise(none)

    dots = F.regexp_replace(text, r"\.(?![A-Za-z0-9-])", GAP)
    email = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++\.[A-Za-z0-9.-]++"
    singles = F.regexp_replace(text, "[ -](?![0-9])|(?<![0-9])[ -]", GAP)
    byte = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return [
        spans(0, F.contains(text, F.lit("@")), dots, email, lambda _: F.lit(True)),
        spans(1, text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), text, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda w: w.rlike(rf"^{byte}\.{byte}\.{byte}\.{byte}$")),
        spans(2, text.rlike("(?:[0-9][ -]?){11}[0-9]"), singles, r"[0-9][0-9 -]{10,}[0-9]", lambda w: digits(w).between(12, 19) & _luhn(F.regexp_replace(w, "[ -]", ""))),
        spans(3, text.rlike(r"\+[0-9]"), text, r"\+[0-9][ ().0-9-]+[0-9]", lambda w: digits(w).between(9, 15)),
    ]


def _luhn(digits: Column) -> Column:
    """Whether a card number's check digit is right."""
    twice = F.split(F.lit("0246813579"), "")

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).otherwise(F.get(twice, digit).cast("int"))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _suspects(text: Column) -> Column:
    """Words that might be secrets, as (start, end, word, before), ``before`` being up to 64 characters."""
    none = F.array().cast("array<struct<start:int,end:int,word:string,before:string>>")
    return F.when(_may_have_suspects(text), _search_suspects(text)).otherwise(none)


def _search_suspects(text: Column) -> Column:
    """The suspects of a text that may have some.

    The last character between a cue and the word after it is marked, which
    lets the pattern take that word whatever its form.
    """
    marked = F.regexp_replace(text, rf"(?i)({CUE}{LINK}{{0,11}}){LINK}(?!{LINK})", f"$1{GAP}")
    found = _let(marked, lambda marked: _matches(marked, SUSPECT, lambda word: word.rlike(r"[\p{L}0-9]")))
    placed = _let(_pieces(text), lambda pieces: F.transform(found, lambda s: F.struct(s["start"], s["end"], s["word"], _before(pieces, s["start"]).alias("before"))))
    return F.filter(placed, lambda s: s["word"].rlike("[0-9]") | s["before"].rlike(CUES) | _known(s["word"]))


def _may_have_suspects(text: Column) -> Column:
    """False for most texts without any suspect, which is found much faster than the places of suspects."""
    cue = _let(F.lower(text), lambda lower: reduce(lambda a, b: a | b, (F.contains(lower, F.lit(part)) for part in CUE_PARTS)))
    known = reduce(lambda a, b: a | b, (F.contains(text, F.lit(p)) for p in PREFIXES))
    return cue | known | text.rlike(r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])[A-Za-z0-9_]{12}")


def _known(word: Column) -> Column:
    return reduce(lambda a, b: a | b, (F.startswith(word, F.lit(p)) for p in PREFIXES))


def _votes(s: Column) -> list[Column]:
    """Each labeler's vote: 1 for a secret, 0 against, -1 for none.

    Prose after a cue, as in "password reset", speaks against a secret unless
    it is a quoted value; so does a number that isn't assigned.
    """
    word, before = s["word"], s["before"]
    prose = word.rlike(PROSE) & ~before.rlike(QUOTED) | word.rlike("^[0-9]+$") & ~before.rlike(ASSIGNED)
    announced = before.rlike(CUES) & ~prose
    return [
        F.when(word.rlike("^([0-9a-f]{16,}|[A-Z0-9]{16,})$") & word.rlike("[A-Za-z]"), 1).when(prose | word.rlike("^([0-9]+|[A-Za-z]+[0-9]{1,4})$") & ~announced, 0).otherwise(-1),
        F.when(_known(word) & ~prose & (F.length(word) >= 16), 1).otherwise(-1),
        F.when(announced, 1).when(before.rlike(CUES) | before.rlike(PLAIN_CUES), 0).otherwise(-1),
    ]


def _features(s: Column) -> list[Column]:
    """What the classifier sees: length, share of digits, kinds of letters, changes between letters and digits, and the votes on prefix and context."""
    word = s["word"]
    n = F.length(word)
    changes = F.length(F.regexp_replace(F.regexp_replace(word, "[0-9]+", "0"), "[A-Za-z_]+", "a"))
    return [
        F.least(n / 8, F.lit(5)).cast("int"),
        F.ceil(4 * F.length(F.regexp_replace(word, "[^0-9]", "")) / n).cast("int"),
        word.rlike("[a-z]").cast("int") + 2 * word.rlike("[A-Z]").cast("int"),
        F.least(changes / 2, F.lit(4)).cast("int"),
        *_votes(s)[1:],
    ]


def fit(texts: DataFrame) -> list[dict[int, float]]:
    """Log odds of a secret for each value of each feature; the first entry's key -1 holds the prior."""
    votes = lambda s: F.struct(F.array(*_votes(s)).alias("votes"), F.array(*_features(s)).alias("features"))
    seen = texts.select(F.explode(F.transform(_suspects(F.col("text")), votes)).alias("s"))
    rows = [(tuple(r.votes), tuple(r.features), r.n) for r in seen.groupBy("s.votes", "s.features").agg(F.count(F.lit(1)).alias("n")).collect()]
    return classifier(rows, reliabilities(rows))


def reliabilities(rows: list[tuple], rounds: int = 50) -> dict[tuple, float]:
    """Probability of a secret for each combination of votes, by expectation-maximisation.

    Known prefixes are certain, however rare they are among the candidates.
    """
    chance = {votes: 0.9 if sum(v == 1 for v in votes) > sum(v == 0 for v in votes) else 0.1 for votes, _, _ in rows}
    for _ in range(rounds):
        weight = [defaultdict(lambda: 0.1), defaultdict(lambda: 0.1)]
        total = [1.0, 1.0]
        for votes, _, n in rows:
            for true in (0, 1):
                part = n * (chance[votes] if true else 1 - chance[votes])
                total[true] += part
                for labeler in enumerate(votes):
                    weight[true][labeler] += part
        for votes in chance:
            odds = math.log(total[1] / total[0]) + sum(math.log(weight[1][v] / total[1]) - math.log(weight[0][v] / total[0]) for v in enumerate(votes))
            chance[votes] = 1.0 if votes[1] == 1 else 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))
    return chance


def classifier(rows: list[tuple], chance: dict[tuple, float]) -> list[dict[int, float]]:
    """Naive Bayes over the features, fitted to the labels' probabilities.

    The four features of a word's form depend on each other, so together they count as one.
    """
    total, weight = [1.0, 1.0], [defaultdict(lambda: 0.5), defaultdict(lambda: 0.5)]
    for votes, features, n in rows:
        for true, p in enumerate((1 - chance[votes], chance[votes])):
            total[true] += n * p
            for feature in enumerate(features):
                weight[true][feature] += n * p
    model: list[dict[int, float]] = [{-1: math.log(total[1] / total[0])}, *({} for _ in range(5))]
    for i, value in {x for x in [*weight[0], *weight[1]] if x[1] >= 0}:  # a labeler without a vote tells nothing
        model[i][value] = (0.25 if i < 4 else 1.0) * (math.log(weight[1][i, value] / total[1]) - math.log(weight[0][i, value] / total[0]))
    return model


def _log_odds(s: Column, model: list[dict[int, float]]) -> Column:
    def odds(seen: Column) -> Column:
        total = F.lit(model[0][-1])
        for i, weights in enumerate(model):
            for value, weight in sorted(weights.items()):
                total = total + F.when(F.get(seen, F.lit(i)) == value, weight).otherwise(0.0) if value >= 0 else total
        return total

    return _let(F.array(*_features(s)), odds)
