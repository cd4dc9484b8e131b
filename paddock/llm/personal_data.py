"""Finding and masking personal data with checked patterns and a weakly supervised classifier.

E-mail addresses, IP addresses, card numbers and international phone numbers have
patterns and checks that settle the matter. Other long numbers (a national phone
number, an account) need their surroundings. For these, simple labelers vote or
abstain: patterns, word lists for what stands before the number, and other
personal data close by. Nobody labels examples: expectation-maximisation finds how
reliable each labeler is from how they agree, and its estimates train a
logistic classifier over the numbers' votes and shape.

All work on texts is done by Spark's own functions. What is gathered for training
is a table of counts per combination of votes and shape, whose size is fixed by
the number of labelers and not by the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import let

#: Possessive repeats keep the search linear on long runs; \G lets a match begin where the last one ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character without which a pattern can't match.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
OTHER = "number"
#: A telephone or social security number whose marks tell where it ends, and a telephone number grouped by spaces only.
MARKED = r"(?:(?:\([0-9]{3}\)|[0-9]{3})[\x20.-]?[0-9]{3}[.-][0-9]{4}|\([0-9]{3}\)\x20?[0-9]{3}\x20[0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4})(?![().-]*+[0-9])"
SPACED = r"[0-9]{3}\x20[0-9]{3}\x20[0-9]{4}(?![().-]*+[0-9])"
#: One of these, or else digits with single spaces and marks between them, up to the last digit before a marked number.
NUMBER = (rf"{MARKED}|{SPACED}(?=\x20(?:{MARKED}|{SPACED}))"
          rf"|(?:\((?=[0-9]++\)[\x20.-]?[0-9]))?[0-9](?:(?![().-]*+\x20{MARKED})(?:\x20?[().-])*+\x20?+[0-9])*+")
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

PERSONAL_CUES = ["account", "call", "card", "cell", "contact", "fax", "iban", "mobile", "passport", "phone", "ssn", "tel", "telephone", "visa"]
OTHER_CUES = ["chapter", "figure", "id", "isbn", "issn", "no", "number", "order", "page", "pages", "table", "total", "version", "vol", "volume"]
#: Items of an array that are gathered together.
BLOCK = 100
#: Characters within which other personal data speaks for a number.
NEAR = 60
#: Probability from which a number counts as personal.
CERTAIN = 0.9


def blocks(items: Column) -> Column:
    """Cut an array into short ones. What is gathered item by item is copied each time, so it has to stay short."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")), lambda b: F.slice(items, b * BLOCK + 1, F.lit(BLOCK)))


def matches(text: Column, pattern: str, needs: str | None = None) -> Column:
    """Array of (start, end, match, before) for the leftmost non-overlapping matches, in code points.

    The text between matches gives their places; ``before`` is its last 40 characters.
    Matches with only a space between them share what stands before the first.
    """
    none = F.array().cast("array<struct<start: int, end: int, match: string, before: string>>")

    def place(found: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.array().cast("array<array<struct<start: int, end: int, match: string, before: string>>>").alias("out"))

        def add(state: Column, x: Column) -> Column:
            at = state.at + F.length(x.gap)
            end = at + F.length(x.match)
            before = F.when(x.gap == " ", state.before).otherwise(F.right(x.gap, F.lit(40))).alias("before")
            span = F.struct(at.alias("start"), end.alias("end"), x.match.alias("match"), before)
            return F.struct(end.alias("at"), before, F.concat(state.out, F.array(span)).alias("out"))

        pairs = let(F.split(text, pattern, -1), lambda between: F.transform(found, lambda m, i: F.struct(
            m.alias("match"), F.get(between, i).alias("gap"))))
        def add_block(state: Column, block: Column) -> Column:
            return F.aggregate(block, F.struct(state.at.alias("at"), state.before.alias("before"), none.alias("out")), add,
                               lambda s: F.struct(s.at.alias("at"), s.before.alias("before"), F.concat(state.out, F.array(s.out)).alias("out")))

        return F.when(F.size(found) == 0, none).otherwise(F.aggregate(let(pairs, blocks), start, add_block, lambda s: F.flatten(s.out)))

    found = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)
    return F.when(F.contains(text, F.lit(needs)), found).otherwise(none) if needs else found


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    doubled = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def passes(kind: str, match: Column) -> Column:
    n = F.length(digits(match))
    return {"email": F.lit(True), "ip": match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
            "card": F.when(n.between(13, 19), luhn(digits(match))).otherwise(False), "phone": n.between(9, 15)}[kind]


def near_any(spans: Column, start: Column, end: Column, distance: int) -> Column:
    return F.exists(spans, lambda s: (s.start < end + distance) & (start < s.end + distance))


def votes(x: Column, near: Column) -> Column:
    """What the labelers say of a number: 1 personal, -1 not, 0 no opinion."""
    cue = F.lower(F.regexp_extract(x.before, r"([A-Za-z]+)[^A-Za-z0-9]*$", 1))
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    return F.struct(
        vote(x.match.rlike(r"^\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$"),
             x.match.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}|^[0-9]{1,3}(?:[ .][0-9]{3})+$|^[0-9]+\.[0-9]+$")).alias("pattern"),
        vote(cue.isin(PERSONAL_CUES), cue.isin(OTHER_CUES)).alias("word_list"),
        vote(near, F.lit(False)).alias("company"),
    )


def shape(x: Column) -> Column:
    n = F.length(digits(x.match))
    return F.struct(n.between(9, 11).cast("int").alias("phone_length"), (n >= 13).cast("int").alias("card_length"),
                    x.match.rlike("[ ().-]").cast("int").alias("grouped"))


def with_candidates(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``base`` (kind, start, end: spans that passed their checks) and ``numbers``, what the classifier decides on.

    A NULL text has none of either. ``numbers`` covers numbers of 7 digits or more that no base span touches.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))

    def checked(kind: str) -> Column:
        passed = F.filter(matches(text, PATTERNS[kind], NEEDS.get(kind)), lambda m: passes(kind, m.match))
        return F.transform(passed, lambda m: F.struct(F.lit(kind).alias("kind"), m.start.alias("start"), m.end.alias("end")))

    def others(found: Column, base: Column) -> Column:
        usable = F.filter(found, lambda x: (F.length(digits(x.match)) >= 7) & ~near_any(base, x.start, x.end, 0))
        return F.transform(usable, lambda x: F.struct(x.start.alias("start"), x.end.alias("end"),
                                                      votes(x, near_any(base, x.start, x.end, NEAR)).alias("votes"), shape(x).alias("shape")))

    both = let(F.concat(*[checked(kind) for kind in PATTERNS]), lambda base: F.struct(base.alias("base"), others(matches(text, NUMBER), base).alias("numbers")))
    return docs.withColumn("found", both)


@dataclass(frozen=True)
class NumberModel:
    """Labeler reliabilities (the chance that a vote says "personal", for other and for personal numbers) and classifier weights."""

    reliabilities: dict[str, tuple[float, float]]
    weights: dict[str, float]

    def probability(self, x: Column) -> Column:
        total = F.lit(self.weights["bias"])
        for name, weight in self.weights.items():
            if name != "bias":
                total = total + F.lit(weight) * x[name.split(".")[0]][name.split(".")[1]]
        return 1 / (1 + F.exp(-total))


LABELERS, SHAPES = ("pattern", "word_list", "company"), ("phone_length", "card_length", "grouped")


def fit(found: DataFrame, rounds: int = 50) -> NumberModel:
    """Estimate reliabilities from all numbers that any labeler votes on, and train the classifier on the estimates.

    Labelers start out as right four times in five, with the weight of five
    votes, so a corpus with few or one-sided votes leaves them as they are.
    """
    voted = F.array_max(F.array(*[F.abs(F.col(n)) for n in LABELERS])) > 0
    cells = found.select(F.explode("found.numbers").alias("x")).select("x.votes.*", "x.shape.*").where(voted) \
        .groupBy(*LABELERS, *SHAPES).count().collect()
    trust, personal, beliefs = {name: (0.2, 0.8) for name in LABELERS}, 0.5, [0.5] * len(cells)
    for _ in range(rounds):
        for i, cell in enumerate(cells):
            odds = personal / (1 - personal)
            for name in LABELERS:
                other, own = trust[name]
                odds *= {1: own / other, 0: 1, -1: (1 - own) / (1 - other)}[cell[name]]
            beliefs[i] = odds / (1 + odds)
        masses = ([c["count"] * (1 - b) for c, b in zip(cells, beliefs)], [c["count"] * b for c, b in zip(cells, beliefs)])
        personal = (1 + sum(masses[1])) / (2 + sum(masses[0]) + sum(masses[1]))

        def share(name: str, mass: list[float], prior: float) -> float:
            votes = [(c[name], m) for c, m in zip(cells, mass) if c[name]]
            return (5 * prior + sum(m for v, m in votes if v > 0)) / (5 + sum(m for _, m in votes))

        trust = {name: (share(name, masses[0], 0.2), share(name, masses[1], 0.8)) for name in LABELERS}
    names = ["bias", *(f"votes.{n}" for n in LABELERS), *(f"shape.{n}" for n in SHAPES)]
    rows = [([1, *(c[n] for n in LABELERS), *(c[n] for n in SHAPES)], b, c["count"]) for c, b in zip(cells, beliefs)]
    weights, total = [0.0] * len(names), sum(n for *_, n in rows) or 1
    for _ in range(500):
        slopes = [0.01 * w for w in weights]
        for x, belief, n in rows:
            error = 1 / (1 + exp(-sum(w * v for w, v in zip(weights, x)))) - belief
            slopes = [s + n / total * error * v for s, v in zip(slopes, x)]
        weights = [w - s for w, s in zip(weights, slopes)]
    return NumberModel(trust, dict(zip(names, weights)))


def spans(model: NumberModel) -> Column:
    """All personal spans of a row from ``with_candidates``: base ones by kind and start, then the classifier's."""
    added = F.filter("found.numbers", lambda x: (model.probability(x) >= CERTAIN) & ((x.votes.pattern > 0) | (x.votes.word_list > 0)))
    return F.concat("found.base", F.transform(added, lambda x: F.struct(F.lit(OTHER).alias("kind"), x.start.alias("start"), x.end.alias("end"))))


def masked(text: Column, found: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; spans that overlap share one mask."""
    ordered = F.sort_array(F.transform(found, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))

    def mask_block(state: Column, block: Column) -> Column:
        """Mask the stretch of text from where the last block ended to the last end in this one."""
        def mask(stretch: Column) -> Column:
            def cut(inner: Column, s: Column) -> Column:
                fresh = F.concat(inner.out, F.substr(stretch, inner.end - state.end + 1, s.start - inner.end), F.lit("<"), s.kind, F.lit(">"))
                return F.struct(F.greatest(inner.end, s.end).alias("end"), F.when(s.start >= inner.end, fresh).otherwise(inner.out).alias("out"))

            return F.aggregate(block, F.struct(state.end.alias("end"), F.lit("").alias("out")), cut,
                               lambda s: F.struct(s.end.alias("end"), F.concat(state.out, F.array(s.out)).alias("out")))

        last = F.array_max(F.transform(block, lambda s: s.end))
        return let(F.substr(text, state.end + 1, F.greatest(last - state.end, F.lit(0))), mask)

    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("out"))
    whole = F.aggregate(let(ordered, blocks), start, mask_block, lambda s: F.concat(F.array_join(s.out, ""), F.substr(text, s.end + 1)))
    return F.when(F.size(found) > 0, whole).otherwise(text)
