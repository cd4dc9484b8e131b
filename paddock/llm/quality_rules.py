"""Quality rules whose thresholds follow the corpus.

Texts in one language or from one source can look odd by the standards of
another: a table-heavy source has many bars, verse repeats its lines. Instead
of one cutoff for all, the spread of each measure is sketched per language and
source. The sketches are of fixed size and merge, so each task summarises its
own rows and a source that holds a third of the corpus costs no more than
others. A document is rejected if a measure lies far above the usual range of
its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import let, materialize

BLANKS = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANKS))


def repeated_words(words: Column) -> Column:
    """Number of words in three-word windows that occur more than once in the text."""
    grams = F.when(F.size(words) < 3, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))

    def count(grams: Column) -> Column:
        placed = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("at"))))
        twice = let(placed, lambda p: F.filter(p, lambda x, i: (x.gram == F.get(p, i - 1).gram) | (x.gram == F.get(p, i + 1).gram)))
        places = F.sort_array(F.transform(twice, lambda x: x.at))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
        covered = F.aggregate(places, start, lambda s, at: F.struct((at + 3).alias("end"), (s.total + at + 3 - F.greatest(s.end, at)).alias("total")),
                              lambda s: s.total)
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(covered)

    return let(grams, count)


def measured(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``measures``, a struct of counts over the whole text (NULL counts as empty)."""
    text = F.coalesce(F.col(text_column), F.lit(""))

    def counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        n_lines = let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again")))
        return let(n_lines, lambda x: F.struct(
            F.size(words).cast("bigint").alias("n_words"), F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"), x.again.cast("bigint").alias("n_dup_lines"),
            repeated_words(words).cast("bigint").alias("n_repeat_words"), x.n.cast("bigint").alias("n_lines")))

    return docs.withColumn("measures", let(words_of(text), counts))


#: Measures by name: counted part, whole, and how far above the median of its group a text may lie in any case.
MEASURES = {
    "symbol_share": ("n_symbols", "word_chars", 0.05),
    "repeated_line_share": ("n_dup_lines", "n_lines", 0.4),
    "word_length": ("word_chars", "n_words", 5.0),
}
#: The usual spread of a group is the distance from its median to this quantile, which stays among usual texts while a third are junk.
SPREAD_RANK = 0.65
#: Spreads above the median at which a text is unusual: more than four standard deviations of a normal distribution.
SPREADS = 12
SKETCH_SIZE = 800
#: Documents that a wider group counts for in the thresholds of a narrower one, whose own documents count for the rest.
WIDER_DOCUMENTS = 100
#: Rows of thresholds that are sent to every task; more are joined by key.
BROADCAST_ROWS = 50_000


def shares() -> list[Column]:
    return [F.coalesce(F.try_divide(f"measures.{part}", f"measures.{whole}"), F.lit(0.0)).alias(name)
            for name, (part, whole, _) in MEASURES.items()]


def upper_limit(sketch: Column, least: float) -> Column:
    """Median plus a multiple of the usual spread, or plus ``least`` where the texts hardly differ.

    Only the middle of the distribution counts, so the limit is the same
    whether unusual texts are very rare or a third of the group.
    """
    middle = F.kll_sketch_get_quantile_double(sketch, F.array(F.lit(0.5), F.lit(SPREAD_RANK)))
    return let(middle, lambda q: q[0] + F.greatest(F.lit(least), SPREADS * (q[1] - q[0])))


def thresholds(measured_docs: DataFrame, keys: list[str]) -> DataFrame:
    """One row per combination of ``keys`` with the threshold of every measure.

    Sketches are built per group and merged upwards, by the first key and over
    the whole corpus. A group's threshold is the mean of its own and the wider
    one's, weighted by documents, so small groups lean on the wider ones and
    the threshold changes smoothly as a group grows.
    """
    usable = measured_docs.where(~base_failed()).select(*keys, *shares())
    sketches = materialize(usable.groupBy(*keys).agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(m, SKETCH_SIZE).alias(m) for m in MEASURES]),
                           "sketches")
    merged = [F.kll_merge_agg_double(m, SKETCH_SIZE).alias(f"{m}_wide") for m in MEASURES]
    first = sketches.groupBy(F.col(keys[0]).alias("first_key")).agg(F.sum("n").alias("n_wide"), *merged)
    whole = sketches.agg(*[m.alias(f"{name}_whole") for m, name in zip(merged, MEASURES)])
    joined = sketches.join(first, F.col(keys[0]).eqNullSafe(F.col("first_key"))).crossJoin(F.broadcast(whole))

    def blended(m: str, least: float) -> Column:
        own, wide, whole = (upper_limit(F.col(c), least) for c in (m, f"{m}_wide", f"{m}_whole"))
        lean = lambda limit, n, wider: (F.col(n) * limit + WIDER_DOCUMENTS * wider) / (F.col(n) + WIDER_DOCUMENTS)
        return lean(own, "n", lean(wide, "n_wide", whole))

    return joined.select(*keys, *[blended(m, least).alias(m) for m, (_, _, least) in MEASURES.items()])


def base_failed() -> Column:
    """Too short to judge, or mostly repetition."""
    return (F.col("measures.n_words") < 50) | (100 * F.col("measures.n_repeat_words") > 50 * F.col("measures.n_words"))


def judged(measured_docs: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents that ``measured`` has measured.

    The input is read twice, so pass a written table. NULL keys form groups
    of their own; an empty table gives an empty result.
    """
    names = [f"_{k}_of_limits" for k in keys]
    limits = materialize(thresholds(measured_docs, keys).toDF(*names, *[f"_{m}_limit" for m in MEASURES]), "thresholds")
    if limits.count() <= BROADCAST_ROWS:
        limits = F.broadcast(limits)
    same = [F.col(k).eqNullSafe(F.col(n)) for k, n in zip(keys, names)]
    unusual = F.lit(False)
    for share, m in zip(shares(), MEASURES):
        unusual = unusual | F.coalesce(share > F.col(f"_{m}_limit"), F.lit(False))
    judged = measured_docs.join(limits, same, "left")
    return judged.select(*[F.col(c) for c in measured_docs.columns], base_failed().alias("base_failed"), (~base_failed() & ~unusual).alias("kept"))
