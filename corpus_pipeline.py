"""From raw documents to encoded training text, in five stages.

Each stage reads what the one before it kept. ``run`` writes every stage's result to the
shared working folder, so a lost executor or a failed stage costs that stage
only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import benchmark_overlap, personal_data, piece_codec, quality_rules, simhash
from paddock.llm.common import materialize, read_table, tokenizer_file


def whole_rows(docs: DataFrame, *needed: str) -> DataFrame:
    """The rows as one column ``row`` beside the columns that a stage needs, so that no column's name can clash with the stage's own."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).select("row", *[F.col(f"row.{c}").alias(c) for c in needed])


def keep_usual_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, mostly repetition, or unusual for their language and source.

    NULL and empty texts are too short. NULL languages and sources form groups of their own.
    """
    measured = materialize(quality_rules.measured(whole_rows(docs, "lang", "source"), "row.text"), "measured")
    return quality_rules.judged(measured, ["lang", "source"]).where("kept").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id.

    Texts without words, NULL ones among them, are near-duplicates of each other. Of rows that share an id, one stays.
    """
    rows = whole_rows(docs, "doc_id", "text").withColumn("row_hash", F.xxhash64("row"))
    groups = simhash.near_duplicates(rows, shingle=4, distance=4, carried=["row_hash"])
    first = groups.where("doc_id <=> component_id").select("component", F.col("doc_id").alias("first_id"), F.col("row_hash").alias("first_hash"))
    same = (F.col("row_hash") == F.col("first_hash")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    # Rows can share an id, or be repeated whole; one of them stays.
    return rows.join(first.distinct(), same).dropDuplicates(["component"]).select("row.*")


def drop_benchmark_overlap(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item; those without words stay."""
    found = benchmark_overlap.find_matches(whole_rows(docs, "text"), read_table(spark, folder, "benchmark"), window=10, id_column="row")
    return found.where("size(matches) = 0").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind; a NULL text stays NULL."""
    found = materialize(personal_data.with_candidates(whole_rows(docs), "row.text"), "candidates")
    text = personal_data.masked(F.col("row.text"), personal_data.spans(personal_data.fit(found)))
    rows = found.select("row", text.alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return rows.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts into pieces: one row per document with its ids and the text they decode to; NULL counts as empty."""
    return piece_codec.encode_and_decode(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_usual_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_overlap),
    ("personal data", mask_personal_data),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
