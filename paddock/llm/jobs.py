"""The corpus operators applied to the tables of a corpus folder.

Each job takes ``(spark, folder)`` and returns one row per document, page,
conversation or vector, or several where it ranks or projects. Long results (ids, texts) are reduced to counts and digests that
two runs, or two systems, can be compared by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import benchmark_overlap, chat_format, embedding_groups, lexical_search, personal_data, piece_codec, quality_rules, repeated_phrases, simhash, token_store, web_archive, whitening, wordpiece_counts
from paddock.llm.common import materialize, read_table, tokenizer_file
from paddock.session import run_folder


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into pieces and back."""
    coded = piece_codec.encode_and_decode(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        digest(F.concat_ws(" ", F.col("ids").cast("array<string>"))).alias("ids_sha256"),
                        digest(F.col("decoded")).alias("decoded_sha256"))


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words and greedy word pieces of every document."""
    starting, continuing = wordpiece_counts.pieces_of_model(tokenizer_file("piece_bpe_32k.model"))
    return wordpiece_counts.count_pieces(read_table(spark, folder, "documents"), starting, continuing)


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to a directly addressable table and describe what is read back."""
    path = run_folder(spark, "tokens")
    token_store.write_tokens(read_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_store.read_documents(spark, path)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose fingerprints over four-word shingles differ in at most four bits."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find the words of every document that lie in ten-word windows of benchmark items."""
    found = benchmark_overlap.find_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window=10)
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m.item_id)))
    n_hit = benchmark_overlap.covered_words(F.col("matches"))
    longest = F.coalesce(F.array_max(F.transform("matches", lambda m: m.n_words)), F.lit(0))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
                        digest(F.concat_ws(",", items)).alias("items_sha256"), (F.size("matches") > 0).alias("contaminated"),
                        longest.alias("longest_match"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages of 35 words or more that recur in the corpus out of every document."""
    left = repeated_phrases.remove_repeats(read_table(spark, folder, "documents"), window=35)
    return left.select("doc_id", "n_words", "n_removed", digest(F.col("kept")).alias("kept_sha256"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations of plain text turns, read them back and describe what was read."""
    turns = conversations.select("conv_id", "turn", "role", chat_format.text_part(F.col("text")).alias("parts"))
    read = chat_format.read_conversations(chat_format.format_conversations(turns))
    trained = F.array_join("trained", "")
    text = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), digest(text).alias("turns_sha256"),
                       F.length(trained).cast("bigint").alias("loss_chars"), digest(trained).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives and describe the records that are read back."""
    path = run_folder(spark, "archive")
    web_archive.write_archive(read_table(spark, folder, "pages"), path)
    page = lambda record_id: F.split(record_id, ":")[2].try_cast("bigint")
    records = web_archive.read_archive(spark, path).select(
        "record_id", "record_type", "refers_to", "payload_digest", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("digest"))
    records = materialize(records, "records")
    # A revisit has the size of the payload that it refers to.
    held = records.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("held_bytes")).distinct()
    return records.join(held, "refers_to", "left").select(
        page(F.col("record_id")).alias("page_id"), F.coalesce("payload_bytes", "held_bytes").alias("payload_bytes"),
        F.coalesce("digest", "payload_digest").alias("payload_digest"), "record_type", page(F.col("refers_to")).alias("refers_to"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and keep those that are usual for their language and source."""
    measured = quality_rules.measured(read_table(spark, folder, "documents")).select("doc_id", "lang", "source", "measures")
    rows = quality_rules.judged(materialize(measured, "measures"), ["lang", "source"])
    return rows.select("doc_id", *[f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                       "base_failed", "kept")


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find the personal data of every document."""
    found = personal_data.with_candidates(read_table(spark, folder, "documents")).select("doc_id", "found")
    found = materialize(found, "personal")
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))
    count = lambda kind: F.size(F.filter("found.base", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in personal_data.PATTERNS], digest(listed(F.col("found.base"))).alias("base_sha256"),
                        listed(personal_data.spans(personal_data.fit(found))).alias("spans"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group the embeddings of each label that have a cosine of 0.93 or more."""
    return embedding_groups.near_duplicates(read_table(spark, folder, "embeddings"), threshold=0.93)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, by their words."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), top=50)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 16 main components, scaled to unit variance."""
    return whitening.whiten(read_table(spark, folder, "embeddings"), components=16).withColumn("deviation", F.col("deviation").try_cast("bigint"))
