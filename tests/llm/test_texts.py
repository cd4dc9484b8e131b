"""Operators on single texts against the tokenizer libraries and plain Python, over texts made up for the tests."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import benchmark_overlap, personal_data, piece_codec, quality_rules, repeated_phrases, token_store, wordpiece_counts
from paddock.llm.common import tokenizer_file
from paddock.session import run_folder

SCHEMA = "doc_id bigint, text string, ids string"


@pytest.fixture(scope="module")
def texts():
    """Random mixtures of letters, marks, blanks and numbers, with empty, blank, missing, repeated and very long texts."""
    random.seed(5)
    parts = ["a", "the ", "ing", " ", "\n", "\t", "É", "É", "漢", "🙂", "İ,", "\x00", "▁", "it's", ". ", "b.c", "@x.y", "+1 415 555 0100", "255", "|"]
    mixed = ["".join(random.choices(parts, k=random.randint(1, 40))) for _ in range(300)]
    return [*mixed, None, "", "   ", "\n", mixed[0], mixed[0], "word " * 20_000, "x" * 50_000, "<|endoftext|> a"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The third column has the name of an output column.
    return spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_pieces_match_the_library(spark, docs, texts):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=tokenizer_file("piece_bpe_32k.model"))
    got = {r.doc_id: r for r in piece_codec.encode_and_decode(docs, tokenizer_file("piece_bpe_32k.model")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = [*library.encode(text or ""), library.eos_id()]
        assert (got[i].ids, got[i].decoded) == (ids, library.decode(ids))


def test_piece_counts_match_the_library():
    from tokenizers import Tokenizer, models

    starting, continuing = ["a", "ab", "abc", "b", "un", "x"], ["b", "bc", "cd", "d", "able", "ab", "a"]
    vocabulary = {p: i for i, p in enumerate(["[UNK]", *starting, *("##" + c for c in continuing)])}
    library = Tokenizer(models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6))
    counter = wordpiece_counts.PieceCounter(starting, continuing)
    random.seed(6)
    for word in ["", "unable", "a" * 1000, *("".join(random.choices("abcdunlex", k=random.randint(1, 9))) for _ in range(5000))]:
        assert counter.count(word) == len(library.encode(word).ids), word


def test_piece_counts_of_documents(docs, texts):
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in wordpiece_counts.count_pieces(docs, ["word"], []).collect()}
    assert got[texts.index("word " * 20_000)] == (20_000, 20_000)
    assert got[texts.index(None)] == got[texts.index("")] == (0, 0)


def test_token_table_round_trip(spark, docs, texts):
    from tokenizers import Tokenizer

    vocabulary, path = tokenizer_file("word_bpe_49k.json"), run_folder(spark, "tokens")
    token_store.write_tokens(docs, path, vocabulary, end_id=1)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_store.read_documents(spark, path).collect()}
    library, ids = Tokenizer.from_str(vocabulary.decode()), []
    for i, text in enumerate(texts):
        own = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert got[i] == (len(ids), len(own), zlib.crc32(np.array(own, "<u4").tobytes())), text
        ids += own
    asked = [0, 7, len(ids) // 2, len(ids) - 1]
    positions = spark.createDataFrame([(p,) for p in [*asked, len(ids), -1]], "position bigint")
    assert {tuple(r) for r in token_store.tokens_at(spark, path, positions).collect()} == {(p, ids[p]) for p in asked}


def test_codes_are_addressed_directly():
    random.seed(7)
    ids = np.array(random.choices([0, 5, 255, 256, 70_000, 2**32 - 1], k=3000), np.uint32)
    packed, places = token_store.pack(ids), np.array([2999, 0, 512, 511, 1024])
    assert (token_store.unpack(places, *packed) == ids[places]).all()
    assert (token_store.unpack_all(len(ids), *packed[:2]) == ids).all()


PERSONAL = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind, match):
    digits = [int(d) for d in match if d.isdigit()] if kind != "email" else []
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_matches_plain_patterns(spark):
    # Invented addresses and numbers, glued together in every order.
    random.seed(8)
    parts = ["a", "b.c", "@", "@x.y", "_", "+1", "1", "22", "333", "255", "256", "0255", ".", "-", " ", "(", ")", "4111 1111 1111 1111", "é", "🙂"]
    texts = ["".join(random.choices(parts, k=random.randint(1, 40))) for _ in range(2000)] + [None, "", "1 " * 40_000, "a" * 50_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in personal_data.with_candidates(rows).collect():
        want = [(k, m.start(), m.end()) for k, p in PERSONAL.items() for m in re.finditer(p, row.text or "") if passes(k, m.group())]
        assert [tuple(s) for s in row.found.base] == want, row.text


def test_labelers_and_classifier_find_national_numbers(spark):
    # Invented numbers: half stand after a word that says what they are and have a telephone's shape.
    texts = [f"phone 415-555-{i:04d} please" for i in range(50)] + [f"order 415555{i:04d} shipped" for i in range(50)] + ["write to a@b.example"]
    found = personal_data.with_candidates(spark.createDataFrame([(t,) for t in texts], "text string"))
    model = personal_data.fit(found)
    masked = [r[0] for r in found.select(personal_data.masked(F.col("text"), personal_data.spans(model))).collect()]
    assert Counter(masked) == Counter({"phone <number> please": 50, "write to <email>": 1, **{t: 1 for t in texts[50:100]}})
    assert personal_data.fit(found.limit(0)).weights


def test_numbers_in_a_row_and_before_a_full_stop(spark):
    # Invented numbers.
    usual = [f"phone 415-555-{i:04d} please" for i in range(50)] + [f"order 415555{i:04d} shipped" for i in range(50)]
    want = {"ask 415-555-0100 415-555-0101 today": "ask <number> <number> today", "It is 415-555-0100.": "It is <number>.",
            "ask (415-555-0100) or (415) 555-0101.": "ask (<number>) or <number>.", "ask 415 555 0100 415 555 0101.": "ask <number> <number>.",
            "in 2019. 415-555-0100": "in 2019. <number>", "account 1234567890 1234567890.": "account <number>.", "phone 030 1234567.": "phone <number>.",
            "order 4155550100 4155550101.": "order 4155550100 4155550101.", "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16": "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16"}
    found = personal_data.with_candidates(spark.createDataFrame([(t,) for t in [*usual, *want]], "text string")).cache()
    masked = found.select("text", personal_data.masked(F.col("text"), personal_data.spans(personal_data.fit(found))).alias("masked"))
    assert {r.text: r.masked for r in masked.collect() if r.text in want} == want
    found.unpersist()


def test_measures_match_plain_counts(docs, texts):
    got = {r.doc_id: r.measures for r in quality_rules.measured(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        grams = Counter(zip(words, words[1:], words[2:]))
        again = {j for i, g in enumerate(zip(words, words[1:], words[2:])) if grams[g] > 1 for j in (i, i + 1, i + 2)}
        assert tuple(got[i]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                                 len(again), len(lines))


def test_thresholds_follow_the_group(spark):
    # Invented sources: "web" is plain but for a few texts full of bars; every text of "tables" has as many.
    words = " ".join(f"w{i}" for i in range(60))
    rows = [(i, words if i % 20 else words.replace(" ", " | "), "en", "web") for i in range(300)]
    rows += [(300 + i, words.replace(" ", " | "), None, "tables") for i in range(200)] + [(500, None, "en", "web")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    measured = quality_rules.measured(docs)
    kept = {r.doc_id for r in quality_rules.judged(measured, ["lang", "source"]).where("kept").collect()}
    assert kept == {i for i in range(300) if i % 20} | set(range(300, 500))
    assert quality_rules.judged(measured.limit(0), ["lang", "source"]).count() == 0


def test_junk_is_found_however_rare_or_common(spark):
    # Invented sources: one text in a thousand is full of symbols in "rare", three in ten are in "common".
    words = [f"w{i}" for i in range(60)]
    text = lambda junk, i: ("$$$ " if junk else " ").join(words) + " |" * (i % 3)
    rows = [(i, text(i % 1000 == 7, i), "en", "rare") for i in range(2000)] + [(2000 + i, text(i % 10 < 3, i), "en", "common") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.judged(quality_rules.measured(docs), ["lang", "source"]).where("kept").collect()}
    assert kept == {i for i, t, *_ in rows if "$" not in t}


def test_each_measure_can_reject_a_text(spark):
    # Invented texts: plain ones, and one each with many symbols, with a short line repeated between others, and with encoded data for words.
    words = [f"w{i}" for i in range(60)]
    odd = {"symbol_share": " | ".join(words), "repeated_line_share": "\nmore\n".join(" ".join(words[i:i + 5]) for i in range(0, 60, 5)),
           "word_length": " ".join(w * 12 for w in words)}
    docs = spark.createDataFrame([*((" ".join(words[i % 5:]), "en", "web") for i in range(200)), *((t, "en", "web") for t in odd.values())],
                                 "text string, lang string, source string")
    measured = quality_rules.measured(docs)
    limits = quality_rules.thresholds(measured, ["lang", "source"]).first()
    over = {r.text: {m for m in quality_rules.MEASURES if r[m] > limits[m]} for r in measured.select("text", *quality_rules.shares()).collect()}
    assert {t: m for t, m in over.items() if m} == {t: {m} for m, t in odd.items()} and set(odd) == set(quality_rules.MEASURES)
    dropped = quality_rules.judged(measured, ["lang", "source"]).where("NOT kept AND NOT base_failed").collect()
    assert {r.text for r in dropped} == set(odd.values())


def test_matches_with_test_items(spark):
    # Invented items: one of twelve words, one of three, one without words.
    item = " ".join(f"i{k}" for k in range(12))
    items = spark.createDataFrame([(1, item), (2, "short, Item! here"), (3, "..."), (4, None)], "item_id bigint, text string")
    docs = [(0, f"x {item.upper()} y"), (1, " ".join(item.split()[1:11])), (2, " ".join(item.split()[:9])), (3, "SHORT item here short item"), (4, None), (5, "")]
    found = benchmark_overlap.find_matches(spark.createDataFrame(docs, "doc_id bigint, text string"), items, window=10)
    got = {r.doc_id: (r.n_words, [tuple(m) for m in r.matches]) for r in found.collect()}
    assert got == {0: (14, [("1", 0, 1, 12)]), 1: (10, [("1", 1, 0, 10)]), 2: (9, []), 3: (5, [("2", 0, 0, 3)]), 4: (0, []), 5: (0, [])}
    assert benchmark_overlap.find_matches(spark.createDataFrame(docs, "doc_id bigint, text string"), items.limit(0), 10).where("size(matches) > 0").isEmpty()


def test_search_in_blocks_finds_the_same(spark, monkeypatch):
    random.seed(9)
    word = lambda: random.choice("abc")
    docs = spark.createDataFrame([(i, " ".join(word() for _ in range(50))) for i in range(40)], "doc_id bigint, text string")
    items = spark.createDataFrame([(i, " ".join(word() for _ in range(8))) for i in range(30)], "item_id bigint, text string")
    run = lambda: {r.doc_id: (r.n_words, sorted(map(tuple, r.matches))) for r in benchmark_overlap.find_matches(docs, items, 5).collect()}
    whole = run()
    monkeypatch.setattr(benchmark_overlap, "BLOCK_BYTES", 100)
    assert run() == whole and any(m for _, m in whole.values())


def test_matches_cover_what_brute_force_finds(spark):
    # Texts over few words, so that passages stand several times in items and in documents; some items are shorter than a window.
    random.seed(12)
    texts = lambda n, most: [" ".join(random.choices("abc", k=random.randint(0, most))) for _ in range(n)]
    items, docs, window = dict(enumerate(texts(25, 20))), [*texts(40, 60), None, "", "a " * 70, "a, B! c? " * 20], 6
    found = benchmark_overlap.find_matches(spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string"),
                                           spark.createDataFrame(list(items.items()), "item_id bigint, text string"), window)
    rows = found.withColumn("n_hit", benchmark_overlap.covered_words(F.col("matches"))).collect()
    assert len(rows) == len(docs)
    for row in rows:
        words = [w.decode() for w in benchmark_overlap.words_of(docs[row.doc_id] or "")]
        hit, holding = set(), set()
        for name, text in items.items():
            item = text.split()
            width = min(window, len(item))
            sequences = {tuple(item[i:i + width]) for i in range(len(item) - width + 1)} if item else set()
            starts = [i for i in range(len(words) - width + 1) if tuple(words[i:i + width]) in sequences]
            hit.update(k for i in starts for k in range(i, i + width))
            holding.update([str(name)] if starts else [])
        assert (row.n_words, row.n_hit, {m.item_id for m in row.matches}) == (len(words), len(hit), holding)
        for m in row.matches:
            assert words[m.doc_word:m.doc_word + m.n_words] == items[int(m.item_id)].split()[m.item_word:m.item_word + m.n_words]


def test_a_repetitive_text_against_a_repetitive_item(spark):
    docs = spark.createDataFrame([(1, "again and " * 100_000)], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "and again " * 10_000)], "item_id bigint, text string")
    row = benchmark_overlap.find_matches(docs, items, 10).select("n_words", benchmark_overlap.covered_words(F.col("matches")).alias("n_hit")).first()
    assert tuple(row) == (200_000, 200_000)


def test_repeated_passages_match_brute_force(spark):
    # Texts over few words, so passages recur within and across them.
    random.seed(10)
    passage = [random.choice("abcdefgh") for _ in range(40)]
    texts = [" ".join([*random.choices("abcdefgh", k=random.randint(0, 60)), *passage[:random.randint(0, 40)], *random.choices("abcd", k=9)]) for _ in range(60)]
    texts += [texts[0], texts[0], None, " ", "z " * 500]
    window, words = 9, [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_phrases.remove_repeats(docs, window).collect()}
    for i, w in enumerate(words):
        gone = {k for j in range(len(w) - window + 1) if seen[tuple(w[j:j + window])] > 1 for k in range(j, j + window)}
        assert got[i] == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert repeated_phrases.remove_repeats(docs.limit(0), window).count() == 0


def test_a_phrase_in_most_texts_is_never_held_whole(spark, monkeypatch):
    # One phrase stands in every text, mostly with other words around it; some of these recur too.
    random.seed(11)
    phrase, around = "the same eight words stand in every text".split(), lambda: [f"w{random.randint(0, 9**6)}" for _ in range(6)]
    pairs = [(around(), around()) for _ in range(150)]
    texts = [" ".join([*before, *phrase, *after]) for before, after in [*pairs, *((pairs[i][0], around()) for i in range(50))]]
    window, words, search = 10, [t.split() for t in texts], repeated_phrases.recurring_spans

    def limited(contexts, window):
        if len(contexts) > 40:
            raise MemoryError(f"{len(contexts)} contexts in one shard")
        return search(contexts, window)

    monkeypatch.setattr(repeated_phrases, "recurring_spans", limited)
    monkeypatch.setattr(repeated_phrases, "SHARD_WORDS", 400)
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.kept for r in repeated_phrases.remove_repeats(docs, window).collect()}
    for i, w in enumerate(words):
        gone = {k for j in range(len(w) - window + 1) if seen[tuple(w[j:j + window])] > 1 for k in range(j, j + window)}
        assert got[i] == " ".join(x for k, x in enumerate(w) if k not in gone)


def test_personal_data_in_a_long_text_of_numbers(spark):
    # A million characters of made-up numbers, more than are gathered together.
    mails, text = "ann@example.org or +1 555 0100 200, ", "12345678, " * 100_000
    docs = spark.createDataFrame([(mails * 500,), (text,), (mails * 99 + "x",), (mails * 100,), (mails * 101,)], "text string")
    found = personal_data.with_candidates(docs)
    rows = found.select("text", F.size("found.base").alias("n"), F.size("found.numbers").alias("others"),
                        personal_data.masked(F.col("text"), F.col("found.base")).alias("masked")).collect()
    assert [r.n for r in rows] == [1000, 0, 198, 200, 202] and rows[1].others == 100_000
    assert all(r.masked == r.text.replace("ann@example.org", "<email>").replace("+1 555 0100 200", "<phone>") for r in rows)
