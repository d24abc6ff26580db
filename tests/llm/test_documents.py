"""Operators on documents against plain restatements, over small made-up rows and the test tables."""

from __future__ import annotations

import hashlib
import pickle
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from cropcast.llm import queries
from cropcast.llm.byte_bpe import REMEMBERED_WORDS, WORDS, BpeCodec, ByteBpe, PerfectHash, read_ranks
from cropcast.llm.language_id import ROW, CrossParser, learn_languages, symbols
from cropcast.llm.near_duplicates import drop_near_duplicates
from cropcast.llm.packing import pack_documents
from cropcast.llm.quality_classifier import QualityModel, learn_quality
from cropcast.llm.quality_rules import RULES, policy_ablation, quality_ledger
from cropcast.llm.secret_scan import BASE62, find_secrets
from cropcast.plans.tables import read_table

ODD_TEXTS = [None, "", " \t\n", "a", "\x00\x1f\u2028", "é😀 \ufeff" * 3, "a b c d e " * 4000, "x" * 30_000, "same", "same"]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, very long and repeated texts, null and repeated ids, and columns named like results."""
    rows = [(None if i == 3 else min(i, 8), text, 1, "k", "x") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, start int, kind string, spans string")


def texts_of(spark, folder):
    return {row.doc_id: row.text or "" for row in read_table(spark, folder, "documents").select("doc_id", "text").collect()}


def base_spans(text):
    assign = re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
    )
    found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_secrets_equal_a_plain_search(spark, sf_medium):
    texts = texts_of(spark, sf_medium)
    rows = queries.document_secrets(spark, sf_medium).collect()
    assert len(rows) == len(texts)
    assert sum(row.n_hex for row in rows) > 0
    for row in rows:
        assert row.base_sha256 == hashlib.sha256(base_spans(texts[row.doc_id]).encode()).hexdigest()


def test_secrets_in_odd_and_made_up_texts(spark, odd):
    assert find_secrets(odd).count() == len(ODD_TEXTS)
    # All credentials below are made up for this test.
    body = "A1b2C3d4E5" * 3
    value, check = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        check = BASE62[digit] + check
    texts = [
        f"İ SECRETTOKEN: '{'q' * 12}' token = short ghp_{body}{check}",
        f"ghp_{body}000000",
        "AKIA" + "B" * 14 + " AKIA123",
        "-----BEGIN RSA PRIVATE KEY-----",
    ]
    rows = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [[span.kind for span in row.spans] for row in rows] == [["assign", "checksummed"], [], ["access"], ["private_key"]]
    assert texts[0][rows[0].spans[0].start :].startswith("TOKEN: 'qqq")


def test_tokens_equal_tiktoken_and_decode_to_the_text(spark, sf_medium, odd):
    path = queries.tokenizer_file("byte_bpe_50k.tiktoken")
    ranks = {token: rank for rank, token in enumerate(read_ranks(path))}
    plain = tiktoken.Encoding("plain", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
    codec = BpeCodec(spark, path)
    for table in (read_table(spark, sf_medium, "documents"), odd):
        ids = table.select("text", codec.encode(F.col("text")).alias("ids"))
        for text, ids, decoded in ids.select("text", "ids", codec.decode(F.col("ids"))).collect():
            assert ids == plain.encode_ordinary(text or "")
            assert bytes(decoded).decode() == (text or "")


def test_perfect_hash_is_minimal():
    keys = [str(n).encode() for n in range(5000)]
    found = PerfectHash(keys)
    assert [found.find(key) for key in keys] == list(range(5000))
    assert found.size == len(keys)


def test_packing_places_every_token_once(spark, sf_medium, odd):
    path = queries.tokenizer_file("byte_bpe_50k.json")
    codec = BpeCodec(spark, queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    for table in (read_table(spark, sf_medium, "documents"), odd.where("doc_id < 8")):
        expected = {row[0]: [*row[1], 0] for row in table.select("doc_id", codec.encode(F.col("text"))).collect()}
        rows = pack_documents(table, path).collect()
        pieces, sequences = {}, {}
        for row in rows:
            pieces.setdefault(row.doc_id, []).append((row.start, np.frombuffer(row.ids, "<u4").tolist()))
            sequences.setdefault((row.sequence_id, row.context_size), []).append((row.offset, row.length))
            assert row.doc_tokens == len(expected[row.doc_id])
        assert {doc: [i for _, ids in sorted(parts) for i in ids] for doc, parts in pieces.items()} == expected
        for (_, size), parts in sequences.items():
            assert sorted(parts) == [(sum(n for _, n in sorted(parts)[:k]), sorted(parts)[k][1]) for k in range(len(parts))]
            assert sum(n for _, n in parts) <= size
        padding = sum(size - sum(n for _, n in parts) for (_, size), parts in sequences.items())
        assert padding < 1024 * pack_documents(table, path).rdd.getNumPartitions()


def test_packing_keeps_special_tokens_and_takes_empty_tables(spark):
    path = queries.tokenizer_file("byte_bpe_50k.json")
    one = spark.createDataFrame([("a", "x<|endoftext|>")], "name string, content string")
    assert np.frombuffer(pack_documents(one, path, "name", "content").first().ids, "<u4").tolist()[1:] == [50256, 0]
    assert pack_documents(one.limit(0), path, "name", "content").count() == 0


def plain_figures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    figures = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
    return (*figures, len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_quality_rules_equal_a_plain_count(spark, sf_medium):
    texts = texts_of(spark, sf_medium)
    rows = queries.document_rules(spark, sf_medium)
    for row in rows.collect():
        found = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed)
        assert found == plain_figures(texts[row.doc_id])
    judged = rows.join(read_table(spark, sf_medium, "labels"), "doc_id").where("n_words >= 10")
    kept = judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    assert dict(kept)[1] > 0.98
    assert dict(kept)[0] < 0.1


def test_quality_ledger_on_odd_texts_and_ablation(spark, odd):
    ledger = quality_ledger(odd)
    for row, text in zip(ledger.select("measured").collect(), ODD_TEXTS, strict=True):
        assert (row.measured.n_words, row.measured.n_repeat_words) == (plain_figures(text or "")[0], plain_figures(text or "")[4])
    failures = [row.failures for row in ledger.select("failures").collect()]
    ablation = {row.rule: (row.failed, row.only_this) for row in policy_ablation(ledger, "v1").collect()}
    assert ablation == {
        rule: (sum(f >> k & 1 for f in failures), sum(f == 1 << k for f in failures)) for k, rule in enumerate(RULES)
    }
    assert policy_ablation(ledger.limit(0), "base").count() == 2


def test_language_is_right_on_held_out_documents(spark, sf_medium, odd):
    guessed = queries.document_languages(spark, sf_medium).where("held_out")
    truth = read_table(spark, sf_medium, "documents").select("doc_id", "lang")
    right = guessed.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    model = learn_languages(read_table(spark, sf_medium, "documents"))
    rows = [row[0] for row in odd.select(model.predict(F.col("text"))).collect()]
    assert [row.lang_pred == "und" for row in rows] == [True, True, True, False, True, False, False, False, False, False]
    assert all(0 <= row.score <= 1 for row in rows)
    nothing = learn_languages(read_table(spark, sf_medium, "documents").limit(0))
    assert odd.select(nothing.predict(F.col("text"))["lang_pred"]).distinct().collect() == [("und",)]


def test_phrases_equal_a_plain_cross_parse():
    """Twenty made-up languages, four of them with 3,000 letters, fit in 100 MB."""
    rng = random.Random(11)
    many = [chr(point) for point in range(0x4E00, 0x4E00 + 3000)]

    def prose(letters, words):
        return " ".join("".join(rng.choices(letters, k=rng.randrange(1, 7))) for _ in range(words))

    alphabets = [many if n < 4 else rng.sample("abcdefghijklmnopqrstuvwxyzäöüßéèñ", 12) for n in range(20)]
    texts = {f"l{n:02}": [prose(letters, 150) for _ in range(50)] for n, letters in enumerate(alphabets)}
    parser = CrossParser(texts)
    assert len(pickle.dumps(parser)) < 100_000_000
    asked = [prose(letters, 120) for letters in alphabets[2:7]] + ["", "Ωω, abc", texts["l05"][7]]
    sequences = [symbols(text, parser.numbers()) for text in asked]
    found = parser.phrases(sequences)
    for k, language in enumerate(parser.languages):
        learned = "\0".join("".join(map(chr, symbols(text, parser.numbers()))) for text in texts[language])
        for sequence, phrases in zip(sequences, found[:, k], strict=True):
            expected = 0
            for start in range(0, max(1, len(sequence)), ROW):
                expected, phrase = expected + 1, ""
                for symbol in map(chr, sequence[start : start + ROW]):
                    if phrase + symbol in learned:
                        phrase += symbol
                    else:
                        expected, phrase = expected + 1, symbol if symbol in learned else ""
            assert phrases == expected


def test_languages_are_learned_beyond_shared_beginnings_and_small_ids(spark):
    """Every text begins alike, and those with small ids end there; the two languages are made up."""
    rng = random.Random(3)

    def prose(letters):
        return " ".join("".join(rng.choices(letters, k=rng.randrange(2, 9))) for _ in range(100))

    beginning = prose("abcdefgh")
    own = {"aa": "ijklmnop", "bb": "ijklqrst"}
    rows = [(n, f"{beginning} {prose(own[lang])}" if n >= 100 else beginning, lang) for n in range(200) for lang in own]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    unseen = spark.createDataFrame([(lang, prose(own[lang])) for lang in own for _ in range(10)], "lang string, text string")
    assert unseen.where(model.predict(F.col("text"))["lang_pred"] != F.col("lang")).count() == 0


def test_quality_score_is_right_on_held_out_documents(spark, sf_medium, odd):
    scored = queries.document_quality(spark, sf_medium).where("held_out")
    labels = read_table(spark, sf_medium, "labels")
    right = scored.join(labels, "doc_id").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0]
    assert right > 0.93
    texts = [text for _, text in sorted(texts_of(spark, sf_medium).items())]
    weights = learn_quality(read_table(spark, sf_medium, "documents"), labels)
    scores = []
    for order, batch in ((texts, 10_000), (texts[::-1], 7)):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        rows = spark.createDataFrame([(text,) for text in order], "text string")
        scores.append(dict(rows.select("text", QualityModel(rows, weights).score(F.col("text"))).collect()))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert scores[0] == scores[1]
    weights = learn_quality(odd, labels.limit(0))
    assert [row[0] for row in odd.select(QualityModel(odd, weights).score(F.col("text"))).collect()] == [0.5] * len(ODD_TEXTS)


def test_near_duplicates_equal_brute_force(spark):
    """Families of edited texts, whose members differ by one to nine words."""
    rng = random.Random(5)
    words = [f"w{n}" for n in range(3000)]
    texts = []
    for family in range(12):
        base = rng.choices(words, k=rng.choice([3, 60, 150]))
        for _ in range(rng.choice([1, 4, 40])):
            copy = list(base)
            for _ in range(rng.randrange(10) if len(base) > 5 else 0):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", None, "  ", texts[0]]
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    found = queries.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string, class_id string"))

    def shingles(text):
        parts = (text or "").split()
        return {tuple(parts[i : i + 5]) for i in range(max(1, len(parts) - 4))} if parts else set()

    sets, label = [shingles(text) for text in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and len(a & b) >= 0.8 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    assert dict(found.collect()) == dict(enumerate(label))


def test_near_duplicates_that_repeat_a_passage(spark):
    """Pairs of a text and its copy with one word changed, which also repeats a passage 20 times."""
    rng = random.Random(7)
    rows = []
    for pair in range(60):
        base = [f"p{pair}w{n}" for n in range(200)]
        copy = list(base)
        copy[rng.randrange(5, 130)] = "changed"
        rows += [(2 * pair, " ".join(base)), (2 * pair + 1, " ".join(copy + copy[140:] * 19))]
    found = queries.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert dict(found.collect()) == {doc: doc - doc % 2 for doc, _ in rows}


def test_near_duplicates_of_texts_that_share_an_id(spark):
    """Two unrelated texts with the id 1, and a near copy of each."""
    one, other = " ".join(f"a{n}" for n in range(100)), " ".join(f"b{n}" for n in range(100))
    rows = [(1, one), (1, other), (2, f"{one} end"), (3, f"{other} end"), (1, one)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(queries.near_duplicate_classes(table).collect()) == [(1, 1), (1, 1), (1, 1), (2, 1), (3, 1)]
    assert sorted(drop_near_duplicates(table).collect()) == [(1, one), (1, other)]


def test_near_duplicate_recall_on_pairs_above_the_threshold(spark):
    """Of pairs with a similarity of 0.8 to 0.85, half of which repeat passages, nine in ten and more are found."""
    rng = random.Random(2)
    rows = []
    for pair in range(400):
        base = [f"p{pair}w{n}" for n in range(304)]
        copy = list(base)
        for at in rng.sample(range(5, 295, 10), rng.choice([5, 6])):
            copy[at] = "changed"
        copy += copy[200:] * rng.choice([0, 0, 3, 9])
        rows += [(2 * pair, " ".join(base)), (2 * pair + 1, " ".join(copy))]
    found = queries.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("doc_id % 2 = 1 and class_id = doc_id - 1").count() >= 0.98 * 400


def test_the_tokenizer_remembers_a_bounded_number_of_words():
    vocabulary = ByteBpe([bytes([byte]) for byte in range(256)])
    text = " ".join(map(str, range(REMEMBERED_WORDS + 1000)))
    ids = vocabulary.words.encode(text)
    assert len(ids) == 4 * len(text) and len(vocabulary.words.words) <= REMEMBERED_WORDS <= 400_000
