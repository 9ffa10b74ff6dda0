import gc
import hashlib
import os
import random
import re

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from valora.llm import byte_bpe, license_scan, license_wordings, pii, token_count, toxicity

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

ODD = ["", " ", "  a", "a  ", "\n\n", "it's WE'LL x", "日本語 テスト 😀😀x", "▁a▁", "a" * 3000, "́e", "<s> </s><0x0A>",
       "1234567 8.9", "é" * 5, "\r\n\t x", "ab" * 500 + " " * 300 + "!?" * 200]


def documents(spark, folder, name="documents"):
    return [r.text for r in spark.read.parquet(f"{folder}/{name}.parquet").select("text").collect()]


def test_bpe_ids_equal_the_reference_tokenizer_and_decode(spark, odd):
    with open(RANKS, "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*documents(spark, odd), *ODD, None]
    encode, decode = byte_bpe.encoder(RANKS), byte_bpe.decoder(RANKS)
    ids = spark.createDataFrame([*enumerate(texts)], "at int, text string").withColumn("ids", encode(F.col("text")))
    both = ids.withColumn("back", decode("ids")).withColumn("both", byte_bpe.round_trip(RANKS)(F.col("text")))
    for row in both.collect():
        assert (row.both.ids, row.both.decoded) == (row.ids, row.back)
        assert np.frombuffer(row.ids, "<u4").tolist() == reference.encode_ordinary(texts[row.at] or "")
        assert row.back == (texts[row.at] or "")


def test_transducer_equals_plain_merging_on_random_bytes():
    with open(RANKS, "rb") as file:
        machine = byte_bpe.Transducer(byte_bpe.parse_ranks(file.read()))
    rng = random.Random(5)
    tokens = [t for t in machine.ranks if len(t) < 9]
    for _ in range(3000):
        piece = b"".join(rng.choices(tokens, k=rng.randint(1, 6)))
        assert machine.encode(piece) == [machine.ranks[t] for t in machine.merge(piece)]


def test_dropped_states_are_freed_without_the_collector():
    with open(RANKS, "rb") as file:
        machine = byte_bpe.Transducer(byte_bpe.parse_ranks(file.read()), max_states=500)
    rng = random.Random(9)
    gc.collect()
    gc.disable()
    try:
        for _ in range(5000):
            piece = bytes(rng.choices(b"abcdefgh", k=12))
            assert machine.encode(piece) == [machine.ranks[t] for t in machine.merge(piece)]
        alive = [x for x in gc.get_objects() if type(x) is byte_bpe.State]
        assert len(alive) < 600
    finally:
        gc.enable()


def test_stream_decoding_joins_split_characters():
    assert "".join(byte_bpe.decode_stream([0, 1, 2, 0], {0: b"\xe2\x82", 1: b"\xac", 2: b"x"}, chunk=1)) == "€x�"


def test_token_counts_equal_the_reference_tokenizer(spark, odd):
    vocabulary = token_count.read_vocabulary(PIECES)
    reference = Tokenizer(models.Unigram(vocabulary, 0, True))
    reference.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always")
    texts = [*documents(spark, odd), *ODD, None]
    rows = spark.createDataFrame([*enumerate(texts)], "at int, text string").select(
        "at", token_count.token_count(F.col("text"), vocabulary).alias("n")).collect()
    assert all(r.n == len(reference.encode(texts[r.at] or "", add_special_tokens=False).ids) for r in rows)


def test_unknown_characters_without_byte_pieces_count_once_a_run():
    vocabulary = [("<unk>", 0.0), ("▁", -2.0), ("a", -1.0), ("▁a", -3.0), ("aa", -2.0)]
    reference = Tokenizer(models.Unigram(vocabulary, 0, False))
    reference.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always")
    counter = token_count.PieceCounter(vocabulary)
    for text in ("a", "aaa", "zzazz", "z z", "aaaaaz"):
        assert counter.count(text) == len(reference.encode(text).ids)


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def luhn(digits):
        return sum(int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(digits[::-1])) % 10 == 0

    checks = {"email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
              "card": lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d),
              "phone": lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15}
    return sorted((m.start(), k, m.end()) for k, (kind, pattern) in enumerate(PATTERNS.items())
                  for m in re.finditer(pattern, text) if checks[kind](m[0]))


# Made-up addresses and numbers; the card and account numbers are published test values.
PERSONAL = ["mail a@b.c_d@e.f or x@@y.z, @q.r a@b a@b..c é@b.co", "1.2.3.4.5.6.7.8 300.1.1.1 001.2.3.4 1.2.3",
            "4111 1111-1111 1111, 4111111111111112 4111  1111 1111 1111", "+1 (555) 010-9999. +12 +1 2345678-",
            "bank GB82 WEST 1234 5698 7654 32 but GB83 WEST 1234 5698 7654 32", "ssn 123-45-6789", "123-45-6789",
            "+4111111111111111@1.2.3.4"]


def test_base_spans_equal_the_plain_patterns(spark, odd):
    rng = random.Random(6)
    noise = ["".join(rng.choices("a1 .@-+()é4", k=80)) for _ in range(3000)]
    for text in [*filter(None, documents(spark, odd)), *PERSONAL, *noise]:
        found = [(s, pii.KINDS.index(k), e) for s, e, k, _ in pii.spans(text) if k in pii.CERTAIN]
        assert found == plain_spans(text)


def test_long_runs_take_linear_time_and_checks_and_context_decide():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 100_000, "+1" + " " * 300_000, "a@" * 100_000):
        pii.spans(text)
    kinds = [[k for _, _, k, _ in pii.spans(t) if k not in pii.CERTAIN] for t in PERSONAL]
    assert kinds == [[], [], [], [], ["iban"], ["national_id"], [], []]


def test_accounts_end_before_short_words_that_follow():
    # Published example accounts in made-up sentences; XX is no country and its number is made up to pass.
    spanish, polish, unlisted = "ES91 2100 0418 4502 0005 1332", "PL61 1090 1014 0000 0712 1981 2874", "XX83 1234 5678 9012 3456"
    for account in (spanish, spanish.replace(" ", ""), polish, unlisted):
        for after in ("", ",", " BIC CAIXESBB", " EUR 50", " BIC", " 2024", " CODES", f" {polish}"):
            text = f"IBAN {account}{after}"
            assert (5, 5 + len(account), "iban") in [s[:3] for s in pii.spans(text)], text
    assert [s[:2] for s in pii.spans(f"REF AB12 3456 7890 {spanish} {polish} EUR")] == [(19, 48), (49, 83)]
    text = f"to {spanish} BIC X"
    assert pii.redact(text, pii.spans(text)) == "to [IBAN] BIC X"


def test_national_ids_have_context_on_both_sides_and_in_lists():
    # Made-up numbers and names.
    rows = [f"{100 + k}-45-{6000 + k}" for k in range(30)]
    people = [f"{row}; Ana Example; 1 Long Example Street, Exampletown; born 1970" for row in rows]
    far = " and so on" * 30
    for text, n in (("123-45-6789 (SSN)", 1), ("ssn\n" + "\n".join(rows), 30), ("\n".join(rows) + "\nall SSN", 30),
                    ("ssn; name\n" + "\n".join(people), 30), ("\n".join(rows), 0),
                    (f"ssn 123-45-6789{far} 123-45-6780", 1), ("123-45-6789" + far + "ssn", 0)):
        assert [s[2] for s in pii.spans(text)].count("national_id") == n, text


def test_redaction_and_null_texts(spark):
    rows = spark.createDataFrame([("mail é a@b.co now",), (None,), ("",)], "text string")
    found = rows.select(pii.redacted(F.col("text")).alias("t"), F.size(pii.find_spans(F.col("text"))).alias("n")).collect()
    assert [tuple(r) for r in found] == [("mail é [EMAIL] now", 1), (None, 0), ("", 0)]


def test_severity_follows_held_out_labels(spark):
    rng = random.Random(7)
    words, bad = [f"word{k}" for k in range(3000)], ["awful", "vile", "rotten"]

    def text(grade):
        own = rng.choices(words, k=rng.randint(20, 400))
        return " ".join(own + rng.choices(bad, k=0 if grade == 0 else 3))

    grades = [int(rng.random() < 0.15) for _ in range(1600)]
    rows = [(i, text(g), 1, g, "own") for i, g in enumerate(grades)]
    docs = spark.createDataFrame(rows + [(-1, None, None, None, None), (-2, "", None, None, None)],
                                 "doc_id long, text string, quality int, toxic int, grade string")
    labels = docs.where("doc_id < 800").select("doc_id", "quality", "toxic")
    model = toxicity.train(docs.select("doc_id", "text", "grade"), toxicity.severity_grades(labels))
    assert (np.diff(model.thresholds) >= 0).all()
    scored = docs.select("doc_id", toxicity.severity(F.col("text"), model).alias("s")).collect()
    right = [(r.s.p_toxic >= 0.4) == bool(grades[r.doc_id]) for r in scored if r.doc_id >= 800]
    assert sum(right) >= 0.97 * len(right) and all(r.s.expected < 0.4 for r in scored if r.doc_id < 0)


def test_severity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = toxicity.train(docs, toxicity.severity_grades(none))
    assert docs.select(toxicity.severity(F.col("text"), model).alias("s")).first().s.expected < 0.5


def test_notices_are_found_in_any_place_and_with_few_changes(spark):
    rng = random.Random(8)
    filler = [" ".join(rng.choices([f"w{k}" for k in range(500)], k=n)) for n in (0, 3, 50, 2000)]
    rows = []
    for name, notice in license_scan.NOTICES.items():
        for k, before in enumerate(filler):
            words = notice.upper().split() if k == 1 else notice.split()
            if len(words) > 30:
                words[-2] = "changed"
            rows.append((len(rows), f"{before}\n{' '.join(words)}.\n{filler[2]}", name))
    rows += [(900, None, None), (901, "", None), (902, "Licensed under", None), (903, filler[3], None)]
    found = license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string, license string")).collect()
    pairs = {(r.doc_id, r.license) for r in found}
    assert {(i, name) for i, _, name in rows if name} <= pairs
    headers = {"Apache-2.0 header": "Apache-2.0", "GPL-3.0 header": "GPL-3.0"}
    by_row = {i: name for i, _, name in rows}
    assert all(by_row[i] and found_name in (by_row[i], headers.get(by_row[i])) for i, found_name in pairs)


def test_usual_wordings_name_their_licence_only(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General "
           "Public License as published by the Free Software Foundation; either version {} of the License, or (at your "
           "option) any later version.")
    cases = [("Licensed under the MIT License", "MIT"), ("This project is distributed under the MIT license.", "MIT"),
             (gnu.format("", 2), "GPL-2.0"), (gnu.format("", 3), "GPL-3.0 header"), (gnu.format("Lesser ", "2.1"), "LGPL-2.1"),
             (gnu.format("Affero ", 3), "AGPL-3.0"), ("made available under the Mozilla Public License 2.0", "MPL-2.0"),
             ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0"),
             ("Released under the ISC License", "ISC"), ("terms: under the Eclipse Public License v2.0", "EPL-2.0"),
             ("Text is available under the Creative Commons Attribution-ShareAlike 4.0 License", "CC-BY-SA-4.0"),
             ("see https://creativecommons.org/publicdomain/zero/1.0/", "CC0-1.0"), ("shared under CC BY 4.0", "CC-BY-4.0"),
             ("SPDX-License-Identifier: Apache-2.0", "Apache-2.0"), ("the terms of the contract are under review", None)]
    cases += [(text, name) for name, text in license_wordings.PASSAGES]
    rows = [(i, f"some words before {text} and some after") for i, (text, _) in enumerate(cases)]
    found = license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (_, name) in enumerate(cases) if name]


def test_digest_of_ids_is_little_endian():
    with open(RANKS, "rb") as file:
        coder = byte_bpe.Encoder(byte_bpe.parse_ranks(file.read()))
    ids = np.frombuffer(coder.encode("ab cd"), "<u4").tolist()
    assert hashlib.sha256(coder.encode("ab cd")).digest() == hashlib.sha256(
        b"".join(i.to_bytes(4, "little") for i in ids)).digest()


def test_both_ways_to_split_texts_agree():
    """Every character of the basic plane between a letter, a digit and blanks, split by ranges and by properties."""
    around = "".join(f"a{chr(c)}1{chr(c)}  {chr(c)}'ll" for c in range(0x10000) if not 0xD800 <= c < 0xE000)
    assert (byte_bpe.basic_pattern(byte_bpe.SPLIT_PATTERN).findall(around)
            == regex.findall(byte_bpe.SPLIT_PATTERN, around))
