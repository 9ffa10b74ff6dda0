import os
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from valora.llm import filter_audit, source_divergence, token_blocks

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_failures(rows):
    """Letters failed by each (doc_id, text), by the filters' definitions."""
    failed = []
    for doc_id, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
                  "E": any((t or "") == text and i < doc_id for i, t in rows)}
        failed.append({letter for letter, fails in checks.items() if fails})
    return failed


def plain_interactions(parts, failed, good, toxic):
    rows, shapley = [], Counter()
    for order in permutations("ABCDE"):
        for part in set(parts):
            mine = [(f, g, t) for p, f, g, t in zip(parts, failed, good, toxic) if p == part]
            for step, letter in enumerate(order):
                before = set(order[:step])
                gone = [x for x in mine if letter in x[0] and not x[0] & before]
                shapley[part, letter] += len(gone)
                rows.append((part, "".join(order), step + 1, sum(not f & (before | {letter}) for f, _, _ in mine), len(gone),
                             sum(letter in f and bool(f & before) for f, _, _ in mine), sum(f == {letter} for f, _, _ in mine),
                             sum(g for _, g, _ in gone), sum(t for _, _, t in gone)))
    return {(*r, shapley[r[0], r[1][r[2] - 1]]) for r in rows}


def test_filter_orders_match_a_plain_count(spark):
    rng = random.Random(1)
    texts = [None, "", "A", "# b", "x " * 300, "X " * 300] + [
        " ".join(rng.choices([f"w{k}" for k in range(size)], k=n)) + end for size, n in ((30, 220), (500, 220), (500, 20))
        for end in ("", " $", " ABCDEFGHIJ" * 9)]
    rows = [(i, rng.choice(["en", "de", None, ""]), rng.choice(texts), "own") for i in range(150)]
    rows += [rows[3], rows[3], (0, "en", rows[9][2], "own")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)] + [(4, 1, 1), (999, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, part string")
    got = filter_audit.audit(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    marks = [{i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}]
    want = plain_interactions([r[1] or "" for r in rows], plain_failures([(r[0], r[2]) for r in rows]),
                              *([r[0] in m for r in rows] for m in marks))
    assert len(got) == len(want) == 120 * 5 * 3 and {tuple(r) for r in got} == want


def test_filter_orders_without_documents_or_ids(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    schema = "doc_id long, lang string, text string"
    assert filter_audit.audit(spark.createDataFrame([], schema), labels).count() == 0
    unnamed = filter_audit.failures(spark.createDataFrame([(None, "en", "a"), (None, "en", "a"), (1, "en", "a")], schema))
    assert [r["mask"] for r in unnamed.collect()] == [1, 1, 1]


def plain_distances(docs, least_docs, top_terms):
    """Shares of every term in every source, compared one by one."""
    counts, in_docs, groups = Counter(), Counter(), set()
    for lang, source, text in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.add((lang or "", source or ""))
        counts.update((lang or "", source or "", t) for t in terms)
        in_docs.update((lang or "", t) for t in set(terms))
    rows = []
    for lang in {g for g, _ in groups}:
        kept = [t for (g, t), n in in_docs.items() if g == lang and n >= least_docs]
        sources = sorted((s for g, s in groups if g == lang), key=str.encode)

        def shares(own):
            total = sum(own.values())
            return {t: 1 + 1_000_000_000 * (own[t] + 5) // (total + 5 * len(kept)) for t in kept}

        by_source = {s: shares(Counter({t: counts[lang, s, t] for t in kept})) for s in sources}
        overall = shares(Counter({t: sum(counts[lang, s, t] for s in sources) for t in kept}))
        for s in sources:
            pairs = [(o, sum(abs(by_source[s][t] - by_source[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, by_source[s][t] - overall[t]) for t in kept if counts[lang, s, t] and by_source[s][t] > overall[t]]
            for part, found, last in (("pair", pairs, None), ("term", terms, top_terms)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                rows += [(lang, s, part, item, value, k + 1) for k, (item, value) in enumerate(found[:last])]
    return rows


@pytest.mark.parametrize("least_docs, top_terms, hand_over", [(1, 50, 10**6), (4, 3, 40)])
def test_source_distances_match_comparing_all_shares(spark, monkeypatch, least_docs, top_terms, hand_over):
    monkeypatch.setattr(source_divergence, "MAX_COUNTED", hand_over)
    monkeypatch.setattr(source_divergence, "MAX_SUMS", hand_over)
    rng = random.Random(2)
    terms = ["The", "É", "é", "日本", "a-b", "x1y", "😀", "end."] + [f"w{chr(97 + k)}" for k in range(25)]
    docs = [(rng.choice(["en", "en", "de", None]), source, " ".join(rng.choices(terms[source_k:], k=rng.choice((0, 1, 9, 60)))))
            for source_k, source in enumerate(["b", "a", "Z", None, "é", "c1", "c2", "c3"]) for _ in range(20)]
    docs += [("en", "silent", None), ("fr", "x", "rare"), ("fr", "y", ""), docs[0], docs[0], ("en", "long", "Many words " * 150_000)]
    rows = spark.createDataFrame([(*d, 7) for d in docs], "lang string, source string, text string, share int").repartition(3)
    got = [tuple(r) for r in source_divergence.audit(rows, least_docs, top_terms).collect()]
    assert sorted(got) == sorted(plain_distances(docs, least_docs, top_terms))


def test_source_distances_without_documents(spark):
    assert source_divergence.audit(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_shared_paths_are_compared_once():
    tree = source_divergence.CountTree()
    a, b, c = ("a", 1, 50, 10), ("b", 2, 70, 20), ("c", 9, 90, 1)
    for path, rows in (([a], 4), ([a, b], 3), ([a, b, c], 2), ([b, c], 1)):
        tree.insert(path, rows)

    def both(x, y):
        return abs(x[2] - y[2]) - abs(x[2] - y[3]) - abs(x[3] - y[2]) + abs(x[3] - y[3])

    assert dict(((x, y), n) for x, y, n in tree.finish()) == {("b", "a"): 5 * both(a, b), ("c", "a"): 2 * both(a, c), ("c", "b"): 3 * both(b, c)}


@pytest.mark.parametrize("n", [0, 1, 5, 64, 1000, 4097])
def test_blocks_decode_whole_and_in_part(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.zipf(1.3, n), 40_000).astype(np.uint32)
    table = token_blocks.Table.of_counts(np.bincount(ids, minlength=3) + (np.arange(max(3, ids.max(initial=0) + 1)) < 2))
    assert table.freq.sum() == 1 << token_blocks.SCALE_BITS
    block, token_at = token_blocks.encode_block(ids, table, lanes=16, every=4), table.token_at()
    for first, last in ((0, None), (n // 3, n // 2), (n, n), (0, 1)):
        part = token_blocks.decode_block(block, n, table, token_at, first, last, every=4)
        assert part.tolist() == ids[first:last].tolist()
    if n > 500:
        assert block.code.nbytes + block.states.nbytes < 4 * n
        block.code = ~block.code
        with pytest.raises(ValueError):
            token_blocks.decode_block(block, n, table, token_at, every=4)


def test_one_token_alone_and_very_uneven_counts():
    for counts in ([0, 9], [10**12] + [1] * 60_000, [1] * 200_000):
        table = token_blocks.Table.of_counts(np.array(counts))
        assert table.freq.sum() == 1 << token_blocks.SCALE_BITS and all((table.freq > 0) == (np.array(counts) > 0))
    ids = np.ones(5000, np.uint32)
    table = token_blocks.Table.of_counts(np.array([0, 9]))
    assert (token_blocks.decode_block(token_blocks.encode_block(ids, table), 5000, table, table.token_at()) == 1).all()


def test_written_token_ids_read_back_in_order(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(token_blocks, "CHUNK", 5000)
    with open(VOCABULARY, encoding="utf-8") as file:
        tokenizer_json = file.read()
    reference = Tokenizer.from_str(tokenizer_json)
    reference.encode_special_tokens = True
    texts = [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()]
    texts += [None, "", " ", "<|endoftext|> is plain text", "it's 12\n\n  é 日本 😀" * 2000, "x" * 9000]
    rows = [(7 * i % 2003, t, "own") for i, t in enumerate(texts)] + [(5, "same id", "own"), (5, "same id", "own"), (None, "no id", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    token_blocks.write(docs, f"{tmp_path}/blocks", tokenizer_json, block_ids=20_000)
    read = sorted(token_blocks.read(spark, f"{tmp_path}/blocks").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in read] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    start, own = 0, Counter((i, zlib.crc32(np.array([*reference.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()))
                            for i, t, _ in rows)
    for r in read:
        assert r.start == start
        start += len(r.ids) // 4
    assert Counter((r.doc_id, zlib.crc32(r.ids)) for r in read) == own


def test_no_token_ids(spark, tmp_path):
    with open(VOCABULARY, encoding="utf-8") as file:
        token_blocks.write(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/none", file.read())
    assert token_blocks.read(spark, f"{tmp_path}/none").count() == 0


def test_word_by_word_ids_equal_whole_texts():
    tokenizer, rng = Tokenizer.from_file(VOCABULARY), random.Random(3)
    memo = token_blocks.WordMemo(tokenizer, "<u4", most=500)
    signs = ["a", "Zé", "1", "²", "½", "'s", "'", "_", "-", ".", " ", "  ", "\n", "\t", "\xa0", "\x1c", "ǅ", "ж", "字", "\u3000", "“", "e\u0301", "😀"]
    for latin in (18, len(signs)):
        for _ in range(4000):
            text = "".join(rng.choices(signs[:latin - 1], k=rng.randint(0, 14)))
            assert np.frombuffer(memo.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
