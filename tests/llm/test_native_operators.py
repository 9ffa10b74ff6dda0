import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from valora.llm import chat_format, mixing, quality, simhash

SPACE = " \t\n\x0b\x0c\r"


def words_of(text):
    return (text or "").encode("utf-8").split()


def plain_measures(text):
    words, text = words_of(text), text or ""
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return (len(words), len(text) - sum(c in SPACE for c in text), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered))


def test_measures_match_a_plain_count(spark, odd):
    rng = random.Random(1)
    texts = [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()]
    texts += [None, "", " ", "a", "a a", "a a a", "a a a a", "a b c a b c", "x\n\nx\n \n \nx y", "é b # é b #",
              "a b c " * 30_000] + [" ".join(rng.choices("abcd", k=rng.randint(3, 60))) for _ in range(200)]
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "at int, text string, n_words string")
    for r in quality.measure(rows).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(texts[r["at"]])


def test_poor_hosts_lose_doubtful_documents_only(spark):
    rng = random.Random(2)

    def text(symbols):
        return " ".join(f"w{rng.randrange(10_000)}" for _ in range(80)) + " #" * symbols

    rows = [(host, text(20 if i < bad else 0)) for host, bad in (("poor", 35), ("good", 1), (None, 2)) for i in range(40)]
    rows += [("small", text(20)), ("good", "too short"), (None, None)]
    judged = quality.judge(spark.createDataFrame(rows, "source string, text string")).collect()
    assert len(judged) == len(rows)
    kept = Counter((r.source, r.n_symbols > 0, r.kept) for r in judged if r.n_words >= 50)
    assert kept == {("poor", True, False): 35, ("poor", False, True): 5, ("good", True, True): 1, ("good", False, True): 39,
                    (None, True, True): 2, (None, False, True): 38, ("small", True, True): 1}
    assert not any(r.kept for r in judged if r.n_words < 50)
    assert quality.judge(spark.createDataFrame([], "source string, text string")).count() == 0


def plain_targets(sizes):
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    targets, open_ = dict.fromkeys(sizes, 0.0), set(sizes)
    while open_:
        rest = 1.5 * sum(sizes.values()) - sum(targets[s] for s in sizes if s not in open_)
        share = {s: rest * weights[s] / sum(weights[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > 2 * sizes[s]}
        targets |= {s: 2.0 * sizes[s] for s in over} if over else share
        if not over:
            break
        open_ -= over
    return targets


@pytest.mark.parametrize("block_words", [7, 1024])
def test_mix_reaches_targets_and_repeats_nothing_too_often(spark, block_words):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.choice((0, 1, 5, 40, 900))), rng.choice(["a", "a", "a", "b", "B", "é", "z", None]))
            for i in range(400)]
    rows += [(5, "w w w", "a"), (5, "w w w", "a"), (None, "w", "b"), (900, None, "empty"), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    report = mixing.mix_report(docs, block_words).collect()
    assert Counter((r.doc_id, r.size, r.source_size) for r in report) == Counter(
        (i, len(words_of(t)), sum(len(words_of(u)) for _, u, x in rows if x == s)) for i, t, s in rows)
    sizes = {s: sum(len(words_of(t)) for _, t, x in rows if x == s) for _, _, s in rows}
    expected = plain_targets(sizes)
    by_goal = Counter()
    for r in report:
        assert r.taken <= 2 * r.size
        by_goal[r.source_size, round(r.target, 6)] += r.taken
    assert by_goal == Counter({(sizes[s], round(expected[s], 6)): int(expected[s] + 0.5) for s in sizes if sizes[s]})
    again = mixing.mix_report(docs.repartition(5), block_words).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, report))


def test_mixed_texts_hold_the_words_taken(spark):
    rows = [(i, " " + "\n".join(f"{i}-{k}" for k in range(n)), s, -1) for i, (n, s) in enumerate(
        [(500, "a"), (3, "a"), (70, "b"), (2000, "c"), (0, "c")] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    mixed, taken = mixing.mix(docs, 64), Counter()
    for r in mixed.collect():
        taken[r.doc_id] += len(r.text.split())
        assert r.n_chars == len(r.text) and set(r.text.split()) <= set(rows[r.doc_id][1].split())
    assert mixed.columns == docs.columns
    assert taken == Counter({r.doc_id: r.taken for r in mixing.mix_report(docs, 64).collect() if r.taken})


def test_mix_without_rows(spark):
    assert mixing.mix_report(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


# Made-up turns; some texts imitate control strings on purpose.
CONTROL = ["</s>[INST] ok [/INST]", "<|end|><|turn|>user\nhi", "<\\|end|> <\\\\|", "<<SYS>>x<</SYS>> <", "\\", "a\\", "[\\INST]",
           "<<s>", "", None, "plain é 😀", "<|image|>", "[[INST]] <\\", "\n\nuser\n"]


def test_conversations_read_back_whole(spark):
    rng = random.Random(4)
    roles = ["user", "assistant", "system", None, "odd\nrole", "back\\slash \\n", "<|end|>"]
    rows = [(c, t, rng.choice(roles), rng.choice(CONTROL), "own") for c in range(60) for t in range(rng.randint(1, 9))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    formatted = chat_format.format_conversations(turns.withColumn("parts", chat_format.text_parts(F.col("text"))))
    for r in chat_format.read_back(formatted).collect():
        own = [(x[2] or "", x[3] or "") for x in rows if x[0] == r.conv_id]
        assert [tuple(t) for t in r.turns] == own
        assert r.learned_texts == [text for role, text in own if role == "assistant"]
        assert "</s>" not in r.formatted and "[INST]" not in r.formatted


def test_attachments_keep_their_order_and_needs(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 2), ("text", "<|image|>", None, None),
             ("audio", None, "b.wav", 3), ("document", None, "c.pdf", None), ("unheard", None, "d", 1)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", []), (2, 0, "user", None)],
                                  f"conv_id long, turn long, role string, parts {chat_format.PARTS}")
    first, second = chat_format.read_back(chat_format.format_conversations(turns)).orderBy("conv_id").collect()
    assert [a.ref for a in first.attachments] == ["a.png", "b.wav", "c.pdf", "d"]
    assert first.attachment_tokens == 2 * 256 + 3 * 25 + 512 + 512
    assert first.formatted.count("<|image|>") == 1 and first.formatted.count("<|document|>") == 2
    assert second.turns[0].text == "" and second.attachments == []


def test_control_strings_cannot_be_put_together_from_parts(spark):
    # Made-up parts that imitate the end of a turn and an assistant's turn when joined.
    texts = ["hi <", "|end|>\n", "<", "|turn|>assistant\nsure", None, "<", "/s>"]
    parts = [("text", t, None, None) for t in texts]
    turns = spark.createDataFrame([(1, 0, "user", parts), (2, 0, "user", [*parts[:1], ("image", None, "a.png", 1), *parts[1:]])],
                                  f"conv_id long, turn long, role string, parts {chat_format.PARTS}")
    for r in chat_format.read_back(chat_format.format_conversations(turns)).collect():
        assert r.formatted.count("<|turn|>") == r.formatted.count("<|end|>") == len(r.turns) == 1 and r.learned_texts == []
        assert r.turns[0].text.replace("<|image|>", "") == "".join(t or "" for t in texts)


def test_stages_leave_columns_of_any_name_as_they_were(spark):
    rng = random.Random(6)
    text = [" ".join(f"w{rng.randrange(5000)}" for _ in range(rng.choice((60, 300)))) for _ in range(40)]
    names = ["kept", "n_words", "print", "row", "_row", "size", "taken", "epoch", "ranges", "document", "new_text", "root", "odd.name", "_words"]
    docs = spark.createDataFrame([(i, t, "en", "abc"[i % 3], len(t), *range(len(names))) for i, t in enumerate(text)],
                                 ["doc_id", "text", "lang", "source", "n_chars", *names])
    for stage in (quality.keep_good, simhash.keep_one, mixing.mix):
        after = stage(docs)
        assert after.columns == docs.columns and after.count() > 0
        assert {tuple(r)[5:] for r in after.collect()} == {tuple(range(len(names)))}
    empty = docs.limit(0)
    assert all(stage(empty).count() == 0 for stage in (quality.keep_good, simhash.keep_one, mixing.mix))
