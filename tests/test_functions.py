import hashlib
import unicodedata

from pyspark.sql import functions as F

from valora.functions import finance, text


def _fold_py(s):
    return "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))


def test_fold_name_and_property_id(spark):
    rows = [("  Água Verde\t",), ("\nCENTRO ",), ("",), (None,), ("São João",), ("Mercês  Altas",)]
    df = spark.createDataFrame(rows, "b string")
    got = df.select(text.fold_name("b").alias("f"), text.property_id("b").alias("i")).collect()
    for (raw,), r in zip(rows, got):
        if raw is None:
            assert r.f is None
            assert r.i == hashlib.md5(b"").hexdigest()
            continue
        assert r.f == _fold_py(raw.strip().lower())
        key = _fold_py(raw.lower().strip().replace(" ", "").replace(",", ""))
        assert r.i == hashlib.md5(key.encode()).hexdigest()
    assert hashlib.md5(b"").hexdigest() == "d41d8cd98f00b204e9800998ecf8427e"


def test_lexicon_first_in_list_order(spark):
    names = ["vila nova", "vila nova do sul", "centro"]
    df = spark.createDataFrame([("Vila Nova do Sul, Vila Serena",), ("Centro Cívico",), ("nada",), (None,)], "t string")
    got = [r[0] for r in df.select(text.first_lexicon_match("t", names)).collect()]
    assert got == ["vila nova", "centro", None, None]


def test_title_runs_and_decimal_text(spark):
    df = spark.createDataFrame([("rua são joão, 12a", 350000.0), ("AV. D'ÁGUA", 12000000.0), ("x", 1234.56)],
                               "s string, p double")
    got = df.select(text.title_runs("s"), text.shortest_decimal_text("p")).collect()
    assert [tuple(r) for r in got] == [("Rua São João, 12A", "350000.0"), ("Av. D'Água", "12000000.0"),
                                       ("X", "1234.56")]


def test_markdown_escape_doubles_earlier_escapes(spark):
    df = spark.createDataFrame([("a_b.c!",)], "s string")
    assert df.select(text.escape_markdown("s")).first()[0] == "a\\\\_b\\\\.c\\\\!"


def test_roi_formula(spark):
    p, v = 300000.0, 500000.0
    inv = 1.105 * p + 5300
    s = 1.145 ** (10 / 12) - 1
    want = 100 * (v - inv - 0.06 * v - inv * s) / inv
    df = spark.createDataFrame([(p, v)], "p double, v double")
    got = df.select(finance.adjusted_roi(F.col("p"), F.col("v"))).first()[0]
    assert abs(got - want) < 1e-9


def test_combining_marks_fold_like_composed_letters(spark):
    composed, split = "São João Ção", "Sa\u0303o Joa\u0303o C\u0327a\u0303o"
    a, b = spark.createDataFrame([(composed,), (split,)], "t string").select(
        text.fold_name("t").alias("name"), text.property_id("t").alias("id")).collect()
    assert a == b and a.name == "sao joao cao"
