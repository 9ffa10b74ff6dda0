"""Text column expressions: accent folding, name normalisation, ids, lexicons.

Everything here builds a ``Column`` from built-in Spark SQL functions, so it
runs inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fold_map() -> tuple[str, str]:
    """Single-character ASCII folds for Latin letters and marks, built by rule.

    Every code point from U+0080 to U+024F whose compatibility decomposition
    keeps exactly one ASCII letter or digit maps to that character
    ('ã' -> 'a', 'Ç' -> 'C', 'ª' -> 'a', '²' -> '2').
    """
    src, dst = [], []
    for cp in range(0x80, 0x250):
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFKD", ch) if c.isascii() and c.isalnum())
        if len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


FOLD_FROM, FOLD_TO = _fold_map()

# Characters Python's str.strip() treats as white space besides ASCII ones.
_EDGE_WS = r"[\s\p{Z}\x1c-\x1f\x85]"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_accents(c: str | Column) -> Column:
    """Replace accented Latin letters by their ASCII base letter; ß -> ss.

    Letters written as a base letter and combining marks lose the marks.
    """
    plain = F.replace(F.translate(col_of(c), FOLD_FROM, FOLD_TO), F.lit("ß"), F.lit("ss"))
    return F.regexp_replace(plain, r"\p{M}", "")


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines, NBSP)."""
    return F.regexp_replace(col_of(c), rf"^{_EDGE_WS}+|{_EDGE_WS}+$", "")


def fold_name(c: str | Column) -> Column:
    """FOLD: lower case, edge white space removed, accents folded ('' stays '')."""
    return fold_accents(strip_ws(F.lower(col_of(c))))


def property_id(*cols: str | Column) -> Column:
    """Listing id: md5 hex of the non-null parts joined, lower-cased, trimmed,
    stripped of every space and comma, accents folded."""
    joined = F.concat_ws("", *[col_of(c) for c in cols])
    text = strip_ws(F.lower(joined))
    text = F.replace(F.replace(text, F.lit(" "), F.lit("")), F.lit(","), F.lit(""))
    return F.md5(fold_accents(text))


def first_lexicon_match(text: str | Column, names: Sequence[str]) -> Column:
    """First name, in list order, that occurs inside ``text`` (folded, lower
    case); null when none does or the text is null."""
    if not names:
        return F.lit(None).cast("string")
    arr = F.array(*[F.lit(n) for n in names])
    # The text is folded once and bound as a lambda argument, not repeated
    # inside the per-name test.
    folded = F.array(fold_accents(F.lower(col_of(text))))
    hits = F.transform(folded, lambda t: F.try_element_at(F.filter(arr, lambda w: F.instr(t, w) > 0), F.lit(1)))
    return F.try_element_at(hits, F.lit(1))


def title_runs(c: str | Column) -> Column:
    """Capitalise the first letter of every run of letters, lower the rest
    ('rua são joão, 12a' -> 'Rua São João, 12A')."""
    low = F.lower(col_of(c))
    parts = F.split(low, r"(?<=[^\p{L}])(?=\p{L})")
    caps = F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.array_join(caps, "")


def none_text(c: str | Column) -> Column:
    """Text of a value, with a null printed as 'None'."""
    return F.coalesce(col_of(c).cast("string"), F.lit("None"))


def shortest_decimal_text(c: str | Column) -> Column:
    """Double as the shortest decimal text with at least one fractional digit,
    never in exponent form ('350000.0', '1234.56', '12000000.0')."""
    dec = col_of(c).cast("decimal(38,10)").cast("string")
    trimmed = F.regexp_replace(dec, r"0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def null_token_to_null(c: str | Column, token: str = "<NA>") -> Column:
    return F.nullif(col_of(c), F.lit(token))


# Characters backslash-escaped for the messaging markup, in the order applied;
# the backslash comes last, so escapes made earlier are doubled.
MARKDOWN_SPECIALS = ["_", "*", "[", "]", "(", ")", "~", "`", ">", "#", "+", "-", "=", "|", "{", "}", ".", "!", "\\"]


def escape_markdown(c: str | Column) -> Column:
    out = col_of(c).cast("string")
    for ch in MARKDOWN_SPECIALS:
        out = F.replace(out, F.lit(ch), F.lit("\\" + ch))
    return out


def feature_name(c: str | Column) -> Column:
    """'dist_' + name with non letter/digit/space characters removed, spaces
    turned into '_', lower-cased (accented letters kept)."""
    kept = F.regexp_replace(col_of(c), r"[^\p{L}\p{N}\s]", "")
    return F.concat(F.lit("dist_"), F.lower(F.regexp_replace(kept, " ", "_")))


def in_order(values: Iterable[str], c: str | Column) -> Column:
    """Position of a value within a fixed list (for 'first source wins' orders)."""
    expr = None
    for i, v in enumerate(values):
        cond = col_of(c) == F.lit(v)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(list(values))))
