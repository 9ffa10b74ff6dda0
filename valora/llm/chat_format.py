"""Conversations as training texts: marked turns, ordered attachments, and a mask of what the model learns.

A turn's content is a list of typed parts.  Texts are escaped so that no
control string in them can pass for a mark; image, audio and document parts
become placeholders, whose references and token needs are recorded in order.
``read_back`` recovers roles and texts from the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

TURN, END = "<|turn|>", "<|end|>"

#: Tokens that a unit of each attachment takes: an image tile, a second of sound, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 512}

PARTS = "array<struct<type:string,text:string,ref:string,units:int>>"

# Control strings of this and other common templates: <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST], [/INST].
AFTER_ANGLE, AFTER_BRACKET = r"(?:\||/?s>|</?SYS>>)", r"/?INST\]"


def escape(text: Column) -> Column:
    """Puts one more backslash behind the first character of each control string, escaped ones included."""
    return F.regexp_replace(text, rf"(<(?=\\*{AFTER_ANGLE})|\[(?=\\*{AFTER_BRACKET}))", r"$1\\")


def unescape(text: Column) -> Column:
    """Takes away the backslash that ``escape`` put in."""
    return F.regexp_replace(text, rf"(<(?=\\+{AFTER_ANGLE})|\[(?=\\+{AFTER_BRACKET}))\\", "$1")


def _escape_role(role: Column) -> Column:
    """A role fits on one line: backslash and line end become ``\\s`` and ``\\n``."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def text_parts(text: Column) -> Column:
    """Content with one text part, for tables that hold plain text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("int").alias("units"))).cast(PARTS)


def _visit(part: Column) -> Column:
    """A part in the formatted text: escaped text, or the placeholder of its type (unknown types: document)."""
    placeholder = F.when(part["type"].isin("image", "audio"), F.concat(F.lit("<|"), part["type"], F.lit("|>")))
    return F.when(part["type"] == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(
        F.coalesce(placeholder, F.lit("<|document|>")))


def _joined(parts: Column) -> Column:
    """Parts with neighbouring texts as one, so that no control string can be put together from pieces."""
    empty = F.array().cast(PARTS)

    def add(done: Column, part: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        both = F.struct(part["type"].alias("type"), F.concat(F.coalesce(last["text"], F.lit("")), F.coalesce(part["text"], F.lit(""))).alias("text"),
                        part["ref"].alias("ref"), part["units"].alias("units"))
        follows = (F.size(done) > 0) & (last["type"] == "text") & (part["type"] == "text")
        return F.when(follows, F.concat(F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))), F.array(both))).otherwise(
            F.concat(done, F.array(part))).cast(PARTS)

    return F.when(F.size(parts) > 1, F.aggregate(parts, empty, add)).otherwise(parts)


def _needs(part: Column) -> Column:
    each = F.when(part["type"] == "image", UNIT_TOKENS["image"]).when(
        part["type"] == "audio", UNIT_TOKENS["audio"]).otherwise(UNIT_TOKENS["document"])
    return F.struct(part["type"].alias("type"), part["ref"].alias("ref"),
                    (F.greatest(F.coalesce(part["units"], F.lit(1)), F.lit(0)) * each).alias("tokens"))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted``, ``learned``, ``attachments`` and ``attachment_tokens``.

    ``turns`` has conv_id, turn, role and ``parts``.  ``learned`` lists the
    spans that count for the loss, the content of each turn of
    ``learned_role``: number of the turn from 0, and start and length in code
    points from the turn's mark on.  ``attachments`` has type, reference and
    expanded tokens in the order of the placeholders.

    A conversation is one text, so its turns meet in one row.  Defined cases:
    null roles and texts are empty; turns with equal or null numbers are
    ordered by role and content, null numbers first; repeated rows are turns
    each; a null conv_id is one conversation; extra columns are ignored.
    """
    role = _escape_role(F.coalesce("role", F.lit("")))
    head = F.concat(F.lit(TURN), role, F.lit("\n"))
    visited = turns.withColumn("parts", _joined(F.coalesce("parts", F.array().cast(PARTS)))).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), head.alias("head"),
        F.array_join(F.transform("parts", _visit), "").alias("body"),
        F.transform(F.filter("parts", lambda p: p["type"] != "text"), _needs).alias("files"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    placed = visited.select("conv_id", F.struct(
        F.row_number().over(order).alias("at"), F.concat("head", "body", F.lit(END)).alias("piece"),
        (F.col("role") == learned_role).alias("learned"), F.length("head").alias("start"),
        F.length("body").alias("length"), "files").alias("turn"))
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    files = F.flatten("turns.files")
    return whole.select(
        "conv_id", F.array_join("turns.piece", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(
            (t["at"] - 1).alias("turn"), t["start"].alias("start"), t["length"].alias("length"))).alias("learned"),
        files.alias("attachments"),
        F.aggregate(files, F.lit(0).cast("long"), lambda total, f: total + f["tokens"]).alias("attachment_tokens"))


def read_back(conversations: DataFrame) -> DataFrame:
    """Adds what ``formatted`` and ``learned`` say: ``turns`` (role and text of each) and ``learned_texts``.

    Texts are unescaped; placeholders of attachments stay in them.
    """
    def turn(piece: Column) -> Column:
        plain = F.substring(piece, F.lit(len(TURN) + 1), F.length(piece) - len(TURN) - len(END))
        role = F.substring_index(plain, "\n", 1)
        text = F.substring(plain, F.length(role) + 2, F.length(plain))
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    cut = conversations.withColumn("_pieces", F.split("formatted", r"(?<=<\|end\|>)(?=<\|turn\|>)"))
    return cut.withColumns({
        "turns": F.transform("_pieces", turn),
        "learned_texts": F.transform("learned", lambda span: unescape(
            F.substring(F.get("_pieces", span["turn"]), span["start"] + 1, span["length"])))}).drop("_pieces")
