"""Adverts of the same property: links by id or by address, area and a close price, joined into groups."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valora.functions.text import fold_name
from valora.operators.components import connected_components

#: Two prices are close if this many times their difference is at most the higher one.
CLOSE = 20
#: Prices are placed in steps somewhat wider than close prices can lie apart.
STEP = -math.log(1 - 1.2 / CLOSE)


def _number(name: str) -> Column:
    return F.when(~F.isnan(name), F.col(name))


def _folded(register: DataFrame) -> DataFrame:
    """Adverts with a street: folded address (null: missing), area and price (NaN: null)."""
    address = {c: F.nullif(fold_name(c), F.lit("")) for c in ("rua", "bairro", "cidade")}
    return (register.select("source", "id", "rua", "bairro", "cidade", _number("tamanho").alias("tamanho"), _number("preco").alias("preco"))
            .withColumns(address).where(F.col("rua").isNotNull()))


def advert_links(register: DataFrame) -> DataFrame:
    """Pairs of ids ``a`` and ``b`` that connect all adverts of one street, area and close price.

    Neighbourhood and city must be equal or missing in one of the two.  Not all
    pairs are made: in order of price, an advert is linked with the nearest
    ones before and after it among those it fits, which connects the same
    groups.  Work is dealt by street, area and step of price, each advert going
    to its own step and the next, so that a long street is many small groups.
    """
    rows = _folded(register).where((F.col("tamanho") > 0) & (F.col("preco") > 0)).select(
        "id", "rua", "bairro", "cidade", "tamanho", "preco").distinct()
    step = F.floor(F.log("preco") / STEP)
    rows = rows.withColumn("step", F.explode(F.array(step, step + 1)))
    # What is missing from an address decides which others it fits: those with the rest of it equal.
    missing = {"none": F.col("bairro").isNotNull() & F.col("cidade").isNotNull(), "bairro": F.col("bairro").isNull() & F.col("cidade").isNotNull(),
               "cidade": F.col("bairro").isNotNull() & F.col("cidade").isNull(), "both": F.col("bairro").isNull() & F.col("cidade").isNull()}
    fits = [(("bairro", "cidade"), [("none", "none")]),
            (("cidade",), [("none", "bairro"), ("bairro", "bairro")]),
            (("bairro",), [("none", "cidade"), ("cidade", "cidade")]),
            ((), [("none", "both"), ("bairro", "cidade"), ("bairro", "both"), ("cidade", "both"), ("both", "both")])]
    near = []
    for equal, kinds in fits:
        in_order = Window.partitionBy("rua", "tamanho", "step", *equal).orderBy("preco", "id")
        before = in_order.rowsBetween(Window.unboundedPreceding, -1)
        after = in_order.rowsBetween(1, Window.unboundedFollowing)
        for one, other in {pair for kind in kinds for pair in (kind, kind[::-1])}:
            advert = F.when(missing[other], F.struct("id", "preco"))
            near += [F.when(missing[one], F.last(advert, True).over(before)), F.when(missing[one], F.first(advert, True).over(after))]
    pairs = rows.select("id", "preco", F.array(*near).alias("near")).select("id", "preco", F.explode(F.array_compact("near")).alias("n"))
    close = CLOSE * F.abs(F.col("preco") - F.col("n.preco")) <= F.greatest("preco", "n.preco")
    return pairs.where(close & (F.col("id") != F.col("n.id"))).select(F.col("id").alias("a"), F.col("n.id").alias("b")).distinct()


def resolve(register: DataFrame) -> DataFrame:
    """Each advert with its property: the smallest ``source/id`` in it, its adverts, sources and range of prices.

    Adverts with the same id, or linked as in ``advert_links``, are one
    property, through any chain of links.  An advert without a street is one
    by itself.
    """
    groups = connected_components(advert_links(register)).select(F.col("node").alias("id"), "component")
    placed = F.nullif(fold_name("rua"), F.lit("")).isNotNull()
    rows = register.select("source", "id", _number("preco").alias("preco"), placed.alias("placed"))
    name = F.concat("source", F.lit("/"), "id")
    rows = rows.join(groups, "id", "left").withColumn(
        "property", F.when(F.col("placed"), F.coalesce("component", "id")).otherwise(name))
    price = F.when(F.col("preco") > 0, F.col("preco"))
    found = rows.groupBy("property").agg(
        F.min(name).alias("property_id"), F.count(F.lit(1)).alias("n_listings"),
        F.size(F.collect_set("source")).cast("long").alias("n_sources"), F.min(price).alias("min_price"), F.max(price).alias("max_price"))
    return rows.join(found, "property").select("source", "id", "property_id", "n_listings", "n_sources", "min_price", "max_price")
