"""Explicit schemas and readers for every table the jobs consume.

Tables are Parquet folders (or files) named after the table under one base
path.  Reading with a declared schema avoids schema inference on large inputs
and pins the types the jobs rely on (timestamps carry no zone, money is
DOUBLE).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, I, L, B = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.BooleanType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LISTING_COLUMNS = (
    ("id", S), ("source", S), ("datahora", TS), ("preco", D), ("tamanho", D),
    ("n_quartos", I), ("n_banheiros", I), ("n_garagem", I), ("rua", S),
    ("bairro", S), ("cidade", S), ("latitude", D), ("longitude", D),
)
AUCTION_COLUMNS = (
    ("id", S), ("datahora", TS), ("preco_primeira_praca", D), ("data_primeira_praca", TS),
    ("preco_segunda_praca", D), ("data_segunda_praca", TS), ("preco_atual", D),
    ("area_util", D), ("area_terreno", D), ("rua", S), ("bairro", S), ("cidade", S),
    ("latitude", D), ("longitude", D), ("link_detalhes", S), ("aceita_financiamento", B),
    ("aceita_fgts", B), ("n_garagem", I), ("n_quartos", I),
)
AUCTION_HISTORY_COLUMNS = (
    ("id", S), ("datahora", TS), ("preco_primeira_praca", D), ("data_primeira_praca", TS),
    ("preco_segunda_praca", D), ("data_segunda_praca", TS), ("preco_atual", D),
)

SCHEMAS: dict[str, T.StructType] = {
    "listing_register": _schema(*LISTING_COLUMNS),
    "listing_updates": _schema(("batch_id", L), ("loaded_at", TS), *LISTING_COLUMNS),
    "listing_history": _schema(("id", S), ("source", S), ("datahora", TS), ("preco", D)),
    "listing_archive": _schema(("id", S), ("source", S), ("datahora", TS), ("preco", D), ("tamanho", D), ("n_quartos", I),
                               ("rua", S), ("bairro", S), ("cidade", S)),
    "auction_register": _schema(*AUCTION_COLUMNS),
    "auction_history": _schema(*AUCTION_HISTORY_COLUMNS),
    "listing_pages": _schema(
        ("crawl_id", L), ("source", S), ("page_number", I), ("status", I),
        ("url", S), ("fetched_at", TS), ("html", S),
    ),
    "auction_detail_pages": _schema(("url", S), ("status", I), ("fetched_at", TS), ("html", S)),
    "gazetteer": _schema(("address_key", S), ("latitude", D), ("longitude", D), ("country", S)),
    "points_of_interest": _schema(("point_name", S), ("latitude", D), ("longitude", D)),
    "neighborhood_lexicon": _schema(("position", I), ("name", S)),
    "price_index_wide": _schema(
        ("ref_month", S), ("total", D), ("one_bedroom", D), ("two_bedrooms", D),
        ("three_bedrooms", D), ("four_bedrooms", D), ("monthly_change_pct", D),
        ("sample_size", I),
    ),
}

REGISTER_COLUMNS = [n for n, _ in LISTING_COLUMNS]
AUCTION_REGISTER_COLUMNS = [n for n, _ in AUCTION_COLUMNS]
AUCTION_HISTORY_COLUMN_NAMES = [n for n, _ in AUCTION_HISTORY_COLUMNS]
PORTALS = ("portal_a", "portal_b", "portal_c")
AUCTION_SOURCE = "auctions"


def table_path(base: str, name: str) -> str:
    """Location of a table under a base folder (``<base>/<name>.parquet``)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_path(base: str, name: str) -> str:
    """A table's location for a file stream, whether it is one file or a folder of files.

    As a pattern that only this name fits, since streams refuse the plain path of a single file.
    """
    return f"{base.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def table_exists(spark: SparkSession, base: str, name: str) -> bool:
    from valora.session import path_exists

    return path_exists(spark, table_path(base, name))
