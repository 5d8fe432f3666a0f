"""Generate synthetic offers from a random seed.

Each operator adds columns to *slots*: rows with a ``counter`` and a ``clock``. An offer depends
only on those columns and the seed, so output is deterministic at any table size or partitioning.

Catalogue joins have no join hint: Spark broadcasts the catalogue if it is below the auto-broadcast
threshold, and uses a shuffle join otherwise.
"""

import copy
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.functions.draws import SeededRandom
from offermill.functions.labels import is_gap, format_record_id
from offermill.functions.literals import create_literal_df
from offermill.functions.reuse import memoize
from offermill.functions.times import SECOND, format_iso_timestamp, utc_hour
from offermill.operators.ordering import SlicedOrdering
from offermill.schemas import CATALOG_FIELDS, NORMAL
from offermill.sources.tables import collect_config_rows
from offermill.workspace import new_scratch_path

FORMAT_VERSION = "1.0"
MAX_JITTER_SECONDS = 120

# Price factor ranges: lower at night, higher in the evening.
NIGHT_HOURS, NIGHT_FACTORS = (0, 5), (0.95, 1.00)
EVENING_HOURS = (20, 23)
EVENING_FACTORS = (1.00, 1.05)
DAYTIME_FACTORS = (0.98, 1.02)

# Maximum number of units subtracted from a fast-selling product's sampled stock.
MAX_UNITS_SOLD = 10

# Share of low-rated sellers, the two rating ranges, and the session number range.
LOW_RATED_SELLER_SHARE = 0.1
POOR_RATINGS = (2.0, 3.5)
GOOD_RATINGS = (4.0, 5.0)
SESSION_NUMBER_RANGE = (10_000, 99_999)

# Default market data: products (ID, name, category, price range, stock range), followed by the
# marketplaces, the regions and the fast-selling category.
DEFAULT_PRODUCTS = (
    ("PH_001", "Смартфон", "Электроника", (3000, 10000), (5, 50)),
    ("TB_001", "Планшет", "Электроника", (5000, 15000), (3, 30)),
)
DEFAULT_MARKETPLACES = ("Wildberries", "Ozon", "Яндекс.Маркет", "СберМегаМаркет")
DEFAULT_REGIONS = ("Москва", "СПб", "Новосибирск")
DEFAULT_FAST_CATEGORY = "Электроника"


@dataclass(frozen=True)
class Sellers:
    """The seller marketplaces and buyer regions to sample from."""

    marketplaces: Sequence[str]
    regions: Sequence[str]

    def __post_init__(self) -> None:
        if not self.marketplaces or not self.regions:
            raise ValueError("at least one marketplace and one region are needed")

    @classmethod
    def from_table(cls, lookup_df: DataFrame) -> "Sellers":
        lookup_rows = sorted(collect_config_rows(lookup_df.select("pick", "list_name")))
        return cls(
            marketplaces=[
                value for value, list_name in lookup_rows if list_name == "marketplace"
            ],
            regions=[
                value for value, list_name in lookup_rows if list_name == "user_region"
            ],
        )


class IndexedCatalog:
    """A catalogue indexed in product ID order, so that products can be sampled by random index."""

    def __init__(self, catalog: DataFrame):
        ordering = SlicedOrdering(catalog, ["product_id"])
        if ordering.row_count == 0:
            raise ValueError("the catalogue is empty")
        self.size = ordering.row_count
        self.products = ordering.numbered(catalog, "product_no")


def build_metadata(clock_col: str = "clock") -> Column:
    """Build the ``_metadata`` struct with the record's generation time and format version."""
    return F.struct(
        format_iso_timestamp(clock_col).alias("generation_time"),
        F.lit(FORMAT_VERSION).alias("version"),
    )


def add_metadata(slots: DataFrame, draws: SeededRandom = SeededRandom()) -> DataFrame:
    """Add ``record_id``, ``_metadata`` and a ``timestamp`` within two minutes of ``clock``."""
    return slots.withColumns(_build_metadata_columns(draws))


def attach_product(
    slots: DataFrame, assortment: IndexedCatalog, draws: SeededRandom = SeededRandom()
) -> DataFrame:
    """Join each row to a uniformly sampled product from the catalogue."""
    keyed_df = slots.withColumn(
        "product_no", draws.integer("product", 1, assortment.size)
    )
    return keyed_df.join(assortment.products, "product_no").drop("product_no")


def generate_price(rows: DataFrame, draws: SeededRandom = SeededRandom()) -> DataFrame:
    """Sample ``price_rub`` from ``price_range`` and scale it by a factor for the UTC hour of ``clock``.

    The factor's bounds are added as ``factor_low`` and ``factor_high``.
    """
    return rows.withColumns(_build_price_factor_bounds()).withColumn(
        "price_rub", _build_price_column(draws)
    )


def generate_stock(
    rows: DataFrame, fast_category: str | None, draws: SeededRandom = SeededRandom()
) -> DataFrame:
    """Sample ``stock`` from ``stock_range``, reducing it for ``fast_selling`` rows, but not below 1."""
    return rows.withColumns(_build_stock_columns(fast_category, draws))


def attach_seller(
    slots: DataFrame, sellers: Sellers, draws: SeededRandom = SeededRandom()
) -> DataFrame:
    """Add ``marketplace``, ``user_region``, ``session_id`` and ``seller_rating``."""
    return slots.withColumns(
        _build_seller_columns(
            tuple(sellers.marketplaces), tuple(sellers.regions), draws
        )
    )


@dataclass(frozen=True)
class Market:
    """Reference data for generating offers: products, sellers and the fast-selling category."""

    assortment: IndexedCatalog
    sellers: Sellers
    fast_category: str | None = None

    @classmethod
    def default(cls, spark: SparkSession) -> "Market":
        catalog = create_literal_df(spark, DEFAULT_PRODUCTS, CATALOG_FIELDS)
        sellers = Sellers(DEFAULT_MARKETPLACES, DEFAULT_REGIONS)
        return cls(IndexedCatalog(catalog), sellers, DEFAULT_FAST_CATEGORY)

    def stored(self) -> "Market":
        """Return a copy with the indexed catalogue materialized, so streams do not recompute it."""
        products = self.assortment.products
        assortment = copy.copy(self.assortment)
        path = new_scratch_path(products.sparkSession, "assortment")
        products.write.parquet(path)
        assortment.products = products.sparkSession.read.schema(
            products.schema
        ).parquet(path)
        return replace(self, assortment=assortment)


def synthesize_offers(
    slots: DataFrame, market: Market, draws: SeededRandom = SeededRandom()
) -> DataFrame:
    """Generate a complete offer, labelled ``normal``, for every slot."""
    return (
        slots.transform(attach_product, market.assortment, draws)
        .transform(add_metadata, draws)
        .transform(generate_price, draws)
        .transform(generate_stock, market.fast_category, draws)
        .transform(attach_seller, market.sellers, draws)
        .withColumn("data_quality", F.lit(NORMAL))
        .drop("price_range", "stock_range", "factor_low", "factor_high", "fast_selling")
    )


def take_first_emitted(slots: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` non-gap slots by ``counter``, numbered in ``emitted_no``."""
    if count < 0:
        raise ValueError(f"cannot emit {count} records")
    emitted_df = slots.filter(~is_gap())
    return SlicedOrdering(emitted_df, ["counter"]).numbered(
        emitted_df, "emitted_no", first=count
    )


@memoize
def _build_metadata_columns(draws: SeededRandom) -> dict[str, Column]:
    jitter = draws.integer("jitter", -MAX_JITTER_SECONDS, MAX_JITTER_SECONDS)
    return {
        "record_id": format_record_id(F.col(draws.row_id)),
        "timestamp": F.timestamp_micros(F.unix_micros("clock") + jitter * SECOND),
        "_metadata": build_metadata(),
    }


@memoize
def _build_price_factor_bounds() -> dict[str, Column]:
    hour = utc_hour("clock")
    is_night = hour.between(*NIGHT_HOURS)
    is_evening = hour.between(*EVENING_HOURS)
    return {
        name: F.when(is_night, NIGHT_FACTORS[index])
        .when(is_evening, EVENING_FACTORS[index])
        .otherwise(DAYTIME_FACTORS[index])
        for index, name in enumerate(["factor_low", "factor_high"])
    }


@memoize
def _build_price_column(draws: SeededRandom) -> Column:
    base_price = draws.integer(
        "price", F.get("price_range", 0), F.get("price_range", 1)
    )
    return F.floor(
        base_price
        * draws.real("price factor", F.col("factor_low"), F.col("factor_high"))
    )


@memoize
def _build_stock_columns(
    fast_category: str | None, draws: SeededRandom
) -> dict[str, Column]:
    is_fast_selling = F.col("category").isNotNull() & F.col("category").eqNullSafe(
        fast_category
    )
    initial_stock = draws.integer(
        "stock", F.get("stock_range", 0), F.get("stock_range", 1)
    )
    remaining_stock = F.greatest(
        initial_stock - draws.integer("units sold", 0, MAX_UNITS_SOLD), F.lit(1)
    )
    return {
        "fast_selling": is_fast_selling,
        "stock": F.when(is_fast_selling, remaining_stock)
        .otherwise(initial_stock)
        .cast("int"),
    }


@memoize
def _build_seller_columns(
    marketplaces: tuple, regions: tuple, draws: SeededRandom
) -> dict[str, Column]:
    is_low_rated = draws.chance("poor seller", LOW_RATED_SELLER_SHARE)
    rating = F.when(is_low_rated, draws.real("rating", *POOR_RATINGS)).otherwise(
        draws.real("rating", *GOOD_RATINGS)
    )
    session_number = draws.integer("session", *SESSION_NUMBER_RANGE).cast("string")
    return {
        "marketplace": draws.choice("marketplace", marketplaces),
        "user_region": draws.choice("region", regions),
        "session_id": F.concat(F.lit("sess_"), session_number),
        "seller_rating": F.rint(rating * 10) / 10,
    }
