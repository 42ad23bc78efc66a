"""Transform each provider's landed responses into rows for a raw table.

A feed decodes its input and filters it to the requested series. It does not deduplicate: every
fetch is retained, with its timestamp as ``ingested_at``. Table I/O is handled by ``loads``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.codes import (
    COUNTRIES,
    FIRST_DAY,
    HEADLINE_SERIES,
    RETAIL_DIMENSIONS,
    WEATHER_MEASURES,
    WEATHER_VARIABLES,
)
from statloom.decoders.catalogs import CATALOGS, resolve_selection
from statloom.decoders.cubes import (
    CUBES,
    DENSE_CUBES,
    SPARSE_CUBES,
    first_code,
    slice_cubes,
)
from statloom.decoders.daily import DAILY, daily_rows
from statloom.decoders.documents import (
    parse_documents,
    reject_unless,
    rejected_documents,
    rejects,
)
from statloom.decoders.frames import check_frames, frame_scores
from statloom.decoders.sdmx import SDMX, sdmx_observations
from statloom.functions.labels import ANY_CODE, has_codes, has_tracked_keyword, recode
from statloom.functions.periods import (
    local_date,
    normalize_period,
    valid_date,
    parse_year,
)
from statloom.operators.panel import union_sources
from statloom.operators.reshape import unpivot_periods
from statloom.operators.skew import lookup_join
from statloom.session import materialize

# Eurostat dataset IDs and the codes of the series extracted from them.
RETAIL_DATASET = "sts_trtu_m"
ECOMMERCE_DATASET = "isoc_ec_eseln2"
CONFIDENCE_DATASET = "ei_bsco_m"
CONFIDENCE_INDICATOR = "BS-CSMCI"
BUYING_ONLINE_VINTAGES = ("isoc_ec_ibuy", "isoc_ec_ib20")
BUYING_ONLINE_SERIES = {
    "indic_is": "I_BLT12",
    "ind_type": "IND_TOTAL",
    "unit": "PC_IND",
}

# Retail table and volume index codes for each national statistics office. Sweden's data is
# published through Eurostat. Finland's codes are looked up in its catalog on every run.
OFFICE_DATASETS = {"SE": RETAIL_DATASET, "NO": "07129", "DK": "DETA212A", "FI": "vkm"}
OFFICE_NAMES = {"SE": "SCB", "NO": "SSB", "DK": "DST", "FI": "StatFin"}
SWEDISH_RETAIL_SERIES = {"geo": "SE", "s_adj": "NSA", "unit": "I21", "nace_r2": "G47"}
NORWEGIAN_RETAIL_SERIES = {"NACE": "47", "ContentsCode": "VolumUjustert"}
DANISH_RETAIL_SERIES = {"BRANCHEDB25UDVALG": "G47", "INDEKSTYPE": "MAENGDE"}
FINNISH_PREFERRED_CODES = {"Toimiala": "G47", "Muuttuja": None, "Tiedot": None}

# OECD location and subject codes for Norway's consumer confidence, and the requested month range.
OECD_DATASET = "MEI"
OECD_SERIES = ["NOR", "CSCICP03"]
OECD_MONTHS = ("2014-01", "2025-12")

# Dimensions and code mappings for the Swedish health survey.
SWEDISH_NICOTINE_DATASET = "tobacco_habits"
SWEDISH_PRODUCT_DIMENSION = "Användning av tobaks- och nikotinprodukter"
SWEDISH_SHARE_OF_USERS = {"Andel och konfidensintervall": "01"}
SWEDISH_PRODUCTS = {"09": "snus", "22": "nicotine_pouch"}
SWEDISH_AGE_GROUPS = {"31": "16-29", "32": "30-44", "33": "45-64", "34": "65-84"}
SWEDISH_GENDERS = {"01": "female", "02": "male"}

# Dimensions and code mappings for the Norwegian survey. Its gender codes are the reverse of Sweden's.
NORWEGIAN_NICOTINE_DATASET = "07692"
NORWEGIAN_DAILY_SNUS = {"ContentsCode": "DagSnus"}
NORWEGIAN_AGE_GROUPS = ("16-24", "25-34", "35-44", "45-54", "55-64", "65-79")
NORWEGIAN_GENDERS = {"1": "male", "2": "female"}

# Date ranges used in search interest requests.
WEEKLY_TIMEFRAME = "2020-01-01 2025-12-31"
REGIONAL_TIMEFRAME = "2025-01-01 2025-12-31"

_INGESTED_AT = "fetched_at AS ingested_at"
_FRAME_KEY_COLUMNS = ("frame_id", "country_code", "keywords", "fetched_at")


@dataclass(frozen=True)
class Feed:
    """The rows for one raw table and the options for writing them."""

    table: str
    rows: DataFrame
    rejects: DataFrame | None = None
    """Rejected responses, each with its ID and ``reason``."""
    parsed: DataFrame | None = None
    """Expensive intermediate shared by ``rows`` and ``rejects``, worth caching during the write."""
    provenance: tuple[str, ...] = ()
    """Lineage columns in ``rows`` that are not written to the table."""
    counted_by: tuple[str, ...] = ()
    """Columns to group the load's row counts by."""
    keep_if_empty: bool = True
    """Whether an empty result indicates a failed fetch and must not overwrite the existing table."""


def retail_trade(bulk_df: DataFrame) -> Feed:
    """Build the feed for Eurostat's headline retail volume index."""
    filters = {"dataset": RETAIL_DATASET, **HEADLINE_SERIES}
    return _build_bulk_feed(
        "raw_retail_trade",
        bulk_df,
        filters,
        ["freq", *RETAIL_DIMENSIONS],
        "index_value",
    )


def build_ecommerce_feed(bulk_df: DataFrame) -> Feed:
    """Build the feed for all of Eurostat's enterprise e-commerce indicators."""
    filters = {"dataset": ECOMMERCE_DATASET}
    dimensions = ["freq", "indic_is", "nace_r2", "size_emp", "unit"]
    return _build_bulk_feed("raw_ecommerce", bulk_df, filters, dimensions, "pct_value")


def build_confidence_bulk_feed(bulk_df: DataFrame) -> Feed:
    """Build the feed for Eurostat's consumer confidence, both seasonally adjusted and unadjusted."""
    filters = {"dataset": CONFIDENCE_DATASET, "indic": CONFIDENCE_INDICATOR}
    dimensions = ["freq", "indic", "s_adj", "unit"]
    return _build_bulk_feed(
        "raw_confidence_bulk", bulk_df, filters, dimensions, "confidence_value"
    )


def _build_bulk_feed(
    table: str,
    bulk_df: DataFrame,
    filters: Mapping[str, str],
    dimensions: Sequence[str],
    value_col: str,
) -> Feed:
    cells = unpivot_periods(
        bulk_df.filter(has_codes(geo=COUNTRIES, **filters)), value_col
    )
    rows = cells.selectExpr(
        *dimensions, "geo AS country_code", "period", value_col, _INGESTED_AT
    )
    # A bulk download is a full snapshot, so an empty result is valid rather than a failed fetch.
    return Feed(table, rows, keep_if_empty=False)


def buying_online(documents: DataFrame) -> Feed:
    """Build the feed for the share of people who bought online in the last year (both vintages)."""
    cubes = parse_documents(
        _filter_by_dataset(documents, *BUYING_ONLINE_VINTAGES), SPARSE_CUBES
    )
    rows = (
        slice_cubes(cubes, {"geo": COUNTRIES, **BUYING_ONLINE_SERIES, "time": ANY_CODE})
        .withColumn("period", parse_year("time"))
        .dropna(subset="period")
        .selectExpr(
            "geo AS country_code",
            "period",
            *BUYING_ONLINE_SERIES,
            "cell_value AS pct_value",
            _INGESTED_AT,
            "dataset AS vintage",
        )
    )
    return Feed(
        "raw_buying_online",
        rows,
        rejected_documents(cubes),
        cubes,
        provenance=("vintage",),
        counted_by=("vintage",),
    )


def consumer_confidence(documents: DataFrame) -> Feed:
    """Build the feed for Eurostat's seasonally adjusted consumer confidence."""
    cubes = parse_documents(
        _filter_by_dataset(documents, CONFIDENCE_DATASET), SPARSE_CUBES
    )
    filters = {
        "geo": COUNTRIES,
        "indic": CONFIDENCE_INDICATOR,
        "s_adj": "SA",
        "time": ANY_CODE,
    }
    rows = slice_cubes(cubes, filters).selectExpr(
        "geo AS country_code",
        "time AS period",
        "indic",
        "cell_value AS pct_value",
        _INGESTED_AT,
    )
    return Feed("raw_consumer_confidence", rows, rejected_documents(cubes), cubes)


def confidence_norway(documents: DataFrame) -> Feed:
    """Build the feed for OECD consumer confidence in Norway, which Eurostat doesn't cover."""
    parsed_df = parse_documents(_filter_by_dataset(documents, OECD_DATASET), SDMX)
    rows = (
        sdmx_observations(parsed_df)
        .filter(F.slice("codes", 1, len(OECD_SERIES)) == F.lit(OECD_SERIES))
        .filter(F.col("period").between(*OECD_MONTHS))
        .selectExpr(
            "'NO' AS country_code",
            "period",
            "obs_value AS confidence_value",
            _INGESTED_AT,
        )
    )
    return Feed("raw_confidence_norway", rows, rejected_documents(parsed_df), parsed_df)


def national_retail(documents: DataFrame) -> Feed:
    """Build the four national offices' retail index feed. Invalid responses don't affect others."""
    catalogs = materialize(parse_finnish_catalogs(documents), "catalogs")
    cubes = parse_documents(
        _filter_by_dataset(documents, *OFFICE_DATASETS.values()), CUBES
    )
    finnish_df = extract_finnish_retail(
        cubes, resolve_selection(catalogs, FINNISH_PREFERRED_CODES)
    )
    extractors = (swedish_retail, norwegian_retail, danish_retail)
    rows = union_sources([*(extract(cubes) for extract in extractors), finnish_df])
    rejected_df = union_sources(map(rejected_documents, [cubes, catalogs]))
    return Feed("raw_national_retail", rows, rejected_df, cubes, counted_by=("source",))


def parse_finnish_catalogs(documents: DataFrame) -> DataFrame:
    """Parse the table listings and metadata for Finland's retail statistics."""
    return parse_documents(
        _filter_by_dataset(documents, OFFICE_DATASETS["FI"]), CATALOGS
    )


def swedish_retail(cubes: DataFrame) -> DataFrame:
    """Extract Sweden's retail index, using each cube's first indicator as the request sets none."""
    series_filters = {**SWEDISH_RETAIL_SERIES, "indic_bt": first_code("indic_bt")}
    rows = _extract_office_rows(cubes, "SE", series_filters, "time")
    return rows.withColumn("period", normalize_period("period"))


def norwegian_retail(cubes: DataFrame) -> DataFrame:
    """Extract Norway's retail index."""
    return _extract_office_rows(cubes, "NO", NORWEGIAN_RETAIL_SERIES, "Tid")


def danish_retail(cubes: DataFrame) -> DataFrame:
    """Extract Denmark's retail index."""
    return _extract_office_rows(cubes, "DK", DANISH_RETAIL_SERIES, "Tid")


def extract_finnish_retail(cubes: DataFrame, selection_df: DataFrame) -> DataFrame:
    """Extract Finland's retail index: the cells matching the codes selected per run and table.

    The cubes are decoded before the join so that it processes narrow rows, not document bodies.
    """
    wildcard_filters = dict.fromkeys([*FINNISH_PREFERRED_CODES, "Kuukausi"], ANY_CODE)
    cells = slice_cubes(
        _filter_by_dataset(cubes, OFFICE_DATASETS["FI"]), wildcard_filters
    )
    join_keys = ["run_id", "subject", *FINNISH_PREFERRED_CODES]
    matched_df = lookup_join(
        cells, selection_df.withColumnRenamed("table_id", "subject"), join_keys, "inner"
    )
    return _to_retail_rows(matched_df, "FI", "Kuukausi")


def _extract_office_rows(
    cubes: DataFrame, country: str, series_filters: Mapping, time_col: str
) -> DataFrame:
    cells = slice_cubes(
        _filter_by_dataset(cubes, OFFICE_DATASETS[country]),
        {**series_filters, time_col: ANY_CODE},
    )
    return _to_retail_rows(cells, country, time_col)


def _to_retail_rows(cells: DataFrame, country: str, time_col: str) -> DataFrame:
    return cells.select(
        F.lit(country).alias("country_code"),
        F.col(time_col).alias("period"),
        F.col("cell_value").alias("index_value"),
        F.lit(OFFICE_NAMES[country]).alias("source"),
        F.expr(_INGESTED_AT),
    )


def nicotine_sweden(documents: DataFrame) -> Feed:
    """Build the feed for daily snus and nicotine pouch use in Sweden, by age and gender."""
    cubes = _parse_complete_cubes(documents, SWEDISH_NICOTINE_DATASET)
    filters = {
        **SWEDISH_SHARE_OF_USERS,
        SWEDISH_PRODUCT_DIMENSION: SWEDISH_PRODUCTS,
        "Ålder": SWEDISH_AGE_GROUPS,
        "Kön": SWEDISH_GENDERS,
        "År": ANY_CODE,
    }
    label_cols = {
        "year": parse_year("År"),
        "age_group": recode(F.col("Ålder"), SWEDISH_AGE_GROUPS, strict=True),
        "gender": recode(F.col("Kön"), SWEDISH_GENDERS, strict=True),
        "product": recode(
            F.col(SWEDISH_PRODUCT_DIMENSION), SWEDISH_PRODUCTS, strict=True
        ),
    }
    rows = _to_usage_rows(
        slice_cubes(cubes, filters).withColumns(label_cols), "SE", "FHM"
    )
    return Feed("raw_nicotine_sweden", rows, rejected_documents(cubes), cubes)


def nicotine_norway(documents: DataFrame) -> Feed:
    """Build the feed for daily snus use in Norway, by age and gender."""
    cubes = _parse_complete_cubes(documents, NORWEGIAN_NICOTINE_DATASET)
    filters = {
        **NORWEGIAN_DAILY_SNUS,
        "Kjonn": NORWEGIAN_GENDERS,
        "Alder": NORWEGIAN_AGE_GROUPS,
        "Tid": ANY_CODE,
    }
    label_cols = {
        "year": parse_year("Tid"),
        "age_group": F.col("Alder"),
        "gender": recode(F.col("Kjonn"), NORWEGIAN_GENDERS),
        "product": F.lit("snus"),
    }
    rows = _to_usage_rows(
        slice_cubes(cubes, filters).withColumns(label_cols), "NO", "SSB"
    )
    return Feed("raw_nicotine_norway", rows, rejected_documents(cubes), cubes)


def _parse_complete_cubes(documents: DataFrame, dataset: str) -> DataFrame:
    cubes = parse_documents(_filter_by_dataset(documents, dataset), DENSE_CUBES)
    return reject_unless(cubes, ~F.col("content.is_short"), "too_few_values")


def _to_usage_rows(labelled_df: DataFrame, country: str, agency: str) -> DataFrame:
    return labelled_df.dropna(subset="year").select(
        F.lit(country).alias("country_code"),
        "year",
        "age_group",
        "gender",
        "product",
        F.col("cell_value").alias("pct_users"),
        F.lit(agency).alias("source"),
        F.expr(_INGESTED_AT),
    )


def weather_daily(
    documents: DataFrame,
    cities: DataFrame,
    start: date = FIRST_DAY,
    end: date | None = None,
) -> Feed:
    """Build the daily weather feed for the given cities from ``start`` to ``end``, inclusive.

    Dates after a response's fetch date are forecasts and are always excluded.
    """
    parsed_df = parse_documents(documents, DAILY)
    city_lookup = cities.selectExpr("city AS subject", "city", "country_code")
    # Join statuses and daily rows to the cities separately to avoid shuffling document bodies.
    status_df = lookup_join(parsed_df.drop("content"), city_lookup, ["subject"], "left")
    validated_df = reject_unless(status_df, F.isnotnull("city"), "unknown_city")
    cutoff_date = F.least(local_date("fetched_at"), F.lit(end))
    daily_df = daily_rows(parsed_df, WEATHER_VARIABLES).filter(
        valid_date("date").between(start, cutoff_date)
    )
    rows = lookup_join(daily_df, city_lookup, ["subject"], "inner").selectExpr(
        "date",
        *WEATHER_MEASURES,
        "try_cast(weathercode AS BIGINT) AS weathercode",
        "city",
        "country_code",
        _INGESTED_AT,
        "doc_id",
        "day_position",
    )
    return Feed(
        "raw_weather_daily",
        rows,
        rejected_documents(validated_df),
        parsed_df,
        provenance=("doc_id", "day_position"),
        counted_by=("city",),
    )


def search_weekly(frames: DataFrame) -> Feed:
    """Build the feed for weekly search interest in each country's tracked keywords."""
    validated_df = check_frames(
        frames.filter(has_codes(kind="weekly", timeframe=WEEKLY_TIMEFRAME))
    )
    rows = (
        frame_scores(validated_df)
        .filter(has_tracked_keyword())
        .withColumn("date", valid_date("label").cast("timestamp_ntz"))
        .selectExpr("date", "keyword", "search_interest", "country_code", _INGESTED_AT)
    )
    rejected_df = rejects(validated_df, *_FRAME_KEY_COLUMNS)
    return Feed("raw_search_weekly", rows, rejected_df, counted_by=("country_code",))


def search_regional(frames: DataFrame) -> Feed:
    """Build the feed for regional search interest in each country's tracked keywords.

    Frames with multiple keywords are rejected, because their scores compare keywords rather than
    regions.
    """
    validated_df = check_frames(
        frames.filter(has_codes(kind="regional", timeframe=REGIONAL_TIMEFRAME))
    )
    validated_df = reject_unless(
        validated_df, F.array_size("keywords") == 1, "several_keywords"
    )
    rows = (
        frame_scores(validated_df)
        .filter(has_tracked_keyword())
        .selectExpr(
            "label AS region",
            "search_interest",
            "country_code",
            "keyword",
            _INGESTED_AT,
        )
    )
    rejected_df = rejects(validated_df, *_FRAME_KEY_COLUMNS)
    return Feed(
        "raw_search_regional", rows, rejected_df, counted_by=("country_code", "keyword")
    )


def _filter_by_dataset(documents: DataFrame, *datasets: str) -> DataFrame:
    return documents.filter(has_codes(dataset=datasets))
