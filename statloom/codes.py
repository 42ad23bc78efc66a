"""Provider codes and labels shared across jobs."""

from datetime import date

# Countries covered by the loads, staging views and marts.
COUNTRY_NAMES = {"SE": "Sweden", "NO": "Norway", "DK": "Denmark", "FI": "Finland"}
COUNTRIES = tuple(COUNTRY_NAMES)

# Start of the reporting period.
FIRST_YEAR = 2014
FIRST_DAY = date(FIRST_YEAR, 1, 1)

# Eurostat's headline retail series: unadjusted total retail sales volume, 2015 = 100.
HEADLINE_SERIES = {
    "indic_bt": "VOL_SLS",
    "nace_r2": "G47",
    "s_adj": "NSA",
    "unit": "I15",
}
RETAIL_DIMENSIONS = tuple(HEADLINE_SERIES)
FALLBACK_SOURCE = "Eurostat"

# Survey codes for each provider's consumer confidence series in the consumer surveys table.
EUROSTAT_CONFIDENCE = "confidence"
OECD_CONFIDENCE = "confidence_oecd"
MONTHLY_SURVEYS = (EUROSTAT_CONFIDENCE, OECD_CONFIDENCE)

# Daily variables from the weather provider.
WEATHER_MEASURES = (
    "temperature_2m_mean",
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "snowfall_sum",
    "wind_speed_10m_max",
)
WEATHER_VARIABLES = (*WEATHER_MEASURES, "weathercode")

# Search keywords tracked in each country, and the product category of each keyword.
BRAND_KEYWORD = "ZYN"
TRACKED_KEYWORDS = {
    "SE": ("snus", "nikotinpåsar", "ZYN"),
    "NO": ("snus", "nikotinposer", "ZYN"),
    "DK": ("snus", "nikotinposer", "ZYN"),
    "FI": ("nuuska", "nikotiinipussit", "ZYN"),
}
SNUS = "Snus"
POUCHES = "Nicotine Pouches"
KEYWORD_CATEGORIES = {
    "snus": SNUS,
    "nuuska": SNUS,
    "nikotinpåsar": POUCHES,
    "nikotinposer": POUCHES,
    "nikotiinipussit": POUCHES,
    "ZYN": POUCHES,
}
