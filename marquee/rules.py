"""Business rules for the silver layer: defaults, rating bands and streaming platforms."""

UNTITLED = "Sin título"
UNKNOWN = "unknown"

# Defaults for missing values in a daily snapshot.
SNAPSHOT_DEFAULTS = {
    "title": UNTITLED,
    "vote_average": 0.0,
    "vote_count": 0,
    "popularity": 0.0,
}

# Defaults for missing values in film details.
DETAIL_DEFAULTS = {
    "title": UNTITLED,
    "runtime": 0,
    "budget": 0,
    "imdb_id": UNKNOWN,
    "homepage": UNKNOWN,
    "original_language": UNKNOWN,
    "release_date": "1900-01-01",
}

# Labels of the four rating quartiles, from lowest to highest.
RATING_BANDS = ("Mala", "Regular", "Buena", "Excelente")

# Regex patterns that identify a streaming platform in a homepage URL. The dot matches any character.
PLATFORMS = (
    "netflix",
    "tv.apple",
    "primevideo",
    "disneyplus",
    "hbo",
    "paramountplus",
    "mubi",
    "amazon",
)
