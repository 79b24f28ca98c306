"""Declared schemas of the stored tables and of the relations the jobs produce.

Raw tables are bound by position with these types, never inferred.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(), "INT": IntegerType(), "STRING": StringType(), "DOUBLE": DoubleType(),
    "TIMESTAMP": TimestampType(), "DATE": DateType(), "BOOLEAN": BooleanType(),
    "DECIMAL(5,2)": DecimalType(5, 2), "DECIMAL(38,2)": DecimalType(38, 2),
}


def schema_of(ddl: str) -> StructType:
    """``"name TYPE, ..."`` to a nullable StructType, without needing a session."""
    fields = []
    for part in ddl.split(", "):
        name, dtype = part.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[dtype.strip()], True))
    return StructType(fields)


MOVIE_CATALOG = schema_of("movie_id BIGINT, title_year STRING, genres STRING")
USER_RATINGS = schema_of("user_id BIGINT, movie_id BIGINT, rating DECIMAL(5,2), rated_at STRING")
RATING_EVENTS = schema_of(
    "event_id BIGINT, user_id BIGINT, movie_id BIGINT, rating DECIMAL(5,2), "
    "rated_at TIMESTAMP, received_at TIMESTAMP"
)
LANDED_LINES = schema_of("file_name STRING, line_no BIGINT, line STRING")
SEARCH_REQUESTS = schema_of(
    "request_id BIGINT, pattern STRING, genres STRING, year_from INT, year_to INT, n INT, "
    "requested_at TIMESTAMP"
)
CLUB_FILMS = schema_of("film_id BIGINT, title_year STRING, genres STRING")
CLUB_RATINGS = schema_of("member_id BIGINT, film_id BIGINT, rating DECIMAL(5,2), rated_at TIMESTAMP")

CLEAN_MOVIES = schema_of("movie_id BIGINT, title STRING, year INT, genre STRING")
MOVIE_MEANS = schema_of("movie_id BIGINT, rating DOUBLE")
BEST_RATED = schema_of("genre STRING, title STRING, year INT, rating DOUBLE")
NEWEST = schema_of("genre STRING, title STRING, year INT")

TABLE_SCHEMAS = {
    "movie_catalog": MOVIE_CATALOG,
    "user_ratings": USER_RATINGS,
    "rating_events": RATING_EVENTS,
    "landed_lines": LANDED_LINES,
    "search_requests": SEARCH_REQUESTS,
    "club_films": CLUB_FILMS,
    "club_ratings": CLUB_RATINGS,
}
