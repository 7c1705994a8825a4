"""Extract plays from parsed log events, using the star schema's column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from starmart.functions.identifiers import digits_as_id
from starmart.functions.times import instant, utc_date
from starmart.operators.frames import all_not_null

# The page that the app logs when a song starts.
PLAY_PAGE = "NextSong"

# The two subscription levels.
FREE, PAID = "free", "paid"

STAR_COLUMN_NAMES = {
    "firstname": "first_name",
    "iteminsession": "item_in_session",
    "lastname": "last_name",
    "sessionid": "session_id",
    "useragent": "user_agent",
}


def is_play() -> Column:
    """Return a predicate that matches play events. It evaluates to null if `page` is null."""
    return col("page") == PLAY_PAGE


def with_star_columns(events: DataFrame) -> DataFrame:
    """Rename the log fields and add `user_id`, `start_time` and `play_date` (null if they cannot be derived)."""
    ts = col("ts")
    return events.withColumnsRenamed(STAR_COLUMN_NAMES).withColumns(
        {
            "user_id": digits_as_id(col("userid")),
            "start_time": instant(ts),
            "play_date": utc_date(ts),
        }
    )


def plays(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return play events with star schema columns, dropping rows with a null in any of `required_cols`."""
    play_events = with_star_columns(events.filter(is_play()))
    return (
        play_events.filter(all_not_null(*required_cols))
        if required_cols
        else play_events
    )


def listener_plays(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return plays with non-null `ts`, `user_id` and `required_cols`."""
    return plays(events, "ts", "user_id", *required_cols)
