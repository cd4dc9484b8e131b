from paddock.sources.feeds import (
    CIRCUITS,
    CONSTRUCTORS,
    DRIVERS,
    FEEDS,
    FEEDS_BY_NAME,
    LAP_TIMES,
    PIT_STOPS,
    QUALIFYING,
    RACES,
    RESULTS,
    FeedSpec,
)

__all__ = [
    "CIRCUITS", "CONSTRUCTORS", "DRIVERS", "FEEDS", "FEEDS_BY_NAME", "LAP_TIMES", "PIT_STOPS", "QUALIFYING",
    "RACES", "RESULTS", "FeedSpec",
]
