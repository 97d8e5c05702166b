"""Marketing channel rule sets.

The shop's reports use five different rule sets on purpose; they are kept apart rather than merged.
Independent sets map a channel name to a predicate (a session may count in several channels);
first-match sets are ordered (label, predicate) lists whose first hit wins. They are functions because
Spark columns can only be built once a session exists.
"""

from __future__ import annotations

from pyspark.sql import functions as F

# Referring sites of the two search engines, as logged after normalisation.
GSEARCH_REFERER = "https://www.gsearch.com"
BSEARCH_REFERER = "https://www.bsearch.com"
SEARCH_REFERERS = (GSEARCH_REFERER, BSEARCH_REFERER)

REFERRER_DEFAULT = "other"


def source():
    return F.col("utm_source")


def campaign():
    return F.col("utm_campaign")


def referer():
    return F.col("http_referer")


def typed_in():
    return source().isNull() & referer().isNull()


def organic_any_referer():
    return source().isNull() & referer().isNotNull()


def organic_engine():
    return source().isNull() & referer().isin(*SEARCH_REFERERS)


def paid(src: str, camp: str | None = None):
    pred = source() == src
    return pred & (campaign() == camp) if camp else pred


def monthly_session_channels():
    """Monthly session channels: paid source, organic (any referrer), typed in; independent."""
    return {
        "gsearch_paid": source() == "gsearch",
        "bsearch_paid": source() == "bsearch",
        "organic_search": organic_any_referer(),
        "direct_type_in": typed_in(),
    }


def quarterly_channels():
    """Quarterly order channels, independent and possibly overlapping."""
    return {
        "gsearch_nonbrand": paid("gsearch", "nonbrand"),
        "bsearch_nonbrand": paid("bsearch", "nonbrand"),
        "brand_search": campaign() == "brand",
        "organic_search": organic_any_referer(),
        "direct_type_in": typed_in(),
    }


def quarter_of_year_groups():
    """First-match channel groups of the pooled quarter-of-year report; unmatched sessions get NULL."""
    return [
        ("organic_search", organic_engine()),
        ("gsearch_nonbrand", paid("gsearch", "nonbrand")),
        ("bsearch_nonbrand", paid("bsearch", "nonbrand")),
        ("overall_brand", campaign() == "brand"),
        ("direct_type_in", typed_in()),
    ]


def referrer_segments():
    """First-match referrer segments; everything else is ``REFERRER_DEFAULT``."""
    return [
        ("direct_type_in", referer().isNull()),
        ("gsearch_organic", source().isNull() & (referer() == GSEARCH_REFERER)),
        ("bsearch_organic", source().isNull() & (referer() == BSEARCH_REFERER)),
    ]


def session_channel_labels():
    """First-match channel label of single sessions; unmatched sessions get NULL."""
    return [
        ("organic_search", organic_engine()),
        ("paid_nonbrand", campaign() == "nonbrand"),
        ("paid_brand", campaign() == "brand"),
        ("direct_type_in", typed_in()),
    ]
