"""Resolve, build and classify portal URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidlens.functions.columns import ColumnOrName
from bidlens.functions.text import contains_any
from bidlens.portal import DEFAULT_PORTAL, Portal

# Primary and fallback views for a bid's result.
RESULT_VIEW = "getBidResultView"
ALTERNATE_VIEW = "getSinglePacketResultView"
# A URL containing any of these is a bid detail page, unless its path is a start page.
DETAIL_KEYWORDS = (
    RESULT_VIEW,
    ALTERNATE_VIEW,
    "showbidDocument",
    "evaluation",
    "bidding/bid",
    "buyer-bid",
)
START_PAGES = ("", "dashboard", "home")
LOGOUT_PATH = "auth/logout"


def resolve_url(href: Column, portal: Portal = DEFAULT_PORTAL) -> Column:
    """Resolve a link to an absolute URL, leaving empty links unchanged."""
    absolute_url = F.concat(
        F.lit(f"{portal.base_url}/"), F.regexp_replace(href, r"\A/", "")
    )
    return F.when(href.rlike(r"\A(?:http|\z)"), href).otherwise(absolute_url)


def numeric_id(url: ColumnOrName) -> Column:
    """Return the last URL segment if it is all digits, else ''."""
    return F.regexp_extract(url, r"(?:\A|/)(\p{Nd}++)/*+\z", 1)


def result_url(
    bid_number: Column, view: str = RESULT_VIEW, portal: Portal = DEFAULT_PORTAL
) -> Column:
    """Build the result view URL for a numeric bid ID, or return '' if the ID is missing."""
    url = F.concat(F.lit(f"{portal.base_url}/bidding/bid/{view}/"), bid_number)
    return F.when(bid_number != "", url).otherwise("")


def page_kind(url: Column, portal: Portal = DEFAULT_PORTAL) -> Column:
    """Classify a request's final URL as 'logout', 'login', 'bids', 'landing' or 'other'."""
    return (
        F.when(url.contains(LOGOUT_PATH), "logout")
        .when(url.contains(portal.login_host), "login")
        .when(url.contains(portal.bids_host), "bids")
        .when(url.contains(portal.domain), "landing")
        .otherwise("other")
    )


def is_detail_url(url: Column, portal: Portal = DEFAULT_PORTAL) -> Column:
    """Check whether the URL points to a bid detail page."""
    path = F.btrim(F.substring_index(url, portal.bids_host, -1), F.lit("/"))
    return (
        url.isNotNull()
        & url.contains(portal.bids_host)
        & ~path.isin(*START_PAGES)
        & contains_any(url, DETAIL_KEYWORDS)
    )
