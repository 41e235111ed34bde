"""Distinguish usable detail page captures from logins, redirects, captchas and empty pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions import markup as page
from bidlens.functions.columns import alias_columns, evaluate_once
from bidlens.functions.urls import is_detail_url, page_kind
from bidlens.operators.detail_pages import parse_pages
from bidlens.portal import DEFAULT_PORTAL, Portal

# The lowercased HTML of a bid page contains at least one of these markers.
CONTENT_MARKERS = (
    "collapseone",
    "collapsetwo",
    "collapsethree",
    "seller",
    "vendor",
    "bidder",
    "financial evaluation",
    "technical evaluation",
    "bid_price",
    "bid-result",
)
# A captcha is an iframe whose URL contains one of these keywords, or the element with this ID.
CAPTCHA_KEYWORDS = ("captcha", "turnstile")
CHALLENGE_ID = "challenge-running"

CLASSIFICATION_COLUMNS = (
    "page_kind",
    "valid_detail_url",
    "has_bid_content",
    "has_captcha",
    "usable",
)

# A captcha requires an iframe, the challenge ID, or an ID with a numeric character reference.
_CAPTCHA_PREFILTER = rf"""contains(lowered, '<iframe') OR contains(lowered, '{CHALLENGE_ID}')
    OR (contains(lowered, '&#') AND lowered RLIKE r'id\s*=\s*.?[a-z-]*+&#')"""


def classify_captures(
    captures: DataFrame, portal: Portal = DEFAULT_PORTAL
) -> DataFrame:
    """Add the `CLASSIFICATION_COLUMNS`, parsing only pages that match the captcha prefilter."""
    url = F.col("final_url")
    text_checks = alias_columns(
        page_kind=page_kind(url, portal),
        valid_detail_url=is_detail_url(url, portal),
        has_bid_content=has_bid_content("lowered"),
        suspect=f"if({_CAPTCHA_PREFILTER}, html, NULL)",
    )
    return (
        captures.withColumn("lowered", F.lower("html"))
        .select("*", F.inline(F.array(F.struct(*text_checks))))
        .withColumn("page", page.parse_html(captures.sparkSession, "suspect"))
        .withColumn("has_captcha", _has_captcha())
        .withColumn(
            "usable", F.expr("valid_detail_url AND has_bid_content AND NOT has_captcha")
        )
        .drop("lowered", "suspect", "page")
    )


def parse_usable_pages(
    captures: DataFrame, portal: Portal = DEFAULT_PORTAL
) -> DataFrame:
    """Return usable captures, as defined by `classify_captures`, each parsed once into `page`."""
    candidates = (
        captures.filter(is_detail_url(F.col("final_url"), portal))
        .withColumn("lowered", evaluate_once(F.lower("html")))
        .filter(has_bid_content("lowered"))
        .drop("lowered")
    )
    return parse_pages(candidates).filter(~_has_captcha())


def has_bid_content(lower_html_col: str) -> Column:
    """Check whether a column of lowercased HTML contains any of the `CONTENT_MARKERS`."""
    condition = " OR ".join(
        f"contains({lower_html_col}, '{marker}')" for marker in CONTENT_MARKERS
    )
    return F.expr(f"({condition}) IS TRUE")


def _has_captcha() -> Column:
    is_captcha = (
        f"{page.attribute('frame', 'src')} RLIKE '{'|'.join(CAPTCHA_KEYWORDS)}'"
    )
    has_captcha_iframe = f"exists({page.select('iframe[src]')}, frame -> {is_captcha})"
    return F.expr(
        f"{has_captcha_iframe} OR {page.first('#' + CHALLENGE_ID)} IS NOT NULL"
    )
