"""Extract bid cards, links and pagination state from captured listing pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions import markup as page
from bidlens.functions.columns import alias_columns
from bidlens.functions.markup import first_where, let
from bidlens.functions.text import normalize_digits
from bidlens.functions.urls import ALTERNATE_VIEW, numeric_id, resolve_url, result_url
from bidlens.operators.detail_pages import parse_pages
from bidlens.portal import DEFAULT_PORTAL, Portal

# Labels displayed beside a card's quantity and above its buyer.
QUANTITY_LABEL = "Quantity"
BUYER_LABEL = "Department Name And Address:"
# Text that appears on a listing page when the awarded bids filter is active.
AWARDED = "awarded"


def extract_page_cards() -> Column:
    """Return a parsed page's bid cards as structs, in order, skipping ads and cards with no ID."""
    full_title = page.strip_whitespace(page.attribute("titled", "data-content"))
    texts_after_label = f"""transform(filter({page.children(page.parent("label"))}, node -> node > label),
                                node -> {page.own_text("node")})"""
    buyer_lines = f"""transform({page.descendant_texts(page.first(".col-md-5", "card"))},
                                line -> {page.strip_whitespace(f"replace(line, '{BUYER_LABEL}')")})"""
    fields = {
        "bid_id": page.text("link"),
        "href": page.attribute("link", "href"),
        "title": f"if({full_title} <> '', {full_title}, {page.text('titled')})",
        "quantity": first_where(texts_after_label, "piece -> piece IS NOT NULL"),
        "buyer": f"array_join(array_remove({buyer_lines}, ''), '\\n')",
        "start_date": page.text(page.first("span.start_date", "card")),
        "end_date": page.text(page.first("span.end_date", "card")),
    }
    struct_args = ", ".join(
        f"'{name}', coalesce({expr}, '')" for name, expr in fields.items()
    )
    card_struct = let(
        f"named_struct({struct_args})",
        link=page.first(".block_header a.bid_no_hover", "card"),
        titled=page.first(".card-body a[data-content]", "card"),
        label=first_where(
            page.select("strong", "card"),
            f"strong -> contains({page.text('strong')}, '{QUANTITY_LABEL}')",
        ),
    )
    cards = f"transform({page.select('#bidCard .card')}, card -> {card_struct})"
    return F.expr(f"filter({cards}, card -> card.bid_id <> '')")


def has_next_page() -> Column:
    """Return whether a parsed page has pagination whose "next" link is not disabled."""
    pagination = page.first(".pagination2")
    disabled_next = page.first(".pagination2 span.next")
    return F.expr(f"{pagination} IS NOT NULL AND {disabled_next} IS NULL")


def bid_cards(listing_pages: DataFrame) -> DataFrame:
    """Return one row per bid card in each capture, numbered within its page by `card_no`."""
    return (
        parse_pages(listing_pages.select("page_id", "html"))
        .select("page_id", F.posexplode(extract_page_cards()).alias("offset", "card"))
        .selectExpr("page_id", "offset + 1 AS card_no", "card.*")
    )


def with_links(cards: DataFrame, portal: Portal = DEFAULT_PORTAL) -> DataFrame:
    """Add the bid URL, numeric ID and both result URLs, all derived from `href`."""
    id_column = F.col("numeric_id")
    return (
        cards.withColumn("bid_url", resolve_url(F.col("href"), portal))
        .withColumn("numeric_id", numeric_id("bid_url"))
        .withColumns(
            {
                "result_url": result_url(id_column, portal=portal),
                "alternate_url": result_url(id_column, ALTERNATE_VIEW, portal),
            }
        )
    )


def extract_page_states(listing_pages: DataFrame) -> DataFrame:
    """Return the card count, awarded filter status and pagination state of each capture."""

    def extract_int(text: Column, pattern: str) -> Column:
        return F.regexp_extract(normalize_digits(text), pattern, 0).try_cast("int")

    body_text = f"coalesce({page.text(page.first('body'))}, '')"
    current_page_node = first_where(
        page.select(".pagination2 span.current"),
        f"span -> NOT ({page.matches_selector('span', '.prev')} OR {page.matches_selector('span', '.next')})",
    )
    link_texts = f"transform({page.select('.pagination2 a.page-link')}, link -> {page.text('link')})"
    page_numbers = F.transform(
        F.expr(link_texts), lambda text: extract_int(text, r"\A\d+\z")
    )
    state_columns = alias_columns(
        cards=f"size({page.select('#bidCard div.card')})",
        awarded=f"contains(lower({body_text}), '{AWARDED}')",
        current_page=F.coalesce(
            extract_int(F.expr(page.text(current_page_node)), r"\A[+-]?\d+\z"), F.lit(1)
        ),
        total_pages=F.greatest(F.array_max(page_numbers), F.lit(1)),
        has_next=has_next_page(),
    )
    return (
        parse_pages(listing_pages.select("page_id", "html"))
        .select("page_id", *state_columns)
        .withColumn("awarded", F.expr("cards > 0 AND awarded"))
    )
