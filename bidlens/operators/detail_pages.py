"""Extract data from captured bid detail pages. None of these transformations shuffle.

`parse_pages` adds the `page` column. `with_result_table`, `with_vendor_lines` and `with_result`
each build on the previous step, so a job that needs several of them parses the HTML only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions import markup as page
from bidlens.functions.columns import alias_columns, evaluate_once
from bidlens.functions.markup import first_where, let, parse_html

# Panels that may contain the evaluation table, in priority order.
PANEL_IDS = ("collapseThree", "collapseTwo", "collapseOne")
# Outside the panels, a header containing one of these keywords identifies the evaluation table.
TABLE_KEYWORDS = ("seller", "vendor")
# Each header is assigned the first role with a matching keyword.
ROLE_KEYWORDS = {
    "name": ("seller", "vendor", "bidder"),
    "price": ("price", "value", "quote"),
    "rank": ("rank",),
    "status": ("status",),
}

# The winner is the last entry in `vendors` ranked L1.
WINNER_EXPR = "try_element_at(filter(vendors, v -> upper(v.vendor_rank) = 'L1'), -1)"


def parse_pages(captures: DataFrame) -> DataFrame:
    """Replace the `html` column with a `page` column of parsed nodes."""
    return captures.withColumn("page", parse_html(captures.sparkSession, "html")).drop(
        "html"
    )


def table_cells(captures: DataFrame) -> DataFrame:
    """Return one row per th or td in every table, with its position and enclosing panel."""
    panels = ", ".join(page.select(f"#{panel}") for panel in PANEL_IDS)
    nearest_panel = first_where(
        "panels", f"panel -> {page.is_ancestor('panel', 'cell')}"
    )
    cells = f"""transform(
        filter({page.children("line")},
               cell -> {page.matches_selector("cell", "td")} OR {page.matches_selector("cell", "th")}),
        cell -> named_struct('tag', if({page.matches_selector("cell", "th")}, 'th', 'td'),
                             'panel', {page.attribute(nearest_panel, "id")},
                             'cell_text', {page.text("cell")}))"""
    top_level_rows = (
        f"array_except({page.select('tr', 'grid')}, {page.select('table tr', 'grid')})"
    )
    tables = f"transform({page.select('table')}, grid -> transform({top_level_rows}, line -> {cells}))"
    return (
        parse_pages(captures.select("capture_id", "html"))
        .withColumn(
            "panels", evaluate_once(F.expr(f"sort_array(concat({panels}), false)"))
        )
        .selectExpr("capture_id", f"posexplode({tables}) AS (at, lines)")
        .selectExpr(
            "capture_id", "at + 1 AS table_no", "posexplode(lines) AS (line, cells)"
        )
        .selectExpr("*", "line + 1 AS row_no", "posexplode(cells) AS (at, cell)")
        .selectExpr("capture_id", "table_no", "row_no", "at + 1 AS col_no", "cell.*")
    )


def with_result_table(pages: DataFrame) -> DataFrame:
    """Add a `chosen` struct with the evaluation table's location and column roles.

    The struct is null if the page has no evaluation table. If several headers have the same
    role, the last one is used.
    """
    headers = f"transform({page.select('th', 'grid')}, header -> {page.text('header')})"
    tables_by_location = {
        panel: page.first("table", page.first(f"#{panel}")) for panel in PANEL_IDS
    }
    tables_by_location["header"] = first_where(
        page.select("table"),
        f"grid -> exists({headers}, header -> {_header_matches_sql(TABLE_KEYWORDS)})",
    )
    candidates = ", ".join(
        let(
            f"if(grid IS NULL, NULL, named_struct('node', grid, 'place', '{location}'))",
            grid=table,
        )
        for location, table in tables_by_location.items()
    )
    when_clauses = " ".join(
        f"WHEN {_header_matches_sql(keywords)} THEN '{role}'"
        for role, keywords in ROLE_KEYWORDS.items()
    )
    role_columns = ", ".join(
        f"'{role}_col', array_max(transform(roles, (r, at) -> if(r = '{role}', at + 1, NULL)))"
        for role in ROLE_KEYWORDS
    )
    fields = (
        f"'node', grid, 'found_in', found.place, 'headers', headers, {role_columns}"
    )
    result_table = let(
        f"if(grid IS NULL, NULL, named_struct({fields}))",
        found=f"coalesce({candidates})",
        grid="found.node",
        headers=headers,
        roles=f"transform(headers, header -> CASE {when_clauses} END)",
    )
    return pages.withColumn("chosen", evaluate_once(F.expr(result_table)))


def _header_matches_sql(keywords: tuple[str, ...]) -> str:
    return f"lower(header) RLIKE '{'|'.join(keywords)}'"


def with_vendor_lines(pages: DataFrame) -> DataFrame:
    """Add `chosen` and a `vendors` array of name, rank, price and status structs in page order.

    Rows with fewer than two cells or no name are skipped. Names are truncated at the first
    opening parenthesis or line break.
    """
    name_cell, price_cell, rank_cell, status_cell = (
        f"try_element_at(cells, chosen.{role}_col)" for role in ROLE_KEYWORDS
    )
    first_child = f"get({page.descendants('span')}, 0)"
    leading_text = f"coalesce({page.own_text(first_child)}, {page.text('span')})"
    raw_name = f"""coalesce({page.text(page.first("span.cid", name_cell))},
                              {let(leading_text, span=page.first("span", name_cell))},
                              {page.text(name_cell)}, '')"""
    raw_price = page.text(
        f"coalesce({page.first('span.bid_price', price_cell)}, {price_cell})"
    )
    truncated_name = rf"regexp_extract({raw_name}, '^[^(\r\n]*', 0)"
    vendor_struct = f"""named_struct(
        'vendor_name', {page.strip_whitespace(truncated_name)},
        'vendor_rank', coalesce({page.text(rank_cell)}, ''),
        'vendor_price', coalesce({raw_price}, ''),
        'status_flag', coalesce({page.text(status_cell)}, ''))"""
    body_rows = page.select("tr", page.first("tbody", "chosen.node"))
    rows = f"coalesce(transform({body_rows}, line -> {page.select('td', 'line')}), array())"
    parsed_rows = f"transform(filter({rows}, cells -> size(cells) >= 2), cells -> {vendor_struct})"
    vendors = f"filter({parsed_rows}, line -> line.vendor_name <> '')"
    return with_result_table(pages).withColumn(
        "vendors", evaluate_once(F.expr(vendors))
    )


def with_result(pages: DataFrame) -> DataFrame:
    """Add `vendors` and a `result` struct with the winner, price, bidder counts and date."""
    date_node = (
        f"coalesce({page.first('div.result_date')}, {page.first('span.result_date')})"
    )
    result_fields = alias_columns(
        bid_id="bid_id",
        winner_name=f"coalesce({WINNER_EXPR}.vendor_name, '')",
        winner_price=f"coalesce({WINNER_EXPR}.vendor_price, '')",
        num_bidders="size(vendors)",
        total_participants="size(vendors)",
        result_date=f"coalesce({page.text(date_node)}, '')",
    )
    return with_vendor_lines(pages).withColumn("result", F.struct(*result_fields))


def extract_result_tables(captures: DataFrame) -> DataFrame:
    """Return one row per capture with its evaluation table's location and column roles.

    `found_in` is 'none' if the capture has no evaluation table.
    """
    return with_result_table(
        parse_pages(captures.select("capture_id", "html"))
    ).selectExpr(
        "capture_id",
        "coalesce(chosen.found_in, 'none') AS found_in",
        f"int(array_position({page.select('table')}, chosen.node)) AS table_no",
        "chosen.headers",
        *(f"chosen.{role}_col" for role in ROLE_KEYWORDS),
    )


def vendor_rows(captures: DataFrame) -> DataFrame:
    """Return the vendor rows of each capture, with their text as displayed on the page."""
    return (
        with_vendor_lines(parse_pages(captures.select("capture_id", "bid_id", "html")))
        .selectExpr("capture_id", "bid_id", "posexplode(vendors) AS (offset, vendor)")
        .selectExpr("capture_id", "offset + 1 AS row_no", "bid_id", "vendor.*")
    )


def page_results(captures: DataFrame) -> DataFrame:
    """Extract the result from each non-empty capture, defaulting missing values to '' or 0."""
    non_empty_captures = captures.select("capture_id", "bid_id", "html").filter(
        "html <> ''"
    )
    return with_result(parse_pages(non_empty_captures)).select("capture_id", "result.*")
