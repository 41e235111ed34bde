"""Query parsed HTML pages with Spark's array functions.

A parsed page is a struct of arrays with one entry per node in document order, and nodes are
identified by index. A node's descendants directly follow it, so a subtree search scans only
that range. Extraction therefore runs in the task that scanned the page, without shuffling HTML.

Except for `parse_html`, the functions take and return SQL expressions over the `page` column.
All of them return null for a null node.
"""

from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from bidlens.functions import html_nodes
from bidlens.functions.columns import ColumnOrName
from bidlens.functions.text import WHITE_SPACE

cloudpickle.register_pickle_by_value(html_nodes)

DOCUMENT_NODE = "0"

# Spark's default 10,000-row batches suit small rows; a worker would hold several 64 MB copies.
_ARROW_BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20)


def parse_html(spark: SparkSession, html: ColumnOrName) -> Column:
    """Parse HTML into the node struct expected in the `page` column.

    Also sets the session's Arrow batch byte limit, unless one is already configured.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF[0], None) is None:
        spark.conf.set(*_ARROW_BATCH_BYTES_CONF)
    parse_udf = F.arrow_udf(
        html_nodes.split_pages, from_arrow_type(html_nodes.NODES_TYPE)
    )
    # The UDF is deterministic; marking it otherwise stops Catalyst from inlining it into filters.
    return parse_udf.asNondeterministic()(html)


def let(body: str, **bindings: str) -> str:
    """Evaluate each binding once, in order, exposing it by name to later bindings and `body`."""
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def strip_whitespace(value: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"btrim({value}, '{WHITE_SPACE}')"


def first_where(nodes: str, predicate: str) -> str:
    """Return the first node that satisfies the SQL lambda `predicate`, or null."""
    return f"get(filter({nodes}, {predicate}), 0)"


def descendants(node: str) -> str:
    """Return all descendants of the node."""
    return let(
        "if(page.last[top] = top, array(), sequence(top + 1, page.last[top]))", top=node
    )


def children(node: str) -> str:
    """Return the node's direct children."""
    return let(
        f"filter({descendants('holder')}, n -> page.parent[n] = holder)", holder=node
    )


def parent(node: str) -> str:
    """Return the node's parent."""
    return f"page.parent[{node}]"


def is_ancestor(ancestor: str, node: str) -> str:
    """Check whether `node` is a descendant of `ancestor`."""
    return f"({ancestor} < {node} AND {node} <= page.last[{ancestor}])"


def matches_selector(node: str, selector: str) -> str:
    """Check whether the node matches `tag`, `.class`, `#id`, `tag.class` or `tag[attribute]`."""
    return f"contains(page.selectors[{node}], ' {selector} ')"


def select(selector: str, root: str = DOCUMENT_NODE) -> str:
    """Return matching elements in document order. A space is the CSS descendant combinator."""
    head, _, rest = selector.partition(" ")
    use_index = root == DOCUMENT_NODE and not head.isalnum()
    candidates = "page.marked" if use_index else descendants(root)
    matches = f"filter({candidates}, n -> {matches_selector('n', head)})"
    if not rest:
        return matches
    return f"array_distinct(flatten(transform({matches}, around -> {select(rest, 'around')})))"


def first(selector: str, root: str = DOCUMENT_NODE) -> str:
    """Return the first matching element, or null."""
    return f"get({select(selector, root)}, 0)"


def attribute(node: str, name: str) -> str:
    """Return the decoded attribute value, or null if the attribute is missing."""
    return f"page.attributes[{node}][{html_nodes.ATTRIBUTES.index(name)}]"


def own_text(node: str) -> str:
    """Return a text node's decoded, trimmed text, or null for an element."""
    return f"page.text[{node}]"


def descendant_texts(element: str) -> str:
    """Return the `own_text` of each of the element's descendants."""
    return f"transform({descendants(element)}, n -> {own_text('n')})"


def text(element: str) -> str:
    """Concatenate all text inside the element without a separator."""
    return f"array_join({descendant_texts(element)}, '')"
