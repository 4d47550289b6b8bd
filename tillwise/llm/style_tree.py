"""Extract the main text of web pages using site style trees (Yi, Liu and Li 2003).

The pages of a host are merged into one tree: elements with the same path of tags and names share a node. A site's
template has the same layout and text on every page, while its articles differ. Entropy measures this per node:

- presentation importance is the entropy of its child layouts;
- content importance is one minus the entropy of the distribution of its subtree's texts across pages. A text
  that is at least half links contributes no importance.

Adverts and reader comments vary as much as articles do, so elements whose markup identifies them as boilerplate also
get zero importance. Low-importance subtrees are removed from each page. A tree is stored only as rows keyed by node,
so a host of any size is distributed across the cluster.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    element_at,
    explode,
    greatest,
    inline,
    lit,
    log,
    lower,
    regexp_extract,
    size,
    struct,
    transform,
    try_divide,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tillwise.llm.batches import make_text_udf
from tillwise.llm.page_blocks import TextBlock, Element, parse_page
from tillwise.llm.rows import join_lookup, checkpoint_to_scratch

# For a node with n layouts, content importance has weight ATTENUATION ** n and presentation importance the remainder.
# Presentation can only raise the score: an article's wrapper is uniform, but pruning it would also drop the article.
ATTENUATION = 0.9

# Maximum number of ancestors stored in a path, from the root down, so that unclosed tags cannot make it unbounded.
# A deeper element still gets its own node, which inherits the boilerplate flag and is scored on its own texts.
MAX_ANCESTORS = 48

_BOILERPLATE_TAGS = frozenset(
    ("aside", "dialog", "footer", "form", "header", "menu", "nav")
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer gdpr header hidden masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_NAMES = frozenset(("article", "entry", "post", "story"))
_OUTLINE_SCHEMA = (
    "shape bigint, nodes array<struct<path: array<bigint>, style: bigint, is_furniture: boolean>>, "
    "features array<struct<node: bigint, text_hash: bigint, chars: bigint, link_chars: bigint>>"
)
_NODE = pa.struct(
    {"path": pa.list_(pa.int64()), "style": "int64", "is_furniture": "bool"}
)
_FEATURE = pa.struct(
    dict.fromkeys(("node", "text_hash", "chars", "link_chars"), "int64")
)
_ARROW_OUTLINE = pa.struct(
    {"shape": "int64", "nodes": pa.list_(_NODE), "features": pa.list_(_FEATURE)}
)
_CONTENT_SCHEMA = "shape bigint, blocks array<struct<node: bigint, text: string>>"
_ARROW_CONTENT = pa.struct(
    {
        "shape": "int64",
        "blocks": pa.list_(pa.struct({"node": "int64", "text": "string"})),
    }
)


def extract_main_text(pages: DataFrame, min_importance: float = 0.1) -> DataFrame:
    """Add the main ``text`` of each page (``url``, ``html``), with one line per block in page order.

    A subtree is removed if its importance is at most ``min_importance`` times that of the whole site. Character
    references are decoded, and whitespace within a block, including line breaks, is collapsed to one space.

    Null or empty html yields an empty text. Pages without a host are grouped as one site. Duplicate articles count
    once, so a site with only one distinct article is scored on markup and links alone. All input rows and columns are
    preserved, and long pages are not truncated.
    """
    outline_udf = make_text_udf(
        lambda htmls: pa.array(
            map(_extract_page_structure, htmls.to_pylist()), _ARROW_OUTLINE
        ),
        _OUTLINE_SCHEMA,
    )
    outlines = checkpoint_to_scratch(
        pages.select(
            _site_hash().alias("site"), outline_udf("html").alias("page")
        ).select("site", "page.*")
    )
    importance = checkpoint_to_scratch(_compute_node_importance(outlines))

    sites = importance.where(size("path") == 1).select(
        "site", col("content").alias("site_content")
    )
    is_noise = col("importance") <= min_importance * col("site_content")
    noise_branches = (
        importance.join(sites, "site")
        .where(is_noise)
        .select("site", col("node").alias("branch"))
    )
    # Pages with the same nodes are pruned identically, so compute removals per shape rather than per page.
    removals = checkpoint_to_scratch(
        outlines.select("site", "shape", explode("nodes.path").alias("path"))
        .distinct()
        .select(
            "site",
            "shape",
            _leaf_node_id().alias("node"),
            explode("path").alias("branch"),
        )
        .join(noise_branches, ["site", "branch"], "left_semi")
        .groupBy(xxhash64("site", "shape").alias("layout"))
        .agg(collect_set("node").alias("nodes"))
    )

    def build_main_text(match: Column) -> Column:
        removed_nodes = coalesce(match["nodes"], array())
        main_blocks = F.filter(
            col("text.blocks"),
            lambda block: ~array_contains(removed_nodes, block["node"]),
        )
        return struct(array_join(main_blocks["text"], "\n").alias("text"))

    content_udf = make_text_udf(
        lambda htmls: pa.array(
            map(_extract_content, htmls.to_pylist()), _ARROW_CONTENT
        ),
        _CONTENT_SCHEMA,
    )
    return join_lookup(
        pages.withColumn("text", content_udf("html")),
        xxhash64(_site_hash(), "text.shape"),
        removals,
        build_main_text,
    )


def _compute_node_importance(outlines: DataFrame) -> DataFrame:
    """Build the style trees: one row per site and node, with its ``content`` importance and overall ``importance``."""
    boilerplate_ids = transform(
        F.filter("nodes", lambda node: node["is_furniture"]),
        lambda node: _leaf_node_id(node["path"]),
    )
    content_hashes = F.filter(
        "features", lambda feature: ~array_contains("furniture", feature["node"])
    )["text_hash"]
    # The explode prevents Spark from recomputing the boilerplate ids for every text on a page.
    with_boilerplate = outlines.withColumn("furniture", explode(array(boilerplate_ids)))
    articles = with_boilerplate.withColumn("article", xxhash64(content_hashes))

    count = col("count")
    nodes = checkpoint_to_scratch(
        articles.select("site", "article", inline("nodes"))
        .groupBy("site", "path", "is_furniture", "style")
        .agg(count_distinct("article").alias("count"))
        .groupBy("site", _leaf_node_id().alias("node"), "path", "is_furniture")
        .agg(
            F.sum(count).alias("pages"),
            F.count("*").alias("styles"),
            F.sum(count * log(count)).alias("sameness"),
        )
    )
    text_stats = (
        articles.select("site", "article", inline("features"))
        .groupBy("site", "node", "text_hash", "chars", "link_chars")
        .agg(count_distinct("article").alias("count"))
        .withColumn(
            "prose", count * greatest(col("chars") - 2 * col("link_chars"), lit(0))
        )
        .groupBy("site", "node")
        .agg(
            F.sum(count * col("chars")).alias("chars"),
            F.sum("prose").alias("prose"),
            F.sum(col("prose") * log(count)).alias("spread"),
        )
    )

    def normalise_entropy(nats: Column) -> Column:
        return coalesce(try_divide(nats, log("pages")), lit(0.0))

    prior = (~col("is_furniture")).cast("int")
    branches = (
        text_stats.join(nodes, ["site", "node"])
        .withColumn("node", explode("path"))
        .groupBy("site", "node")
        .agg(
            (
                F.sum(prior * (col("prose") - normalise_entropy(col("spread"))))
                / F.sum("chars")
            ).alias("content")
        )
    )
    presentation = normalise_entropy(log("pages") - col("sameness") / col("pages"))
    content_weight = F.pow(ATTENUATION, "styles")
    weighted_score = (
        content_weight * col("content") + (1 - content_weight) * presentation
    )
    importance = (prior * greatest(weighted_score, "content")).alias("importance")
    return nodes.join(branches, ["site", "node"]).select(
        "site", "node", "path", "content", importance
    )


def _site_hash() -> Column:
    host = regexp_extract(
        lower("url"), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return xxhash64(coalesce(host, lit("")))


def _leaf_node_id(path: Column | str = "path") -> Column:
    return element_at(path, -1)


def _hash(*parts: object) -> int:
    return xxh3_64_intdigest(repr(parts).encode()) >> 1


def _extract_page_structure(html: str) -> tuple:
    """Return a page's layout hash, its style tree nodes, and the hash and size of each text block."""
    elements, blocks = parse_page(html)
    boilerplate = _find_boilerplate(elements, blocks)
    paths = _build_node_paths(elements, boilerplate)
    layouts = {
        (
            paths[element],
            tuple(paths[child][-1] for child in element.children),
            element in boilerplate,
        )
        for element in elements
    }
    nodes = {
        path: (path, _hash(layout), is_boilerplate)
        for path, layout, is_boilerplate in sorted(layouts)
    }
    features = [
        (
            paths[block.element][-1],
            xxh3_64_intdigest(block.text.encode()) >> 1,
            len(block.text),
            block.link_chars,
        )
        for block in blocks
    ]
    return _layout_hash(paths), [*nodes.values()], features


def _extract_content(html: str) -> tuple:
    elements, blocks = parse_page(html)
    paths = _build_node_paths(elements, _find_boilerplate(elements, blocks))
    return _layout_hash(paths), [
        (paths[block.element][-1], block.text) for block in blocks
    ]


def _layout_hash(paths: dict[Element, tuple[int, ...]]) -> int:
    return _hash(sorted({path[-1] for path in paths.values()}))


def _build_node_paths(
    elements: list[Element], boilerplate: set[Element]
) -> dict[Element, tuple[int, ...]]:
    """Map elements to node paths from the root. Matching siblings share a node; div and td are keyed by position."""
    paths: dict[Element, tuple[int, ...]] = {}
    path_cache, sibling_counts = {}, Counter()
    for element in elements:
        parent_path = paths.get(element.parent, ())
        signature = (element.tag, element.names, element in boilerplate)
        if element.tag in ("div", "td"):
            sibling_counts[element.parent, signature] += 1
            signature += (sibling_counts[element.parent, signature],)
        if (parent_path, signature) not in path_cache:
            path_cache[parent_path, signature] = (
                *parent_path[:MAX_ANCESTORS],
                _hash(parent_path[-1:], signature),
            )
        paths[element] = path_cache[parent_path, signature]
    return paths


def _find_boilerplate(elements: list[Element], blocks: list[TextBlock]) -> set[Element]:
    """Return the elements that have a boilerplate tag or name, or that are outside an explicitly marked-up article."""
    char_counts = dict.fromkeys(elements, 0)
    title_ancestors = set()
    for block in blocks:
        char_counts[block.element] += len(block.text)
    for element in reversed(elements[1:]):
        char_counts[element.parent] += char_counts[element]
        if element in title_ancestors or element.tag in ("h1", "main"):
            title_ancestors.add(element.parent)

    boilerplate = set()
    article_elements = set()
    article_roots = []
    for element in elements:
        markers = _BOILERPLATE_NAMES.intersection(
            element.names
        ) | _BOILERPLATE_TAGS.intersection([element.tag])
        is_wrapper = (
            element in title_ancestors
            and 2 * char_counts[element] > char_counts[elements[0]]
        )
        is_article_part = (
            element.parent in article_elements
            or not _ARTICLE_NAMES.isdisjoint(element.names)
        )
        is_article_header = markers == {"header"} and is_article_part
        if element.parent in boilerplate or (
            markers and not is_wrapper and not is_article_header
        ):
            boilerplate.add(element)
        elif element.parent in article_elements:
            article_elements.add(element)
        elif element.tag in ("article", "main"):
            article_elements.add(element)
            article_roots.append(element)

    content_chars = sum(
        len(block.text) for block in blocks if block.element not in boilerplate
    )
    if (
        title_ancestors.intersection(article_roots)
        or 2 * sum(char_counts[root] for root in article_roots) > content_chars
    ):
        for element in reversed(elements[1:]):
            if element in article_elements:
                article_elements.add(element.parent)
        return set(elements) - article_elements
    return boilerplate
