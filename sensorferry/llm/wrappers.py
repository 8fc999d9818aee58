"""Main-text extraction by wrapper induction.

The most common tree shape among a host's pages is its pivot. Every page is aligned with the pivot,
which maps its text blocks to pivot slots. Text that appears in the same slot on nearly all pages
is template text. The subtree that holds most of the remaining distinct text is the main content.
A slot outside the body may rotate through a fixed pool of texts, such as ads; the recurring ones
are also treated as template text.

Reader comments also vary between pages. They are excluded because they lie outside the content
subtree, or because the markup identifies them (:mod:`.page_trees`).
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    flatten,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sensorferry.functions.tasks import map_values
from sensorferry.llm.frames import (
    digest_of,
    join_lookup,
    unique_column_names,
    text_or_empty,
    with_struct_fields,
)
from sensorferry.llm.page_trees import CONTAINERS, Block, Shape, align, parse
from sensorferry.storage.folders import materialize

# Stop narrowing the content at an element whose paragraphs exceed this share of its varying text.
_PARAGRAPH_SHARE = 0.1
# If more than this share of the content is constant, the pages are versions of the same article.
_SAME_ARTICLE_SHARE = 0.8
# An <article> without the headline is a teaser, unless it exceeds this share of the varying text.
_ARTICLE_SHARE = 0.25
# Minimum average number of distinct articles per text for a slot to count as rotating boilerplate.
_MIN_BOILERPLATE_OCCURRENCES = 3
_ALIGNMENT_CACHE_SIZE = 1024
# Larger templates are joined to pages by text hash instead of being attached to each page in full.
_ENTRIES_PER_PAGE = 256

_OUTLINE_SCHEMA = (
    "shape string, blocks array<struct<path: string, hash: long, chars: int>>"
)
_SLOT_TEXTS_SCHEMA = "array<struct<slot: string, hash: long, chars: int>>"
_LAYOUT_SCHEMA = "content string, body array<string>, main string, same_article boolean"


def extract_host(url: Column | str = "url") -> Column:
    """Return the lower-cased host of a URL, or null if it has none."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)", 1
    )
    return nullif(lower(host), lit(""))


def induce_wrappers(
    pages: DataFrame, constant_share: float = 0.9, min_pages: int = 4
) -> DataFrame:
    """Learn the ``pivot``, ``content`` and ``template`` of each ``host`` from all ``pages``.

    A text is constant if it appears in the same slot on at least ``constant_share`` of the host's
    distinct pages, with a minimum of two. The content is located from the remaining texts, each
    counted once. Constant texts are added to the template, by slot and hash, if the host has at
    least ``min_pages`` pages. So are texts that recur across articles, if they make up
    ``constant_share`` of a non-body slot with at least ``2 * min_pages`` occurrences. A recrawled
    article counts once.

    Only shapes and hashes are shuffled, and they are counted with partial aggregation, so no task
    has to process all pages of a host.
    """
    host_pages = pages.select(extract_host().alias("host"), "html").dropna()
    outlines = with_struct_fields(
        host_pages, map_values(col("html"), lambda: _extract_outline, _OUTLINE_SCHEMA)
    )
    outlines = materialize(
        outlines.drop("html").filter(size("blocks") > 0).distinct(), "outlines"
    )

    most_common_shape = F.max(struct("count", length("shape"), "shape"))["shape"]
    shapes_by_host = outlines.groupBy("host", "shape").count().groupBy("host")
    pivots = shapes_by_host.agg(
        most_common_shape.alias("pivot"), F.sum("count").alias("pages")
    )
    pivots = materialize(pivots, "pivots")

    with_pivot = join_lookup(
        outlines, pivots, "host", 96 + octet_length("pivot"), "inner"
    )
    aligned = map_values(
        struct("shape", "pivot", "blocks"), _make_slot_assigner, _SLOT_TEXTS_SCHEMA
    )
    page = xxhash64("host", "shape", "blocks").alias("page")
    page_texts = materialize(
        with_pivot.select("host", "pages", page, inline(aligned)), "placed-texts"
    )
    is_constant = col("count") >= greatest(constant_share * col("pages"), lit(2))
    text_counts = page_texts.groupBy("host", "pages", "slot", "hash", "chars").count()
    text_counts = materialize(
        text_counts.withColumn("constant", is_constant), "slot-texts"
    )

    layouts = materialize(_infer_layouts(text_counts, pivots), "layouts")
    constant_texts = text_counts.filter(col("constant") & (col("pages") >= min_pages))
    boilerplate = _find_boilerplate_texts(
        _with_article_ids(page_texts, text_counts, layouts), constant_share, min_pages
    )
    entries_by_host = (
        constant_texts.select(*boilerplate.columns).union(boilerplate).groupBy("host")
    )
    templates = entries_by_host.agg(
        sort_array(collect_set(struct("slot", "hash"))).alias("template")
    )
    template = coalesce(when(~col("same_article"), col("template")), array())
    wrappers = layouts.join(templates, "host", "left").withColumn("template", template)
    return materialize(wrappers.drop("body", "main", "same_article"), "wrappers")


def extract_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add the main ``text`` of each page's full ``html``, using the wrapper for its ``url`` host.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines; ``<br>`` ends a block. The headline is part of the article.

    A page with no host or wrapper, or one that does not match its wrapper, is used as its own
    pivot. Null or empty markup yields an empty string, and duplicate rows are preserved. An existing
    ``text`` column is overwritten and other columns pass through. Empty input yields empty output.
    """
    host_col, wrapper_col, digest_col, entries_col = unique_column_names(
        pages, "host", "wrapper", "digest", "own"
    )
    is_large = size("template") > _ENTRIES_PER_PAGE
    template = when(is_large, array()).otherwise(col("template")).alias("template")
    lookup = wrappers.select("host", struct("pivot", "content", template)).toDF(
        host_col, wrapper_col
    )
    row_bytes = (
        128
        + octet_length(col(wrapper_col)["pivot"])
        + 64 * size(col(wrapper_col)["template"])
    )
    joined = join_lookup(
        pages.withColumn(host_col, extract_host()), lookup, host_col, row_bytes
    )
    if not wrappers.filter(is_large).isEmpty():
        entries = _match_template_entries(pages, wrappers.filter(is_large)).toDF(
            digest_col, entries_col
        )
        with_digest = joined.withColumn(digest_col, _page_digest())
        joined = join_lookup(
            with_digest, entries, digest_col, 64 + 64 * size(entries_col)
        )
        template = coalesce(entries_col, col(wrapper_col)["template"])
        joined = joined.withColumn(
            wrapper_col, col(wrapper_col).withField("template", template)
        )
    page = struct(
        text_or_empty("html").alias("html"), col(wrapper_col).alias("wrapper")
    )
    extracted = joined.withColumn("text", map_values(page, _make_extractor, "string"))
    return extracted.drop(host_col, wrapper_col, digest_col, entries_col)


def _page_digest() -> Column:
    return digest_of(concat_ws("/", extract_host(), "html"))


def _match_template_entries(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return, per page digest, the host's template entries whose text appears on that page."""
    host_pages = pages.select(
        extract_host().alias("host"), _page_digest().alias("digest"), "html"
    ).dropna()
    host_pages = join_lookup(host_pages, wrappers.select("host"), "host", 96, "inner")
    hashes = map_values(col("html"), lambda: _extract_outline, _OUTLINE_SCHEMA)[
        "blocks"
    ]["hash"]
    join_key = struct("host", "hash").alias("key")
    page_hashes = host_pages.select(
        "digest", "host", explode(hashes).alias("hash")
    ).select("digest", join_key)
    entries = wrappers.select("host", inline("template")).groupBy(join_key)
    entries = entries.agg(collect_list(struct("slot", "hash")).alias("entries"))
    row_bytes = 96 + 64 * size("entries")
    matched = join_lookup(
        page_hashes, materialize(entries, "template-texts"), "key", row_bytes, "inner"
    )
    page_entries = matched.groupBy("digest").agg(
        flatten(collect_set("entries")).alias("entries")
    )
    return materialize(page_entries, "page-templates")


def _infer_layouts(text_counts: DataFrame, pivots: DataFrame) -> DataFrame:
    """Add each pivot's content location and a flag for whether all pages have the same article."""
    is_constant = col("constant")
    total_chars = col("chars") * col("count")
    slot_stats = text_counts.groupBy("host", "slot").agg(
        F.sum(when(is_constant, 0).otherwise(col("chars"))).alias("varying"),
        F.sum(when(is_constant, 0).otherwise(total_chars)).alias("filled"),
        F.sum(when(is_constant, total_chars).otherwise(0)).alias("constant"),
    )
    summary = collect_list(struct("slot", "varying", "filled", "constant")).alias(
        "slots"
    )
    hosts = pivots.join(slot_stats.groupBy("host").agg(summary), "host")
    layout = map_values(struct("pivot", "slots"), lambda: _infer_layout, _LAYOUT_SCHEMA)
    return with_struct_fields(hosts, layout).drop("slots")


def _with_article_ids(
    page_texts: DataFrame, text_counts: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Return the texts outside the body, each with the ``article`` ID of its page.

    The ID is the hash of a long text in the main slot. Shared texts are preferred to edited ones,
    so that near-duplicate pages get the same ID.
    """
    body_slots = layouts.select("host", "body", "main")
    page_texts = join_lookup(page_texts, body_slots, "host", 128 + 64 * size("body"))
    join_key = xxhash64("host", "slot", "hash", "chars").alias("key")
    shared_texts = text_counts.filter(col("count") > 1).select(
        join_key, "count", "constant"
    )
    main_texts = page_texts.filter(col("slot") == col("main")).select(
        "page", "hash", "chars", join_key
    )
    main_texts = join_lookup(main_texts, shared_texts, "key", 48).fillna(
        {"count": 1, "constant": False}
    )
    scored_hash = struct(
        col("chars") * least("count", lit(_MIN_BOILERPLATE_OCCURRENCES)), "hash"
    )
    varying_by_page = main_texts.filter(~col("constant")).groupBy("page")
    article_ids = varying_by_page.agg(F.max(scored_hash)["hash"].alias("article"))
    non_body_texts = page_texts.filter(~array_contains("body", col("slot"))).join(
        article_ids, "page", "left"
    )
    return non_body_texts.withColumn("article", coalesce("article", "page"))


def _find_boilerplate_texts(
    page_texts: DataFrame, constant_share: float, min_pages: int
) -> DataFrame:
    """Return the ``host``, ``slot`` and ``hash`` of recurring texts in rotating slots."""
    count = col("count")
    article_counts = page_texts.groupBy("host", "slot", "hash").agg(
        count_distinct("article").alias("count")
    )
    recurring_count = F.sum(when(count > 1, count).otherwise(0))
    has_min_support = (F.sum(count) >= 2 * min_pages) & (
        avg(count) >= _MIN_BOILERPLATE_OCCURRENCES
    )
    slots = article_counts.groupBy("host", "slot").agg(
        (has_min_support & (recurring_count >= constant_share * F.sum(count))).alias(
            "rotates"
        ),
        collect_list(when(count > 1, col("hash"))).alias("hashes"),
    )
    return slots.filter("rotates").select(
        "host", "slot", explode("hashes").alias("hash")
    )


def _extract_outline(page: str) -> tuple[str, list[tuple]]:
    shape, blocks = parse(page)
    return json.dumps(shape), [
        (path, _hash_text(text), chars) for path, text, chars in blocks
    ]


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _deserialize_shape(shape_json: str) -> Shape:
    return Shape.from_lists(json.loads(shape_json))


def _iter_ancestor_paths(path: str) -> Iterator[str]:
    """Yield the path itself, then each ancestor path up to the root."""
    yield path
    while path:
        path = path[: path.rfind("/", 0, -1) + 1]
        yield path


def _make_slot_assigner() -> Callable[[dict], list[tuple]]:
    @lru_cache(_ALIGNMENT_CACHE_SIZE)
    def align_to_pivot(shape: str, pivot: str) -> dict[str, str]:
        return align(_deserialize_shape(shape), _deserialize_shape(pivot))

    def assign_slots(page: dict) -> list[tuple]:
        slot_by_path = align_to_pivot(page["shape"], page["pivot"])
        blocks = (
            block.values() for block in page["blocks"] if block["path"] in slot_by_path
        )
        return sorted(
            {
                (slot_by_path[path], text_hash, chars)
                for path, text_hash, chars in blocks
            }
        )

    return assign_slots


def _infer_layout(host: dict) -> tuple[str, list[str], str, bool]:
    """Return a host's content path, body slots, main slot and same-article flag.

    The body slots hold the bulk of the content. The main slot is the body slot with the most
    varying text summed over all pages.
    """
    varying_chars = [(slot["slot"], slot["varying"]) for slot in host["slots"]]
    content_path = _find_content_path(_deserialize_shape(host["pivot"]), varying_chars)
    content_slots = [
        slot for slot in host["slots"] if slot["slot"].startswith(content_path)
    ]
    constant_chars = sum(slot["constant"] for slot in content_slots)
    sizes = [slot["varying"] for slot in content_slots]
    min_body_chars = min(max(sizes), _ARTICLE_SHARE * sum(sizes))
    body_slots = {
        slot["slot"]: slot["filled"]
        for slot in content_slots
        if slot["varying"] >= min_body_chars
    }
    same_article = constant_chars > _SAME_ARTICLE_SHARE * (constant_chars + sum(sizes))
    return (
        content_path,
        sorted(body_slots),
        max(sorted(body_slots), key=body_slots.get),
        same_article,
    )


def _find_content_path(shape: Shape, varying_chars: Iterable[tuple[str, int]]) -> str:
    """Return the path of the largest ``<article>``, or else of the deepest dominant container.

    Size is measured in varying text. A container is dominant if it holds more than half of its
    parent's text and more than twice as much as any sibling container.
    """
    direct_chars, subtree_chars = Counter(), Counter()
    for path, chars in varying_chars:
        direct_chars[path] += chars
        for ancestor in _iter_ancestor_paths(path):
            subtree_chars[ancestor] += chars
    h1_ancestors = {
        prefix
        for path in direct_chars
        if shape.at(path).tag == "h1"
        for prefix in _iter_ancestor_paths(path)
    }
    large_subtrees = {
        path
        for path, chars in subtree_chars.items()
        if chars > _ARTICLE_SHARE * subtree_chars[""]
    }
    if articles := [
        path
        for path in sorted(h1_ancestors | large_subtrees)
        if shape.at(path).tag == "article"
    ]:
        return max(articles, key=subtree_chars.get)

    path = ""
    while True:
        node = shape.at(path)
        children = {
            f"{path}{index}/": child for index, child in enumerate(node.children)
        }
        containers = [
            child_path
            for child_path, child in children.items()
            if child.tag in CONTAINERS
        ]
        largest, second_largest, *_ = [
            *sorted(containers, key=subtree_chars.__getitem__, reverse=True),
            None,
            None,
        ]
        is_dominant = subtree_chars[largest] > max(
            subtree_chars[path] / 2, 2 * subtree_chars[second_largest]
        )
        paragraph_chars = direct_chars[path] + sum(
            subtree_chars[child_path]
            for child_path, child in children.items()
            if child.tag == "p"
        )
        if not is_dominant or paragraph_chars > _PARAGRAPH_SHARE * subtree_chars[path]:
            return path
        # Text that continues into a child of the same kind indicates an unclosed tag.
        if direct_chars[path] and children[largest][:2] == node[:2]:
            return path
        path = largest


def _select_content_blocks(
    shape: Shape, blocks: list[Block], content_path: str
) -> list[Block]:
    """Return the blocks in the content, in siblings that continue it, and in sibling headlines."""
    if not content_path:
        return blocks
    _, parent_path, *_ = _iter_ancestor_paths(content_path)
    node = shape.at(content_path)
    is_distinctive = node.name or node.tag in ("article", "section", "tr")
    sibling_paths = (
        f"{parent_path}{index}/"
        for index, sibling in enumerate(shape.at(parent_path).children)
        if sibling.tag == "h1" or (is_distinctive and sibling[:2] == node[:2])
    )
    roots = (content_path, *sibling_paths)
    return [block for block in blocks if block.path.startswith(roots)]


def _remove_template_blocks(
    blocks: list[Block], slot_by_path: dict[str, str], template: list[dict]
) -> Iterator[Block]:
    template_keys = {(entry["slot"], entry["hash"]) for entry in template}
    for block in blocks:
        slot = slot_by_path.get(block.path)
        if not template_keys or (slot, _hash_text(block.text)) not in template_keys:
            yield block


def _make_extractor() -> Callable[[dict], str]:
    @lru_cache(_ALIGNMENT_CACHE_SIZE)
    def align_to_pivot(shape: Shape, pivot: str) -> dict[str, str]:
        return align(shape, _deserialize_shape(pivot))

    def extract(page: dict) -> str:
        shape, blocks = parse(page["html"])
        content_path = None
        if wrapper := page["wrapper"]:
            slot_by_path = align_to_pivot(shape, wrapper["pivot"])
            content_path = next(
                (
                    path
                    for path, slot in slot_by_path.items()
                    if slot == wrapper["content"]
                ),
                None,
            )
            blocks = list(
                _remove_template_blocks(blocks, slot_by_path, wrapper["template"])
            )
        if content_path is None or not any(
            block.path.startswith(content_path) for block in blocks
        ):
            content_path = _find_content_path(
                shape, ((block.path, block.prose_chars) for block in blocks)
            )
        return "\n".join(
            block.text for block in _select_content_blocks(shape, blocks, content_path)
        )

    return extract
