"""Extract article text from web pages by inferring each host's template.

Tokens that a template emits together occur equally often on every page, so they have the same
occurrence vector across a host's pages (Arasu and Garcia-Molina, 2003). The equivalence classes
that are frequent, ordered and properly nested form the template; the article fills its slots.

Each vector is stored as an XOR of hashes, so even a skewed host with a third of all pages is
aggregated map-side, and no task has to hold all of a host's pages. Input pages have ``url`` and
``html`` columns.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from kerbside.functions.text import extract_first_group
from kerbside.llm.batches import limit_arrow_batch_size, values
from kerbside.llm.columns import pack_row_struct
from kerbside.llm.html_tokens import parse_page
from kerbside.llm.page_slots import (
    EquivalenceClassMember,
    Template,
    main_text,
    build_template,
)
from kerbside.operators.common.keyed import join_lookup
from kerbside.sources.scratch import staged

_HOST = extract_first_group(
    "lower(url)", r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
)

_OCCURRENCE_TYPE = pa.struct(
    {
        "token": pa.int64(),
        "parent": pa.int64(),
        "tag": pa.string(),
        "prose": pa.int32(),
        "count": pa.int32(),
    }
)
_TEMPLATE_TYPE = pa.struct(
    {
        "fixed": pa.list_(pa.int64()),
        "slots": pa.map_(pa.int64(), pa.float64()),
        "records": pa.map_(pa.int64(), pa.float64()),
    }
)


def infer_templates(
    pages: DataFrame,
    min_pages: int = 3,
    min_support: float = 0.5,
    min_order_ratio: float = 0.8,
) -> DataFrame:
    """Return ``host`` and ``template`` for each host with at least ``min_pages`` distinct pages.

    A token is frequent if it appears on at least ``min_pages`` pages and ``min_support`` of its
    host's pages, so a template has at most ``1 / min_support`` times the tokens of an average
    page. A token is ordered if it has the same neighbour within its equivalence class on at least
    ``min_order_ratio`` of its pages. Duplicate pages count once.
    """
    tokenized = staged(_tokenize_pages(pages))
    occurrences = tokenized.selectExpr(
        "host", "page", "posexplode(tokens) AS (place, at)"
    ).select("host", "page", "place", "at.*")
    page_counts = tokenized.groupBy("host").agg(expr("count(*) AS host_pages"))
    token_stats = occurrences.groupBy("host", "token", "parent", "tag").agg(
        expr("bit_xor(xxhash64(page, count)) AS class_id"),
        expr("count(*) AS pages"),
        expr("sum(count) AS occurrences"),
        expr("sum(prose) AS prose"),
    )
    frequent_tokens = staged(
        join_lookup(token_stats.filter(f"pages >= {min_pages}"), page_counts, ["host"])
        .filter(f"pages >= {min_support} * host_pages")
        .drop("host_pages")
    )

    @arrow_udf(
        "fixed ARRAY<BIGINT>, slots MAP<BIGINT, DOUBLE>, records MAP<BIGINT, DOUBLE>"
    )
    def build_templates(member_lists: pa.Array) -> pa.Array:
        templates = (
            build_template(EquivalenceClassMember(**member) for member in members)
            for members in values(member_lists)
        )
        return pa.array(
            [(sorted(fixed), *maps) for fixed, *maps in templates], _TEMPLATE_TYPE
        )

    return (
        frequent_tokens.join(
            _count_modal_neighbours(occurrences, frequent_tokens), ["host", "token"]
        )
        .filter(f"steady_pages >= {min_order_ratio} * pages")
        .groupBy("host")
        .agg(
            expr(
                f"sort_array(collect_list(struct({', '.join(EquivalenceClassMember._fields)}))) AS members"
            )
        )
        .select("host", build_templates("members").alias("template"))
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Replace ``html`` with a ``text`` column containing the article, one block per line.

    Templates are inferred from the pages unless provided. Static template text, slots outside the
    article, link lists and elements marked as boilerplate (menus, ads, forms, comments, etc.) are
    removed. A page with no URL or no host template falls back to its own structure. Text shared
    by a few articles, or by revisions of one article, is kept. Null HTML yields empty text.
    Duplicate rows are preserved.
    """
    templates = staged(infer_templates(pages)) if templates is None else templates

    @arrow_udf("STRING")
    def extract_texts(
        htmls: pa.Array, hosts: pa.Array, serialized_templates: pa.Array
    ) -> pa.Array:
        template_cache: dict[int | None, Template] = {}
        texts = []
        for row, (html, host) in enumerate(
            zip(values(htmls), values(hosts), strict=True)
        ):
            if host not in template_cache:
                template_cache[host] = _deserialize_template(
                    serialized_templates[row].as_py()
                )
            texts.append(
                main_text(parse_page(html), template_cache[host]).encode(
                    errors="replace"
                )
            )
        return pa.array(texts, pa.string())

    text = extract_texts(expr("make_valid_utf8(row.html)"), "host", "template")
    pages_with_host = pack_row_struct(limit_arrow_batch_size(pages), f"{_HOST} AS host")
    return (
        join_lookup(pages_with_host, templates.select("host", "template"), ["host"])
        .select(col("row").withField("text", text).dropFields("html").alias("row"))
        .select("row.*")
    )


def _tokenize_pages(pages: DataFrame) -> DataFrame:
    """Return each page's distinct tokens in first-seen order, deduplicating pages per host."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = pa.array(
                map(_extract_tokens, values(batch["html"])), pa.list_(_OCCURRENCE_TYPE)
            )
            yield batch.drop_columns("html").append_column("tokens", tokens)

    occurrence_schema = (
        "token: BIGINT, parent: BIGINT, tag: STRING, prose: INT, count: INT"
    )
    return (
        limit_arrow_batch_size(pages)
        .selectExpr(f"{_HOST} AS host", "make_valid_utf8(html) AS html")
        .filter("host IS NOT NULL AND html IS NOT NULL")
        .mapInArrow(
            tokenize_batches, f"host STRING, tokens ARRAY<STRUCT<{occurrence_schema}>>"
        )
        .distinct()
        .withColumn("page", expr("xxhash64(tokens)"))
    )


def _extract_tokens(html: str) -> list[tuple]:
    page = parse_page(html)
    block_info = {
        block.token: (block.parent, None, block.prose) for block in page.blocks
    }
    occurrences = []
    for token, count in page.counts.items():
        if element := page.elements.get(token):
            occurrences.append(
                (token, element.parent, element.tag, element.prose, count)
            )
        else:
            parent, tag, prose_chars = block_info[token]
            occurrences.append((token, parent, tag, prose_chars * count, count))
    return occurrences


def _count_modal_neighbours(
    occurrences: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Count the pages on which each frequent token has its most common same-class neighbour."""
    token_classes = frequent_tokens.select("host", "token", "class_id")
    window_sql = "OVER (PARTITION BY host, page, class_id ORDER BY place)"
    return (
        join_lookup(occurrences, token_classes, ["host", "token"], "inner")
        .withColumn(
            "both", expr(f"array(lag(token) {window_sql}, lead(token) {window_sql})")
        )
        .selectExpr("host", "token", "posexplode(both) AS (side, neighbour)")
        .groupBy("host", "token", "side", "neighbour")
        .count()
        .groupBy("host", "token")
        .agg(expr("max(count) AS steady_pages"))
    )


def _deserialize_template(serialized: dict | None) -> Template:
    if serialized is None:
        return Template()
    return Template(
        frozenset(serialized["fixed"]),
        dict(serialized["slots"]),
        dict(serialized["records"]),
    )
