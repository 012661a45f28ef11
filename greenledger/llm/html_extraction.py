"""Main-text extraction for web pages, inferring each host's template from equivalence classes of tokens.

Follows Arasu and Garcia-Molina, "Extracting structured data from web pages" (2003). A token is an element or a text
block in a given role, and its occurrence vector holds its count on each page of the host. Tokens generated by the same
part of a template share a vector. The large, frequent, ordered and properly nested equivalence classes form the
template, and the content between them is data.

Each vector is stored as an order-independent hash, so a host's pages never have to be collected in a single task.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnull,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from greenledger.functions.numbers import sum_where
from greenledger.llm.article_slots import Template, extract_article_text, element_tokens
from greenledger.llm.batches import slice_batches_by_bytes
from greenledger.llm.columns import text_or_empty
from greenledger.llm.page_outline import BOILERPLATE_WORDS, Outline
from greenledger.operators.arrays import map_batches
from greenledger.operators.joins import skew_join
from greenledger.sources.workspace import Scratch, materialize

# A class is frequent if it occurs on at least this fraction of a host's distinct pages.
MIN_SHARE = 0.1
# A class is ordered if its tokens appear in the same order on at least this fraction of its pages.
MIN_ORDERED = 0.9

_HOST = r"^(?:[^:/?#]+:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_TOKEN_ID_FIELDS = {
    "token": pa.int64(),
    "parent": pa.int64(),
    "tag": pa.string(),
    "named": pa.bool_(),
}
_SUM_FIELDS = ("count", "own", "chars", "leads")
_TOKEN_FIELDS = (
    _TOKEN_ID_FIELDS
    | dict.fromkeys(("place", *_SUM_FIELDS), pa.int64())
    | {"amid_text": pa.bool_()}
)
_OUTLINE_SCHEMA = pa.schema(
    {"host": pa.string(), "tokens": pa.list_(pa.struct(_TOKEN_FIELDS))}
)


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    furniture_words: frozenset[str] = BOILERPLATE_WORDS,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Extract each page's article, returning `page_id`, `url`, `text` and the text length `n_chars`.

    The text consists of the blocks in the article slot of the host's template, in page order, with character references
    decoded and whitespace collapsed. Ties go to the first slot. By default, `templates` are inferred from the input
    pages. A page with a null URL or a rare layout serves as its own template. Within the slot, elements are also
    removed if the HTML marks them as boilerplate, or if their class or id consists of `furniture_words`.

    Pages are neither filtered by length nor truncated. Null or empty HTML gives '', duplicate rows are preserved,
    empty input gives an empty result, and other columns are dropped.
    """
    if templates is None:
        templates = infer_templates(
            pages, furniture_words=furniture_words, url=url, html=html
        )
    input_df = _with_host(
        pages.select(key, url, text_or_empty(html)).toDF("page_id", "url", "html")
    )

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "html"):
            texts = [
                extract_article_text(
                    Outline(page, furniture_words),
                    Template(slots or (), fixed or (), comments or ()),
                )
                for page, slots, fixed, comments in zip(
                    *batch.select(["html", *Template._fields]).to_pydict().values()
                )
            ]
            yield pa.record_batch(
                {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
            )

    schema = input_df.select("page_id", "url").schema.add("text", "string")
    extracted = map_batches(
        skew_join(input_df, materialize(_find_slots(templates)), "host", "left"),
        extract,
        schema,
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def infer_templates(
    pages: DataFrame,
    min_support: float = MIN_SHARE,
    furniture_words: frozenset[str] = BOILERPLATE_WORDS,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Infer one `template` per `host` from all its deduplicated pages, with no minimum page count.

    The template lists each token with its `parent` element, its `class`, the enclosing class (`nested_in`), whether it
    `repeats` there, and statistics on its text. A token must occur on at least a `min_support` fraction of the pages,
    and a text token on at least two, so a template has at most `1 / min_support` times the tokens of an average page.
    """
    with Scratch() as scratch:
        outlines = _parse_outlines(
            _with_host(pages.select(url, text_or_empty(html)).toDF("url", "html")),
            furniture_words,
        )
        outlines = scratch.store(
            outlines.withColumn("page", xxhash64("host", "tokens")).dropDuplicates(
                ["page"]
            )
        )
        occurrences = outlines.select("host", "page", inline("tokens"))
        tokens = scratch.store(
            _frequent_tokens(outlines, occurrences, min_support, scratch)
        )
        tokens = _with_enclosing_class(tokens).join(
            _check_class_order(occurrences, tokens), ["host", "class"]
        )

        class_window = Window.partitionBy("host", "class")
        is_outermost = col("encloser").isNotNull()
        is_well_nested = (
            F.min("encloser")
            .over(class_window)
            .eqNullSafe(F.max("encloser").over(class_window))
        )
        is_valid = (
            col("ordered") & is_well_nested & (count("tag").over(class_window) > 0)
        )
        repeats = (col("valid") & col("varies") & is_outermost).alias("repeats")
        fields = struct(
            *_TOKEN_FIELDS, "pages", "fresh", "stock", "class", "nested_in", repeats
        )
        # An invalid class is reduced to its individual elements, each with the text that always co-occurs with it.
        return materialize(
            tokens.withColumns(
                {"valid": is_valid, "nested_in": F.min("encloser").over(class_window)}
            )
            .filter(col("tag").isNotNull() | col("valid") | ~is_outermost)
            .groupBy("host")
            .agg(sort_array(collect_list(fields)).alias("template"))
        )


def _with_host(pages: DataFrame) -> DataFrame:
    return pages.withColumn(
        "host", nullif(lower(regexp_extract("url", _HOST, 1)), lit(""))
    )


def _parse_outlines(pages: DataFrame, furniture_words: frozenset[str]) -> DataFrame:
    """Return each page's `host` and distinct `tokens`: elements in page order, then text tokens with a null `tag`."""

    def tokenize_page(page: str) -> list[dict]:
        outline = Outline(page, furniture_words)
        text_tokens = {}
        for position, block in enumerate(outline.blocks, len(outline.elements)):
            new_token = {
                "token": block.token(),
                "parent": block.element.role,
                "place": position,
                "count": 0,
                "own": 0,
            }
            text_token = text_tokens.setdefault(new_token["token"], new_token)
            text_token["count"] += 1
            text_token["own"] += block.unlinked_chars
        return [*element_tokens(outline), *text_tokens.values()]

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "html"):
            yield pa.record_batch(
                [batch["host"], list(map(tokenize_page, batch["html"].to_pylist()))],
                schema=_OUTLINE_SCHEMA,
            )

    return map_batches(
        pages.select("host", "html").dropna(), parse, from_arrow_schema(_OUTLINE_SCHEMA)
    )


def _frequent_tokens(
    outlines: DataFrame, occurrences: DataFrame, min_support: float, scratch: Scratch
) -> DataFrame:
    """Return the tokens of frequent classes, where `class` is the hash of the occurrence vector."""
    tokens = occurrences.groupBy("host", *_TOKEN_ID_FIELDS).agg(
        bit_xor(xxhash64("page", "count")).alias("class"),
        count("*").alias("pages"),
        (F.min("count") < F.max("count")).alias("varies"),
        F.min("place").alias("place"),
        F.max("amid_text").alias("amid_text"),
        *(F.sum(name).alias(name) for name in _SUM_FIELDS),
    )
    tokens = scratch.store(tokens)
    is_text = isnull("tag")
    is_shared = col("pages") > 1
    text_aggs = F.sum(expr("own div pages")).alias("fresh"), sum_where(
        is_shared, "own"
    ).alias("stock")
    text_stats = (
        tokens.filter(is_text)
        .groupBy("host", col("parent").alias("token"))
        .agg(*text_aggs)
    )
    page_counts = scratch.store(
        outlines.groupBy("host").agg(count("*").alias("host_pages"))
    )
    return (
        skew_join(tokens.filter(is_shared | ~is_text), page_counts, "host")
        .filter(col("pages") >= min_support * col("host_pages"))
        .join(text_stats, ["host", "token"], "left")
        .fillna(0, ["fresh", "stock"])
    )


def _check_class_order(occurrences: DataFrame, tokens: DataFrame) -> DataFrame:
    """Flag a class as `ordered` if its most common token order covers at least `MIN_ORDERED` of its pages."""
    order_hash = xxhash64(sort_array(collect_list(struct("place", "token")))["token"])
    return (
        occurrences.join(tokens.select("host", "token", "class"), ["host", "token"])
        .groupBy("host", "class", "page")
        .agg(order_hash.alias("sequence"))
        .groupBy("host", "class", "sequence")
        .count()
        .groupBy("host", "class")
        .agg((F.max("count") >= MIN_ORDERED * F.sum("count")).alias("ordered"))
    )


def _with_enclosing_class(tokens: DataFrame) -> DataFrame:
    """Add `encloser`: the parent element's class for the outermost tokens of each class, and null otherwise."""
    parents = tokens.select("host", "token", "class").toDF(
        "host", "parent", "parent_class"
    )
    enclosing_class = nullif("parent_class", col("class"))
    return tokens.join(parents, ["host", "parent"], "left").withColumn(
        "encloser", enclosing_class
    )


def _find_slots(templates: DataFrame) -> DataFrame:
    """Return each `host` with its `Template` fields, so that only a few numbers are joined to each page."""
    schema = pa.schema(
        {"host": pa.string()} | dict.fromkeys(Template._fields, pa.list_(pa.int64()))
    )

    def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            host_templates = [
                Template.of(tokens.as_py()) for tokens in batch["template"]
            ]
            yield pa.record_batch([batch["host"], *zip(*host_templates)], schema=schema)

    return map_batches(templates, summarize, from_arrow_schema(schema))
