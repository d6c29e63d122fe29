"""Main-text extraction by site template removal.

Content repeated across many pages of a site is treated as its template, regardless of markup.
Element subtrees are hashed, the hashes are counted per host, and recurring subtrees are removed
from every page. Boilerplate that varies between pages, such as ads and user comments, can't be
detected by frequency, so it is identified by its tags and names.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    md5,
    posexplode,
    sort_array,
    unhex,
    when,
)
from xxhash import xxh3_64_intdigest

from herdflow.llm import urls
from herdflow.llm.frames import look_up, unused_column_name, with_struct_fields
from herdflow.llm.html_outline import Outline, SubtreePosition
from herdflow.llm.tasks import map_blocks, text_bytes
from herdflow.operators.layout import broadcast_if_small
from herdflow.sources.tables import materialize

_PROFILE_SCHEMA = "article long, subtrees array<struct<subtree: long, place: byte>>"


@dataclass(frozen=True)
class TemplateThresholds:
    """Per-host page frequency thresholds for classifying a subtree as a template.

    A subtree beside an element marked as the article must appear on ``min_pages`` pages, which is
    also the minimum in all other cases. On a page with no marked article the subtree may be a
    quotation, so it must also appear on ``min_unmarked_pages`` pages or on more than ``share`` of
    the host's pages.

    Articles can legitimately share paragraphs, especially on large hosts. A subtree inside or
    around a marked article must therefore appear on more than ``share`` of the pages and, if
    inside, on at least ``min_article_pages`` pages. These occurrences count towards the share only.
    """

    share: float = 0.5
    min_pages: int = 3
    min_article_pages: int = 10
    min_unmarked_pages: int = 10

    def __post_init__(self):
        if not 0 < self.share < 1:
            raise ValueError("share must lie between 0 and 1")


def _hash_subtrees(pages: Sequence[bytes]) -> tuple:
    article_hashes, subtrees = [], []
    for page in pages:
        outline = Outline(page.decode())
        article_hashes.append(xxh3_64_intdigest(outline.main_text().encode()) - 2**63)
        with_positions = zip(outline.subtrees(), outline.places(), strict=True)
        subtrees.append(
            [(element.digest, position.value) for element, position in with_positions]
        )
    return article_hashes, subtrees


def _has_position(*positions: SubtreePosition) -> Column:
    return col("place").isin(*(position.value for position in positions))


def _page_key(url_col: str, html_col: str) -> dict[str, Column]:
    """Return the join key that determines a page's result: its host and HTML hash."""
    host = urls.host_name(col(url_col))
    return {"host": host, "content": unhex(md5(text_bytes(html_col)))}


def _subtree_occurrences(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """Return one row per subtree of each distinct page, with its in-page index as ``number``."""
    keys = (column.alias(name) for name, column in _page_key(url_col, html_col).items())
    profile = map_blocks(_hash_subtrees, _PROFILE_SCHEMA, text_bytes(html_col))
    profiles = materialize(
        pages.filter(urls.host_name(col(url_col)) != "")
        .select(*keys, profile.alias("profile"))
        .dropDuplicates(["host", "content"])
        .select("host", "content", "profile.*"),
        "subtree-hashes",
    )
    exploded = profiles.select("*", posexplode("subtrees").alias("number", "entry"))
    return exploded.select("host", "content", "article", "number", "entry.*")


def _select_templates(
    occurrences: DataFrame, recurrence: TemplateThresholds
) -> DataFrame:
    recurring = (
        occurrences.groupBy("host", "subtree", "article")
        .agg(
            bool_or(
                _has_position(SubtreePosition.BESIDE, SubtreePosition.UNKNOWN)
            ).alias("outside")
        )
        .groupBy("host", "subtree")
        .agg(count("*").alias("pages"), count_if("outside").alias("pages_outside"))
        .filter(col("pages") >= recurrence.min_pages)
    )
    article_counts = (
        occurrences.select("host", "article").distinct().groupBy("host").count()
    )
    templates = (
        look_up(recurring, article_counts, "inner", host="host")
        .withColumn("site_wide", col("pages") > recurrence.share * col("count"))
        .filter(col("site_wide") | (col("pages_outside") >= recurrence.min_pages))
    )
    return materialize(templates.drop("count"), "site-templates")


def _subtrees_to_remove(
    occurrences: DataFrame, recurrence: TemplateThresholds
) -> DataFrame:
    """Return the indices of the subtrees to remove from each page, as ``numbers``.

    Each collected list is bounded by the size of its page.
    """
    templates = broadcast_if_small(_select_templates(occurrences, recurrence))
    site_wide = col("site_wide")
    n_outside = col("pages_outside")
    should_remove = (
        when(
            _has_position(SubtreePosition.INSIDE),
            site_wide & (col("pages") >= recurrence.min_article_pages),
        )
        .when(_has_position(SubtreePosition.AROUND), site_wide)
        .when(
            _has_position(SubtreePosition.UNKNOWN),
            site_wide | (n_outside >= recurrence.min_unmarked_pages),
        )
        .otherwise(True)
    )
    deletions = (
        look_up(occurrences, templates, "inner", host="host", subtree="subtree")
        .filter(should_remove)
        .groupBy("host", "content")
        .agg(sort_array(collect_list("number")).alias("numbers"))
    )
    return materialize(deletions, "template-deletions")


def find_templates(
    pages: DataFrame,
    recurrence: TemplateThresholds = TemplateThresholds(),
    *,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each host's recurring subtrees: ``host``, ``subtree`` hash and ``pages`` count.

    ``pages_outside`` counts the pages where the subtree is neither inside nor around a marked
    article. ``site_wide`` is true if it is on more than ``recurrence.share`` of the host's pages.

    Pages with the same host and article count once, so copies and duplicate rows don't make an
    article look like a template. Pages without a host are ignored.
    """
    return _select_templates(_subtree_occurrences(pages, url_col, html_col), recurrence)


def extract_text(
    pages: DataFrame,
    recurrence: TemplateThresholds = TemplateThresholds(),
    *,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add each page's main ``text`` and ``n_template_subtrees``, the number of subtrees removed.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Malformed HTML is parsed on a best-effort basis. A null or
    empty page yields an empty string; a page with a null URL only has boilerplate removed by tag
    and name. The share threshold is exclusive and the minimum page counts are inclusive.

    Duplicate rows get identical results, empty input gives empty output, and existing columns with
    the same names are overwritten.
    """

    def extract(htmls: Sequence[bytes], deletions: Sequence[list | None]) -> tuple:
        texts, removed_counts = [], []
        for html, indices in zip(htmls, deletions, strict=True):
            outline = Outline(html.decode())
            subtrees = outline.subtrees()
            recurring = [subtrees[index] for index in indices or ()]
            texts.append(outline.main_text(recurring))
            removed_counts.append(len(recurring))
        return texts, removed_counts

    indices_col = unused_column_name(pages)
    per_page = _subtrees_to_remove(
        _subtree_occurrences(pages, url_col, html_col), recurrence
    )
    n_deletions = per_page.select(explode("numbers")).count()
    per_page = broadcast_if_small(
        per_page.withColumnRenamed("numbers", indices_col), n_deletions
    )
    joined = look_up(pages, per_page, "left", **_page_key(url_col, html_col))
    fields = "text string, n_template_subtrees int"
    extracted = map_blocks(extract, fields, text_bytes(html_col), col(indices_col))
    return with_struct_fields(joined, extracted).drop(indices_col)
