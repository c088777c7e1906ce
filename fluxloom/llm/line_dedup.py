"""Boilerplate removal based on per-site line frequency, using only built-in DataFrame functions.

Menus, footers and notices repeat on a large fraction of a site's pages, even if they are rare in the corpus as a
whole. Lines are counted by hash, so counting does not shuffle any text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxloom.llm.frames import ROW, broadcast_or_salted_join, pack_rows, unpack_rows
from fluxloom.llm.texts import WHITE_SPACE
from fluxloom.session import checkpoint

# Number of hash buckets for a site's boilerplate, so that each line lookup scans only one bucket.
_NUM_BUCKETS = 64

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
# HTML elements that start a new line when rendered.
_BLOCK_TAGS = "address|article|aside|blockquote|body|br|dd|div|dt|footer|h[1-6]|header|li|main|nav|p|pre|section|tr"
# Non-rendered content: comments, scripts and styles. Matches to the end of the page if they are unclosed.
_HIDDEN_HTML = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)[\s>].*?(?:</\1\s*>|\z))"
_REST_OF_TAG = r"""(?:[^<>=]++|=\s*+"[^"<]*+"|=\s*+'[^'<]*+'|=)*+>"""


@dataclass(frozen=True)
class BoilerplateConfig:
    """Criteria for classifying a line as boilerplate on a site."""

    max_share: float = 0.2
    """The line must appear on more than this fraction of the site's pages."""
    min_pages: int = 3
    """It must also appear on at least this many pages, since on a tiny site even a unique line has a large share."""
    copies_count_once: bool = False
    """Whether a site's pages with the same lines count as one. If not, a heavily duplicated page loses all its lines."""
    copies_stay_equal: bool = False
    """Whether identical texts on different sites all use the boilerplate of one site, that of the smallest `page_id`."""


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit(""))


def extract_visible_text(html: Column) -> Column:
    """Extract a page's visible text, one block element per line and without blank lines. Entities are not decoded."""
    visible_html = F.regexp_replace(html, _HIDDEN_HTML, "")
    with_newlines = F.regexp_replace(
        visible_html, rf"(?i)</?(?:{_BLOCK_TAGS})(?=[\s/>]){_REST_OF_TAG}", "\n"
    )
    text = F.regexp_replace(with_newlines, f"<[A-Za-z/!?]{_REST_OF_TAG}", "")
    return F.btrim(F.regexp_replace(text, r"\n\s++", "\n"), F.lit(WHITE_SPACE))


def _line_hashes(lines: Column) -> Column:
    """Hash each line after trimming whitespace. Blank lines map to null."""
    trimmed_lines = F.transform(lines, lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    return F.transform(trimmed_lines, lambda line: F.when(line != "", F.xxhash64(line)))


def _bucket(line_hash: Column) -> Column:
    return F.pmod(line_hash, F.lit(_NUM_BUCKETS))


def _find_site_boilerplate(
    pages: DataFrame, lines: Column, config: BoilerplateConfig
) -> DataFrame:
    """Return each `site` with its `site_pages` and `boilerplate`, a map from bucket to frequent line hashes.

    Regardless of a site's page count, the number of hashes is below its average lines per page divided by `max_share`.
    """
    # Add a blank line to every page, so that its count gives the site's page total in the same pass.
    # It is prepended so that pages differing only in blank lines are treated as duplicates.
    hashes = F.array_distinct(
        _line_hashes(F.array_prepend(F.coalesce(lines, F.array()), ""))
    )
    hashed_pages = pages.select("site", hashes.alias("hashes"))
    pages_to_count = (
        hashed_pages.distinct() if config.copies_count_once else hashed_pages
    )
    line_counts = checkpoint(
        pages_to_count.select("site", F.explode_outer("hashes").alias("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("n_pages"))
        .filter(F.isnull("line") | (F.col("n_pages") >= config.min_pages))
    )
    site_totals = line_counts.filter("line IS NULL").select(
        "site", F.col("n_pages").alias("site_pages")
    )
    frequent_lines = (
        broadcast_or_salted_join(
            line_counts.filter("line IS NOT NULL"), site_totals, "site", salt_by="line"
        )
        .filter(F.col("n_pages") / F.col("site_pages") > config.max_share)
        .groupBy("site", _bucket(F.col("line")).alias("bucket"))
        .agg(F.collect_list("line").alias("lines"))
        .groupBy("site")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bucket", "lines"))).alias(
                "boilerplate"
            )
        )
    )
    return site_totals.join(frequent_lines, "site", "left")


def _with_site_of_first_copy(pages: DataFrame) -> DataFrame:
    """Assign pages with identical text the `site` of the one with the smallest `page_id`. Null ids sort last."""
    hashed_pages = pages.withColumn("text_hash", F.xxhash64(F.col(ROW)["text"]))
    first_page = F.min(F.struct(F.isnull("page_id"), "page_id", "site"))
    cross_site_duplicates = checkpoint(
        hashed_pages.groupBy("text_hash")
        .agg(
            first_page["site"].alias("first_site"),
            (F.min("site") != F.max("site")).alias("sites_differ"),
        )
        .filter("sites_differ")
        .select("text_hash", "first_site")
    )
    joined = broadcast_or_salted_join(
        hashed_pages, cross_site_duplicates, "text_hash", salt_by="page_id"
    )
    return joined.select(ROW, "page_id", F.coalesce("first_site", "site").alias("site"))


def strip_boilerplate(
    pages: DataFrame,
    site: Column,
    page_id: Column,
    config: BoilerplateConfig = BoilerplateConfig(),
    with_counts: bool = False,
) -> DataFrame:
    """Remove lines from `text` that are boilerplate on the page's site. All rows and columns are preserved.

    Lines are split on line feeds and compared after trimming whitespace; blank lines are always kept. A line counts
    once per page, and is kept if its share is exactly `max_share`. Unless `copies_count_once` is set, duplicate rows
    each count as a page, as do pages with null text, which stays null. Pages with a null site form one site.
    A page containing only boilerplate becomes empty, and empty input produces empty output. `page_id` is used to
    salt joins for large sites and to rank duplicates. Very long pages are not truncated.

    `with_counts` adds `n_lines`, `n_dropped_lines`, `site_pages` and `site_max_share`, the effective fraction of the
    site's pages that a line had to exceed. On small sites, `min_pages` raises this above `max_share`.
    """

    def null_if_boilerplate(line: Column, line_hash: Column) -> Column:
        return F.when(
            F.array_contains(F.col("boilerplate")[_bucket(line_hash)], line_hash), None
        ).otherwise(line)

    packed = pack_rows(pages, site=F.struct(site.alias("name")), page_id=page_id)
    lines = F.split(F.col(ROW)["text"], "\n")
    hashes = _line_hashes(F.col("lines"))
    with_site = _with_site_of_first_copy(packed) if config.copies_stay_equal else packed
    count_cols = {
        "n_lines": F.coalesce(F.array_size("lines"), F.lit(0)),
        "n_dropped_lines": F.coalesce(
            F.array_size("lines") - F.array_size("content"), F.lit(0)
        ),
        "site_pages": F.col("site_pages"),
        "site_max_share": F.greatest(
            F.lit(config.max_share), (config.min_pages - 1) / F.col("site_pages")
        ),
    }
    stripped = (
        broadcast_or_salted_join(
            with_site,
            checkpoint(_find_site_boilerplate(packed, lines, config)),
            "site",
            salt_by="page_id",
        )
        .withColumn("lines", lines)
        .withColumn(
            "content", F.array_compact(F.zip_with("lines", hashes, null_if_boilerplate))
        )
        .withColumns({"text": F.array_join("content", "\n"), **count_cols})
    )
    return unpack_rows(stripped, "text", *(count_cols if with_counts else ()))
