"""DuckDB reference queries that the tests use to verify the corpus jobs on `pages`."""

_WHITE_SPACE = r"\x20\x09-\x0D"
_BLOCK_TAGS = "address|article|aside|blockquote|body|br|dd|div|dt|footer|h[1-6]|header|li|main|nav|p|pre|section|tr"
_HIDDEN_HTML = r"(?is)<!--.*?(?:-->|$)|<script[\s>].*?(?:</script\s*>|$)|<style[\s>].*?(?:</style\s*>|$)"
_REST_OF_TAG = r"""(?:=\s*"[^"<]*"|=\s*\x27[^\x27<]*\x27|[^<>])*>"""
_BLOCK_TAG = f"(?i)</?(?:{_BLOCK_TAGS})(?:>|[{_WHITE_SPACE}/]{_REST_OF_TAG})"
_OUTER_SPACE = f"^[{_WHITE_SPACE}]+|[{_WHITE_SPACE}]+$"

# Response layout: an 87-byte header, 4,096-byte chunks with 8 bytes of framing each, a shorter final chunk,
# and a 5-byte terminator.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS n_bytes, sha1(coalesce(html, '')) AS sha1,
           row_number() OVER copies > 1 AS is_revisit, first(page_id) OVER copies AS response_id
    FROM pages WINDOW copies AS (PARTITION BY coalesce(html, '') ORDER BY page_id DESC NULLS LAST)
), framed AS (
    SELECT *, n_bytes % 4096 AS rest,
           87 + n_bytes + 8 * (n_bytes // 4096) + if(rest > 0, length(hex(rest)) + 4, 0) + 5 AS block_bytes,
           [(('0x' || substr(sha1, 1 + 5 * (n // 4), 5))::INT >> (15 - 5 * (n % 4))) & 31 FOR n IN range(32)] AS digits
    FROM payloads
)
SELECT page_id, n_bytes AS payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[digit + 1] FOR digit IN digits], '') AS payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, response_id, NULL) AS refers_to,
       if(is_revisit, 1, ceil(block_bytes / 16384))::INT AS n_segments, 'ok' AS status
FROM framed
"""

SITE_BOILERPLATE_SQL = rf"""
WITH hosted AS (
    SELECT *, regexp_extract(url, '^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1) AS authority,
           nullif(lower(regexp_extract(authority, '^(?:.*@)?(\[.*\]|[^:\s]+)', 1)), '') AS host,
           regexp_replace(html, '{_HIDDEN_HTML}', '', 'g') AS shown,
           regexp_replace(shown, '{_BLOCK_TAG}', chr(10), 'g') AS broken,
           regexp_replace(broken, '<[A-Za-z/!?]{_REST_OF_TAG}', '', 'g') AS visible,
           regexp_replace(visible, '\n[{_WHITE_SPACE}]+', chr(10), 'g') AS dense
    FROM pages
), cut AS MATERIALIZED (
    SELECT row_number() OVER () AS page_no, page_id, host,
           split(regexp_replace(dense, '{_OUTER_SPACE}', '', 'g'), chr(10)) AS lines
    FROM hosted
), page_lines AS (
    SELECT *, regexp_replace(line, '{_OUTER_SPACE}', '', 'g') AS content
    FROM (SELECT page_no, host, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM cut)
), originals AS (
    SELECT DISTINCT cut.host, list(content ORDER BY line_no) FILTER (content <> '') AS contents
    FROM cut LEFT JOIN (SELECT page_no, content, min(line_no) AS line_no FROM page_lines GROUP BY ALL) USING (page_no)
    GROUP BY page_no, cut.host
), frequent AS (
    SELECT host, content
    FROM (SELECT host, unnest(contents) AS content, count(*) OVER (PARTITION BY host) AS host_pages FROM originals)
    GROUP BY host, content, host_pages
    HAVING count(*) >= 3 AND 100 * count(*) > host_pages
), judged AS (
    SELECT page_no, line_no, line, frequent.content IS NOT NULL AS is_dropped
    FROM page_lines LEFT JOIN frequent
        ON page_lines.host IS NOT DISTINCT FROM frequent.host AND page_lines.content = frequent.content
)
SELECT page_id, host,
       if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_dropped), ''), NULL)
           AS text,
       count(line)::INT AS n_lines, (count(*) FILTER (is_dropped))::INT AS n_dropped_lines,
       (SELECT count(*) FROM originals WHERE originals.host IS NOT DISTINCT FROM cut.host) AS site_pages,
       (SELECT greatest(0.01, 2 / count(*)) FROM originals WHERE originals.host IS NOT DISTINCT FROM cut.host)
           AS site_max_share
FROM cut LEFT JOIN judged USING (page_no)
GROUP BY page_no, page_id, host
"""
