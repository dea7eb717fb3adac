"""Extract the main text of web pages by diffing each page against its nearest neighbour.

Pages on the same site with similar URL paths share a template. Each page's lines are aligned with
those of the nearest such page by longest common subsequence, and the shared lines are removed.

Pages are parsed map-side and shuffled once, as compressed lines, into equal-sized range partitions
ordered by host and path, which spreads a large host over many tasks. The few pages near a partition
boundary are replicated to the adjacent partition, so the result does not depend on the boundaries.
"""

import json
import math
import os.path
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, chain, repeat
from typing import NamedTuple

import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.llm.alignment import longest_common_subsequence
from trackside.llm.html_lines import ARTICLE, FURNITURE, Line, parse_page_lines
from trackside.llm.tables import load, coalesce_to_empty
from trackside.llm.tasks import map_rows
from trackside.operators.ordering import with_dense_rank
from trackside.sources.tables import repartition_if_small

# Number of pages to consider on each side, in case the nearest ones are duplicates or empty.
NEIGHBOUR_WINDOW = 4
# A neighbour sharing this fraction of a page's text is a duplicate and cannot reveal the template.
_DUPLICATE_THRESHOLD = 0.9
_URL = r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[.*?\]|[^/?#:]*)(?::\d*)?([^?#]*)"


class _Page(NamedTuple):
    host: str
    path: str
    lines: list[Line]
    is_guest: bool
    identity: tuple


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and ``n_chars`` for each row's ``html``.

    The text is the article's blocks in page order, separated by blank lines; see
    ``extract_main_lines`` for the rules. Null or empty HTML yields an empty text. A page with a
    null URL or no neighbour is extracted using its markup alone. Duplicate rows are preserved, and
    pages with the same path are ordered by id. Long pages are not truncated. Other columns are
    ignored.
    """
    page_id = F.col("page_id").cast("bigint")
    keyed = pages.select(
        _sort_key().alias("key"), page_id, "url", coalesce_to_empty("html")
    )
    boundaries = _compute_range_boundaries(keyed.select("key"))
    parsed_schema = "range int, key string, is_guest boolean, page_id bigint, url string, lines binary"
    parsed = map_rows(
        repartition_if_small(keyed, "key"),
        partial(_assign_pages_to_ranges, boundaries),
        parsed_schema,
    )
    partitioned = parsed.repartitionById(len(boundaries) + 1, "range")
    ordered = partitioned.sortWithinPartitions("key", "lines")
    texts = map_rows(
        ordered.drop("range"),
        _extract_main_texts,
        "page_id bigint, url string, text string",
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def extract_main_lines(
    lines: Sequence[Line], neighbours: Iterable[Sequence[Line]]
) -> list[str]:
    """Return a page's lines, excluding those shared with its first non-duplicate neighbour.

    Diffing alone would keep menus, ads and comments that vary between pages, and would remove a
    sentence that two articles happen to share, so the markup is checked afterwards. Lines marked
    as boilerplate, link lists and anything outside the article element are also removed. A shared
    line is kept if it appears among the article's unique lines, in the same container.
    """
    alignments = _find_template_indices(lines, neighbours)
    shared = next(alignments, set())
    # If most of a marked-up article is shared, it is a duplicate article rather than template text.
    article_lengths = {
        i: len(line.text) for i, line in enumerate(lines) if line.zone == ARTICLE
    }
    is_duplicate = 2 * sum(article_lengths.get(i, 0) for i in shared) > sum(
        article_lengths.values()
    )
    shared -= {i for i in article_lengths if is_duplicate or lines[i].is_title}
    candidates = [
        i for i, line in enumerate(lines) if i not in shared and _is_content_line(line)
    ]
    zone = _select_article_zone([lines[i] for i in candidates])
    selected = _find_title_container_lines(
        lines, {i for i in candidates if lines[i].zone >= zone}
    )
    containers = {lines[i].setting for i in selected}
    span = range(min(selected, default=0), max(selected, default=0))
    restored = {
        i
        for i in shared
        if lines[i].setting in containers and _is_content_line(lines[i])
    }
    # At the edges of an unmarked article, use a second neighbour to rule out coincidental matches.
    if edge_indices := {
        i for i in restored if i not in article_lengths and i not in span
    }:
        restored -= edge_indices & next(alignments, shared)
    selected |= restored
    if not any(lines[i].is_title for i in selected):
        selected.update(
            [i for i in candidates if lines[i].is_title and i < span.start][-1:]
        )
    return [lines[i].text for i in sorted(selected)]


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each web page's article as plain text, with the site boilerplate removed."""
    return extract_main_text(load(spark, sf_dir, "pages"))


def _is_content_line(line: Line) -> bool:
    return line.zone == ARTICLE or (
        line.zone != FURNITURE and (line.is_title or not line.is_link)
    )


def _find_template_indices(
    lines: Sequence[Line], neighbours: Iterable[Sequence[Line]]
) -> Iterator[set[int]]:
    """Yield the line indices shared with each non-duplicate neighbour, same-title pages last."""
    texts = [line.text for line in lines]
    content_lengths = [len(line.text) * _is_content_line(line) for line in lines]
    title_indices = {i for i, line in enumerate(lines) if line.is_title}
    deferred = []
    for neighbour in filter(None, neighbours):
        shared = set(
            longest_common_subsequence(texts, [line.text for line in neighbour])
        )
        has_unique_text = sum(
            content_lengths[i] for i in shared
        ) < _DUPLICATE_THRESHOLD * sum(content_lengths)
        if title_indices - shared or (has_unique_text and not title_indices):
            yield shared
        elif has_unique_text:
            deferred.append(shared)
    yield from deferred


def _select_article_zone(unique_lines: Sequence[Line]) -> int:
    """Return the most specific zone containing the title or at least 25% of the unique text."""
    total_chars = sum(len(line.text) for line in unique_lines)
    for zone in sorted({line.zone for line in unique_lines}, reverse=True):
        zone_lines = [line for line in unique_lines if line.zone >= zone]
        if (
            any(line.is_title for line in zone_lines)
            or 4 * sum(len(x.text) for x in zone_lines) >= total_chars
        ):
            return zone
    return ARTICLE


def _find_title_container_lines(
    lines: Sequence[Line], candidates: set[int]
) -> set[int]:
    """Return the candidate line indices that are inside the title's container.

    The container is the title's article, or its smallest enclosing element with most of the text.
    """
    title_indices = [i for i in sorted(candidates) if lines[i].is_title]
    if not title_indices:
        return candidates
    start = title_indices[0]
    stop = title_indices[0] + 1
    prefix_sums = [
        0,
        *accumulate(len(line.text) * (i in candidates) for i, line in enumerate(lines)),
    ]
    title_in_article = lines[start].zone == ARTICLE
    char_threshold = max(
        len(lines[start].text), 0 if title_in_article else prefix_sums[-1] / 2
    )
    common_depths = [-1, *(line.tie for line in lines[1:]), -1]
    while (
        prefix_sums[stop] - prefix_sums[start] <= char_threshold
        or stop <= title_indices[-1]
    ):
        if (depth := max(common_depths[start], common_depths[stop])) < 0:
            break
        while common_depths[start] >= depth:
            start -= 1
        while common_depths[stop] >= depth:
            stop += 1
    return candidates.intersection(range(start, stop))


def _sort_key() -> Column:
    """Join host, path and id with spaces, which sort before every URL character."""
    url = F.regexp_replace(coalesce_to_empty("url"), r"[\x00-\x20]", "")
    host = F.lower(F.regexp_extract(url, _URL, 1))
    path = F.regexp_extract(url, _URL, 2)
    page_id = F.format_string("%020d", F.col("page_id").cast("bigint"))
    return F.concat_ws(" ", host, path, page_id)


def _compute_range_boundaries(keys: DataFrame) -> list[tuple[str, str, str]]:
    """Return (first overlap key, boundary key, last overlap key) for each range boundary.

    Collects three keys per shuffle partition to the driver.
    """
    n_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = with_dense_rank(keys.distinct(), ["key"], "rank")
    n_keys = ranked.count()
    step = max(math.ceil(n_keys / n_partitions), 2 * NEIGHBOUR_WINDOW)
    boundary_ranks = [
        (rank - NEIGHBOUR_WINDOW, rank, min(rank + NEIGHBOUR_WINDOW - 1, n_keys))
        for rank in range(step + 1, n_keys, step)
    ]
    boundary_rows = ranked.filter(
        F.col("rank").isin(list(chain.from_iterable(boundary_ranks)))
    )
    key_by_rank = dict(boundary_rows.select("rank", "key").collect())
    return [tuple(key_by_rank[rank] for rank in ranks) for ranks in boundary_ranks]


def _assign_pages_to_ranges(
    boundaries: list[tuple[str, str, str]], pages: Iterator[tuple]
) -> Iterator[tuple]:
    overlap_starts, boundary_keys, overlap_ends = (
        [boundary[i] for boundary in boundaries] for i in range(3)
    )
    compressor = zstandard.ZstdCompressor()
    for key, page_id, url, html in pages:
        lines = compressor.compress(
            json.dumps(parse_page_lines(html), ensure_ascii=False).encode()
        )
        primary_range_id = bisect_right(boundary_keys, key)
        for range_id in range(
            bisect_left(overlap_ends, key), bisect_right(overlap_starts, key) + 1
        ):
            yield range_id, key, range_id != primary_range_id, page_id, url, lines


def _extract_main_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
    window = deque(repeat(None, 2 * NEIGHBOUR_WINDOW), 2 * NEIGHBOUR_WINDOW + 1)
    for next_page in chain(_decompress_pages(rows), repeat(None, NEIGHBOUR_WINDOW)):
        window.append(next_page)
        if (page := window[NEIGHBOUR_WINDOW]) and not page.is_guest:
            yield *page.identity, "\n\n".join(
                extract_main_lines(page.lines, _rank_neighbour_lines(window))
            )


def _decompress_pages(rows: Iterator[tuple]) -> Iterator[_Page]:
    decompressor = zstandard.ZstdDecompressor()
    for key, is_replica, page_id, url, compressed_lines in rows:
        host, path, _ = key.split(" ", 2)
        lines = list(
            map(Line._make, json.loads(decompressor.decompress(compressed_lines)))
        )
        yield _Page(host, path, lines, is_replica, (page_id, url))


def _rank_neighbour_lines(window: Sequence[_Page | None]) -> list[list[Line]]:
    """Return the lines of each same-host neighbour, longest common path prefix first."""
    page, sort_keys = window[NEIGHBOUR_WINDOW], []
    for i, neighbour in enumerate(window):
        if (
            neighbour
            and i != NEIGHBOUR_WINDOW
            and page.host
            and neighbour.host == page.host
        ):
            prefix_length = len(os.path.commonprefix([page.path, neighbour.path]))
            sort_keys.append((-prefix_length, abs(i - NEIGHBOUR_WINDOW), i))
    return [window[i].lines for *_, i in sorted(sort_keys)]
