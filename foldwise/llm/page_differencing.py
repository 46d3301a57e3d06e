"""Extract the main text of web pages by diffing each page against its neighbours in URL order.

Pages that are adjacent in a site's URL order share a template. Their lines are aligned by longest common
subsequence (LCS), and lines that a page shares with its partner (the page it is diffed against) are boilerplate.

Pages are compared by their outlines: a hash and a length per line. Outlines are range-partitioned by host and
path, so a large host is spread over many tasks. Adjacent near-duplicates form a run, which counts as a single
neighbour regardless of its length. Each partition also receives the leaders (first pages) of the runs just
beyond its boundaries, so the result does not depend on the partitioning.
"""

import math
from array import array
from collections import deque
from collections.abc import Hashable, Iterator, Sequence
from itertools import accumulate, chain, islice
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    explode,
    expr,
    get,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    translate,
    xxhash64,
)

from foldwise.llm.batches import map_batches, text_slices, sanitize_text
from foldwise.llm.html_lines import FURNITURE, PROSE, UNMARKED, parse_page
from foldwise.operators.joins import join_lookup, semi_join
from foldwise.operators.ordering import top_k_rows, with_row_number
from foldwise.sources.tables import create_small_table, write_table
from foldwise.storage import (
    new_scratch_path,
    releasing_shuffles,
    removing_scratch_tables,
    store,
)

# Number of duplicate runs on either side that a page is compared with. A page without duplicates is a run of one.
NEIGHBOUR_RADIUS = 3
# A page with the same title that shares this fraction of a page's text is a near-duplicate, not a valid partner.
_DUPLICATE_THRESHOLD = 0.8
# Two pages may overlap by chance, so this many other pages must confirm that a title or a line marked as prose is
# site boilerplate rather than article content.
NUM_REFERENCE_PAGES = 2
# Captures the host and the rest of a URL, excluding scheme, user, ``www.``, port and fragment.
_URL_PATTERN = r"(?is)^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)[^/?#]*([^#]*)"
_CHUNK_ROWS = 256
_OUTLINE_SCHEMA = "key string, url string, digest binary, title string, hashes binary, sizes binary, marks binary"
_PARSED_SCHEMA = f"{_OUTLINE_SCHEMA}, content binary"
_LINES_SCHEMA = "page_id long, url string, digest binary, lines array<string>"
_RUN_SCHEMA = f"{_OUTLINE_SCHEMA}, range int, run long, leads boolean"
_DIFF_SCHEMA = (
    "digest binary, key string, run long, kept array<int>, partner_url string, n_shared_lines int,"
    " common_path int, only_copies boolean"
)


class _Outline(NamedTuple):
    """A page's metadata and line hashes, without its text. Identical pages on one host have the same ``digest``."""

    key: str
    url: str | None
    digest: bytes
    title: str
    hashes: bytes
    sizes: bytes
    marks: bytes
    run: int

    @classmethod
    def of(cls, row: dict) -> "_Outline":
        return cls(*map(row.get, cls._fields))

    @property
    def host(self) -> str:
        return self.key.partition("\0")[0]

    @property
    def lines(self) -> Sequence[int]:
        return array("Q", self.hashes)

    @property
    def lengths(self) -> Sequence[int]:
        return array("I", self.sizes)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article of each ``page_id, url, html`` row into ``text``, with blocks joined by blank lines.

    Lines shared with the nearest page on the same host (``partner_url``) are removed; ``n_shared_lines`` counts
    them, out of ``n_lines``. Two articles may have a sentence in common, so prose inside a marked article is
    removed only if all neighbouring pages, and at least two, contain it. Near-duplicates of a page are never its
    partners: the search skips any number of them, and identical pages on a host get the same text. A whole block
    that the markup identifies as boilerplate, such as a rotating advert or a reader comment, is removed even if it
    is not shared. All other unshared text is kept.

    A page with no host or no partners is filtered by its markup alone. Null or empty html gives empty text, and
    empty input gives empty output. Duplicate rows and ids are preserved. ``pages`` is read twice and must not
    change between reads.
    """
    spark = pages.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = pages.select(
        _sort_key().alias("key"),
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        sanitize_text("html").alias("html"),
    )
    with removing_scratch_tables(spark), releasing_shuffles(spark):
        outlines, bounds = _assign_duplicate_runs(
            _clear_site_wide_titles(
                store(map_batches(keyed, _parse_pages, _PARSED_SCHEMA))
            ),
            n_partitions,
        )
        diffs = store(_diff_against_neighbours(outlines, bounds))
        if not diffs.filter("only_copies").isEmpty():
            diffs = diffs.union(
                _diff_against_distant_pages(outlines, diffs.filter("only_copies"))
            )
        # Deduplicate by digest: identical pages all use the diff with the nearest partner.
        ranking = struct(
            -col("common_path"), "key", "partner_url", "n_shared_lines", "kept"
        )
        best_diffs = diffs.groupBy("digest").agg(F.min(ranking).alias("best"))
        best_diffs = best_diffs.select(
            "digest", "best.kept", "best.partner_url", "best.n_shared_lines"
        )
        best_diffs = write_table(best_diffs, new_scratch_path(spark, "kept_lines"))
    # Parse again to avoid materializing a second copy of all text alongside the one the join shuffles.
    parsed = map_batches(keyed, _parse_pages, _LINES_SCHEMA)
    text = array_join(transform("kept", lambda i: get("lines", i)), "\n\n").alias(
        "text"
    )
    return join_lookup(parsed, best_diffs, "digest").select(
        "page_id",
        "url",
        text,
        "partner_url",
        size("lines").alias("n_lines"),
        "n_shared_lines",
    )


def find_shared_lines(
    lines: Sequence[Hashable], other_lines: Sequence[Hashable]
) -> set[int]:
    """Return the positions in ``lines`` of a longest common subsequence with ``other_lines``."""
    common = set(lines) & set(other_lines)
    positions = [position for position, line in enumerate(lines) if line in common]
    lcs_indices = _hirschberg_lcs(
        [lines[position] for position in positions],
        [line for line in other_lines if line in common],
    )
    return {positions[index] for index in lcs_indices}


def _hirschberg_lcs(left: list[Hashable], right: list[Hashable]) -> list[int]:
    """Return the indices in ``left`` of an LCS, using Hirschberg's algorithm to avoid a quadratic DP table."""
    if left == right:
        return list(range(len(left)))
    if len(left) <= 1 or not right:
        return [0] if left and left[0] in right else []
    middle = len(left) // 2
    prefix_lengths = _lcs_prefix_lengths(left[:middle], right)
    suffix_lengths = _lcs_prefix_lengths(left[middle:][::-1], right[::-1])[::-1]
    split = max(
        range(len(right) + 1), key=lambda i: prefix_lengths[i] + suffix_lengths[i]
    )
    return _hirschberg_lcs(left[:middle], right[:split]) + [
        middle + index for index in _hirschberg_lcs(left[middle:], right[split:])
    ]


def _lcs_prefix_lengths(left: list[Hashable], right: list[Hashable]) -> list[int]:
    """Return the LCS length of ``left`` with every prefix of ``right``. Bit-parallel: each DP row is one integer."""
    match_masks: dict[Hashable, int] = {}
    for position, line in enumerate(right):
        match_masks[line] = match_masks.get(line, 0) | 1 << position
    row = full_mask = (1 << len(right)) - 1
    for line in left:
        matched = row & match_masks.get(line, 0)
        row = (row + matched | row - matched) & full_mask
    lengths = [0]
    for bit in reversed(f"{row:0{len(right)}b}"):
        lengths.append(lengths[-1] + (bit == "0"))
    return lengths


def _sort_key() -> Column:
    """Build a sort key from host, path and page id. The id spreads pages with the same URL across partitions."""
    url = translate(sanitize_text("url"), "\0", "")
    parts = [
        lower(regexp_extract(url, _URL_PATTERN, 1)),
        regexp_extract(url, _URL_PATTERN, 2),
        col("page_id").cast("string"),
    ]
    return concat_ws("\0", *parts)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _CHUNK_ROWS):
            yield from batch.slice(start, _CHUNK_ROWS).to_pylist()


def _to_column_batches(rows: Iterator[dict]) -> Iterator[dict]:
    while chunk := list(islice(rows, _CHUNK_ROWS)):
        yield {name: [row[name] for row in chunk] for name in chunk[0]}


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    def parse_row(row: dict) -> dict:
        title, lines, marks = parse_page(row.pop("html"))
        hashes = b"".join(xxhash.xxh3_64_digest(line.encode()) for line in lines)
        host = row["key"].partition("\0")[0]
        digest = xxhash.xxh3_128_digest(
            f"{host}\0{title}\n".encode() + hashes + bytes(marks)
        )
        sizes = array("I", map(len, lines)).tobytes()
        page = dict(
            row,
            digest=digest,
            title=title,
            hashes=hashes,
            sizes=sizes,
            marks=bytes(marks),
            lines=lines,
        )
        content_hashes = b"".join(
            hashes[8 * i : 8 * i + 8]
            for i in _distinctive_line_lengths(_Outline.of(page))
        )
        return dict(page, content=xxhash.xxh3_64_digest(content_hashes))

    for batch in batches:
        for row_slice in text_slices(batch["html"]):
            yield from _to_column_batches(map(parse_row, batch[row_slice].to_pylist()))


def _host() -> Column:
    return substring_index("key", "\0", 1).alias("host")


def _clear_site_wide_titles(outlines: DataFrame) -> DataFrame:
    """Clear the title on hosts whose distinct pages all share it, since it is then no evidence of duplication."""
    title_hash = xxhash64("title")
    hosts = outlines.groupBy(_host()).agg(
        (F.min(title_hash) == F.max(title_hash))
        & (count_distinct("content") > NUM_REFERENCE_PAGES)
    )
    flagged = join_lookup(
        outlines.select("*", _host()),
        hosts.toDF("host", "one_title").filter("one_title"),
        "host",
    )
    return flagged.withColumn("title", expr("IF(one_title, '', title)")).drop(
        "host", "one_title", "content"
    )


def _assign_duplicate_runs(
    outlines: DataFrame, n_partitions: int
) -> tuple[DataFrame, list[int]]:
    """Add each page's partition id (``range``), run id (``run``) and whether it is the run's leader (``leads``).

    Partitions are equally sized, and partition ``i`` lies within runs ``bounds[i]`` to ``bounds[i + 1]``.
    """
    ranked = with_row_number(outlines.distinct(), ["key", "url", "digest"], "rank")
    partition_size = max(1, math.ceil(ranked.count() / n_partitions))
    owner_partition = expr(f"int(rank div {partition_size})")
    # Replicate each partition's last page to the next partition, to detect runs that cross the boundary.
    target_partitions = sequence(
        owner_partition,
        expr(f"int(least((rank + 1) div {partition_size}, {n_partitions - 1}))"),
    )
    replicated = ranked.withColumn("range", explode(target_partitions)).withColumn(
        "own", col("range") == owner_partition
    )
    sorted_rows = replicated.repartitionById(
        n_partitions, "range"
    ).sortWithinPartitions("range", "rank")
    numbered = store(
        map_batches(
            sorted_rows,
            lambda batches: _to_column_batches(_number_runs(_iter_rows(batches))),
            _RUN_SCHEMA,
        )
    )
    run_counts = dict(numbered.groupBy("range").agg(F.max("run")).collect())
    bounds = list(
        accumulate(
            (run_counts.get(partition_id, 0) for partition_id in range(n_partitions)),
            initial=0,
        )
    )
    run_offsets = create_small_table(
        outlines.sparkSession, list(enumerate(bounds)), "range int, earlier long"
    )
    numbered = join_lookup(numbered, broadcast(run_offsets), "range")
    return (
        numbered.withColumn("run", col("run") + col("earlier")).drop("earlier"),
        bounds,
    )


def _number_runs(rows: Iterator[dict]) -> Iterator[dict]:
    """Number the runs that start in each partition from 1. A run continued from the previous partition gets 0."""
    partition_id, previous, run = None, None, 0
    for row in rows:
        if row["range"] != partition_id:
            partition_id = row["range"]
            previous = None
            run = 0
        page = _Outline.of(row)
        if row["own"]:
            is_leader = not (previous and _is_same_run(previous, page))
            run += is_leader
            yield dict(row, run=run, leads=is_leader)
        previous = page


def _diff_against_neighbours(outlines: DataFrame, bounds: list[int]) -> DataFrame:
    """Diff every page against the leaders of its neighbouring runs, including those in other partitions."""
    boundary_runs = [
        (partition_id, run)
        for partition_id, (first, last) in enumerate(zip(bounds, bounds[1:]))
        for run in chain(
            range(first - NEIGHBOUR_RADIUS, first + 1),
            range(last + 1, last + NEIGHBOUR_RADIUS + 1),
        )
    ]
    boundary_lookup = broadcast(
        create_small_table(outlines.sparkSession, boundary_runs, "range int, run long")
    )
    leaders = outlines.filter("leads")
    leaders = leaders.unionByName(
        join_lookup(leaders.drop("range"), boundary_lookup, "run", "inner")
    )
    # Sort each leader ahead of the first run that needs it, so no run has to be buffered in memory.
    candidates = leaders.withColumns(
        {"own": lit(False), "turn": col("run") - NEIGHBOUR_RADIUS}
    )
    rows = outlines.withColumns({"own": lit(True), "turn": col("run")}).unionByName(
        candidates
    )
    sorted_rows = rows.repartitionById(len(bounds) - 1, "range").sortWithinPartitions(
        "range", "turn", "own"
    )
    return map_batches(
        sorted_rows,
        lambda batches: _to_column_batches(_diff_partition(_iter_rows(batches))),
        _DIFF_SCHEMA,
    )


def _diff_partition(rows: Iterator[dict]) -> Iterator[dict]:
    partition_id = None
    window = deque(maxlen=2 * NEIGHBOUR_RADIUS + 1)
    for row in rows:
        if row["range"] != partition_id:
            partition_id = row["range"]
            window.clear()
        page = _Outline.of(row)
        if row["own"]:
            yield _diff_page(
                page,
                [
                    other
                    for other in window
                    if other.run != page.run and other.host == page.host != ""
                ],
            )
        else:
            window.append(page)


def _diff_against_distant_pages(outlines: DataFrame, unpaired: DataFrame) -> DataFrame:
    """Find partners for pages, such as excerpts, whose text is contained in every neighbouring run.

    A partner must lack at least one of the page's lines. For each line, the candidates are therefore the two runs
    just outside the island of consecutive runs that contain it. This gives a few candidates per page, regardless
    of how many runs the host has.
    """

    def drop_near_duplicates(pairs: Iterator[dict]) -> Iterator[dict]:
        for pair in pairs:
            page = _Outline.of(pair["page"])
            other = _Outline.of(pair["other"])
            if not _is_near_duplicate(
                page, other, find_shared_lines(page.lines, other.lines)
            ):
                yield pair

    def diff_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return _to_column_batches(
            _diff_page(_Outline.of(row["page"]), [*map(_Outline.of, row["around"])])
            for row in _iter_rows(batches)
        )

    outline = struct(*_Outline._fields)
    line_hashes = expr(
        "explode(transform(array_repeat(0, length(marks)), (_, at) -> substr(hashes, 8 * at + 1, 8))) line"
    )
    first_keys = unpaired.groupBy("digest").agg(F.min("key").alias("key"))
    pages = store(join_lookup(outlines, first_keys, ["digest", "key"], "left_semi"))
    leaders = outlines.filter("leads")
    page_lines = pages.select(_host(), "run", "digest", line_hashes)
    leader_lines = semi_join(
        leaders.select(_host(), "run", line_hashes), page_lines, ["host", "line"]
    ).distinct()
    # Gaps and islands: ``run - rank`` is constant across consecutive runs.
    leader_lines = with_row_number(
        leader_lines, ["host", "line", "run"], "rank"
    ).withColumn("stretch", expr("run - rank"))
    island_keys = ["host", "line", "stretch"]
    island_bounds = leader_lines.groupBy(island_keys).agg(
        F.array(F.min("run") - 1, F.max("run") + 1).alias("outside")
    )
    candidate_runs = join_lookup(
        page_lines,
        join_lookup(leader_lines, island_bounds, island_keys),
        ["host", "line", "run"],
        "inner",
    )
    candidate_runs = candidate_runs.select(
        "digest", "host", explode("outside").alias("run")
    ).distinct()
    pairs = join_lookup(
        candidate_runs,
        leaders.select(_host(), "run", outline.alias("other")),
        ["host", "run"],
        "inner",
    )
    pairs = join_lookup(
        pairs, pages.select("digest", outline.alias("page")), "digest"
    ).select("page", "other")
    distance = F.abs(col("other.run") - col("page.run"))
    schema = f"page struct<{_OUTLINE_SCHEMA}, run long>, other struct<{_OUTLINE_SCHEMA}, run long>"
    partners = map_batches(
        pairs.filter(distance > NEIGHBOUR_RADIUS),
        lambda batches: _to_column_batches(drop_near_duplicates(_iter_rows(batches))),
        schema,
    )
    nearest = top_k_rows(
        partners, [distance, "other.run"], 2 * NEIGHBOUR_RADIUS, "page"
    )
    return map_batches(
        nearest.groupBy("page").agg(collect_list("other").alias("around")),
        diff_batches,
        _DIFF_SCHEMA,
    )


def _diff_page(page: _Outline, neighbours: list[_Outline]) -> dict:
    """Select the lines a page keeps. Partners are ranked by longest common path prefix, then by run distance."""

    def common_prefix_length(other: _Outline) -> int:
        return len(commonprefix([page.key, other.key]))

    neighbours = sorted(
        neighbours,
        key=lambda other: (
            -common_prefix_length(other),
            abs(other.run - page.run),
            other.run,
        ),
    )
    aligned = (
        (other, find_shared_lines(page.lines, other.lines)) for other in neighbours
    )
    partners = (
        (other, shared)
        for other, shared in aligned
        if not _is_near_duplicate(page, other, shared)
    )
    nearest, template_lines = next(partners, (None, set()))
    if prose_lines := {
        position for position in template_lines if page.marks[position] == PROSE
    }:
        # Identical partners count as one reference page, and other versions of this page (same title) do not count.
        references = {
            other.hashes: shared
            for other, shared in chain([(nearest, template_lines)], partners)
            if not _has_same_title(page, other)
        }
        confirmed = (
            prose_lines.intersection(*references.values())
            if len(references) >= NUM_REFERENCE_PAGES
            else set()
        )
        template_lines = template_lines - prose_lines | confirmed
    return {
        "digest": page.digest,
        "key": page.key,
        "run": page.run,
        "kept": [
            i
            for i, mark in enumerate(page.marks)
            if mark != FURNITURE and i not in template_lines
        ],
        "partner_url": nearest and nearest.url,
        "n_shared_lines": len(template_lines),
        "common_path": common_prefix_length(nearest) if nearest else -1,
        "only_copies": bool(
            neighbours and not nearest and _distinctive_line_lengths(page)
        ),
    }


def _has_same_title(page: _Outline, other: _Outline) -> bool:
    return page.title == other.title != ""


def _distinctive_line_lengths(page: _Outline) -> dict[int, int]:
    """Map position to length for the lines that distinguish a page from others on the same site."""
    min_mark = PROSE if PROSE in page.marks else UNMARKED
    return {
        i: length for i, length in enumerate(page.lengths) if page.marks[i] >= min_mark
    }


def _is_near_duplicate(page: _Outline, other: _Outline, shared: set[int]) -> bool:
    """Return whether removing the shared lines would also remove the page's article."""
    line_lengths = _distinctive_line_lengths(page)
    threshold = (
        _DUPLICATE_THRESHOLD
        if PROSE in page.marks or _has_same_title(page, other)
        else 1
    )
    return sum(
        length for i, length in line_lengths.items() if i in shared
    ) >= threshold * sum(line_lengths.values())


def _is_same_run(page: _Outline, other: _Outline) -> bool:
    """Return whether two adjacent pages are identical or near-duplicates of each other."""
    duplicate_checks = (
        _is_near_duplicate(a, b, find_shared_lines(a.lines, b.lines))
        for a, b in [(page, other), (other, page)]
    )
    return page.digest == other.digest or (
        page.host == other.host and all(duplicate_checks)
    )
