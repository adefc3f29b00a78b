"""Point-in-time filtering of captured URLs against blocklists and allowlists.

Each list is a dated changelog. A pattern's changes are converted to validity intervals, and an as-of
join finds the latest interval that starts on or before each capture's date.

A pattern is a host with an optional path, such as `example.com/forum`. It matches that host and its
subdomains, and that path and everything below it. Scheme, user, port, query, fragment, repeated and
trailing slashes, and the host's case and trailing dot are ignored in both patterns and URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.llm.documents import nest_rows, count_at_most, let, unnest_rows
from tastemill.llm.sieve import bloom_filtered_lookup
from tastemill.operators.joins import lookup
from tastemill.scratch import staged

# Supported actions, in ascending order of precedence for same-day changes to a pattern.
ACTIONS = ("remove", "allow", "block")

_URL_REGEX = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)
_PATTERN_KEYS = ["list_name", "host", "path"]
_CAPTURE_KEYS = ["url_host", "url_path", "day"]


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Build intervals from `list_name`, `pattern`, `action`, `effective_on` and `expires_on`.

    Returns `list_name`, `host`, `path`, `action`, `valid_from` and `valid_to`, which is exclusive
    and null for open-ended entries. An entry is valid until it expires or its pattern next changes
    on that list. `expires_on` may be null or absent.

    Changes without a host, a date or one of the `ACTIONS` are ignored. A null list name is treated
    as "". Same-day changes are deduplicated by strictest action, then latest expiry, so a pattern
    has at most one row per list and day, however often it was reported.
    """
    host, path = _parse_host_and_path(F.col("pattern"))
    expires = F.col("expires_on") if "expires_on" in changes.columns else F.lit(None)
    change = F.struct(
        F.array_position(F.lit(list(ACTIONS)), F.col("action")).alias("strictness"),
        expires.isNull().alias("lasts"),
        expires.cast("date").alias("expires_on"),
        "action",
    )
    daily_changes = (
        changes.select(
            F.coalesce("list_name", F.lit("")).alias("list_name"),
            host.alias("host"),
            path.alias("path"),
            F.col("effective_on").cast("date").alias("valid_from"),
            change.alias("change"),
        )
        .filter("host <> '' AND valid_from IS NOT NULL AND change.strictness > 0")
        .groupBy(*_PATTERN_KEYS, "valid_from")
        .agg(F.max("change").alias("change"))
    )
    next_change = F.lead("valid_from").over(
        Window.partitionBy(*_PATTERN_KEYS).orderBy("valid_from")
    )
    valid_to = F.least(next_change, "change.expires_on").alias("valid_to")
    return daily_changes.select(
        *_PATTERN_KEYS, "change.action", "valid_from", valid_to
    ).filter("action <> 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")


def with_block_status(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Match each row's `url` against the intervals active on its `fetched_at` date.

    `intervals` is the output of `build_validity_intervals`.

    Adds `blocked`, the number `n_active` of matching entries, and the highest-precedence entry's
    `list_name`, `pattern`, `action`, `valid_from` and `valid_to`. The longest host, then the longest
    path, takes precedence. Ties go to blocking entries, and then to the first list by name.

    Every row is returned once. A row with a null timestamp, or a null or hostless URL, matches
    nothing and is not blocked. A capture joins to one row per pattern and list, not one per
    interval, so a hot host with a long history causes no join fan-out.
    """
    host, path = _parse_host_and_path(F.col("url"))
    rows = nest_rows(
        captures, url_host=host, url_path=path, day=F.col("fetched_at").cast("date")
    )
    active = _join_active_entries(
        rows.select(*_CAPTURE_KEYS), _build_timelines(intervals)
    )

    precedence = F.struct(
        -F.length("host"), -F.length("path"), F.col("action") != "block", "list_name"
    )
    pattern = F.concat("host", "path").alias("pattern")
    entry = F.struct("list_name", pattern, "action", "valid_from", "valid_to")
    best_matches = staged(
        active.distinct()
        .groupBy(*_CAPTURE_KEYS)
        .agg(F.count("*").alias("n_active"), F.min_by(entry, precedence).alias("entry"))
    )
    status_cols = {
        "blocked": F.col("entry.action").eqNullSafe("block"),
        "n_active": F.coalesce("n_active", F.lit(0)),
        **{
            name: F.col("entry")[name]
            for name in best_matches.schema["entry"].dataType.names
        },
    }
    return unnest_rows(
        bloom_filtered_lookup(rows, best_matches, _CAPTURE_KEYS, "left"), status_cols
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (F.regexp_extract(url, _URL_REGEX, group) for group in (1, 2))
    collapsed_path = F.regexp_replace(path, "/{2,}", "/")
    return F.btrim(F.lower(host), F.lit(".")), F.rtrim(collapsed_path, F.lit("/"))


def _build_timelines(intervals: DataFrame) -> DataFrame:
    """Collect sorted `intervals` per pattern and list. Array size is bounded at one per day."""
    sorted_intervals = F.sort_array(
        F.collect_set(F.struct("valid_from", "valid_to", "action"))
    )
    timelines = intervals.groupBy(*_PATTERN_KEYS).agg(
        sorted_intervals.alias("intervals")
    )
    return staged(timelines.withColumn("starts", F.col("intervals.valid_from")))


def _join_active_entries(captures: DataFrame, timelines: DataFrame) -> DataFrame:
    """As-of join each capture with every pattern that matches it."""
    # Host suffixes and path prefixes deeper than the deepest pattern cannot match, so skip them.
    max_host_depth, max_path_depth = timelines.agg(
        F.max(F.array_size(F.split("host", r"\."))),
        F.max(F.array_size(F.split("path", "/"))),
    ).first()

    def depths(parts: Column, max_depth: int | None) -> Column:
        return F.sequence(F.lit(1), F.least(F.array_size(parts), F.lit(max_depth or 1)))

    def host_suffixes(labels: Column) -> Column:
        suffixes = F.transform(
            depths(labels, max_host_depth), lambda n: F.slice(labels, -n, n)
        )
        return F.transform(suffixes, lambda suffix: F.array_join(suffix, "."))

    def path_prefixes(segments: Column) -> Column:
        prefixes = F.transform(
            depths(segments, max_path_depth), lambda n: F.slice(segments, 1, n)
        )
        return F.transform(prefixes, lambda prefix: F.array_join(prefix, "/"))

    probes = (
        captures.dropna()
        .withColumn("host", F.explode(let(F.split("url_host", r"\."), host_suffixes)))
        .withColumn("path", F.explode(let(F.split("url_path", "/"), path_prefixes)))
    )
    latest = F.get("intervals", count_at_most(F.col("starts"), F.col("day")) - 1)
    return (
        lookup(probes, timelines, ["host", "path"])
        .select(*_CAPTURE_KEYS, *_PATTERN_KEYS, F.inline(F.array(latest)))
        .filter("valid_from IS NOT NULL AND (valid_to IS NULL OR day < valid_to)")
    )
