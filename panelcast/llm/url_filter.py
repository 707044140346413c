"""Point-in-time URL filtering against blocklists and allowlists, using only DataFrame operations.

Each capture is evaluated against the lists as of its fetch time: a domain bought by spammers in 2023 keeps its pages
from 2019, and a domain that was cleaned up keeps the pages fetched afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    floor,
    lead,
    least,
    lit,
    log2,
    lower,
    nullif,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from panelcast.cluster import materialize
from panelcast.llm.support.documents import annotate_rows
from panelcast.operators.joins import lookup_join

# In ascending priority, used to break ties between entries with the same effective time.
ACTIONS = ("remove", "allow", "block")

# Matches an optional scheme and user, the host, an optional port, and the path up to a query or fragment.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"

# Sentinel for open-ended intervals, in epoch microseconds. Later than the year 9999.
_UNBOUNDED_MICROS = 2**59
_DAY_MICROS = 86_400_000_000
_ENTRY_KEY = ("list_name", "pattern")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert the list change history into `list_name`, `pattern`, `action`, `valid_from` and `valid_to`.

    `entries` has `list_name`, `pattern` (a domain with an optional path), an `action` from `ACTIONS`, `effective_at`
    and `expires_at`. An entry is valid from `effective_at` until it expires or is superseded by a later entry for the
    same list and pattern. `valid_to` is exclusive, and null for open-ended intervals. Ties on `effective_at` go to the
    highest-priority action, then the latest expiry. Entries without a host, effective time or known action are ignored.
    """
    priority = array_position(lit(list(ACTIONS)), lower("action"))
    changes = (
        entries.select(
            coalesce("list_name", lit("")).alias("list_name"),
            _build_pattern(_host_labels("pattern"), _path_segments("pattern")).alias(
                "pattern"
            ),
            _to_epoch_micros("effective_at").alias("since"),
            struct(
                priority.alias("strength"),
                _to_epoch_micros("expires_at", _UNBOUNDED_MICROS).alias("expiry"),
            ).alias("state"),
        )
        .where(
            col("pattern").rlike("^[^/]")
            & col("since").isNotNull()
            & (col("state.strength") > 0)
        )
        .groupBy(*_ENTRY_KEY, "since")
        .agg(F.max("state").alias("state"))
    )
    valid_to = least("next_change", "state.expiry")
    action = element_at(lit(list(ACTIONS)), col("state.strength").cast("int"))
    return (
        _with_next_change(materialize(changes))
        .where((action != "remove") & (col("since") < valid_to))
        .select(
            *_ENTRY_KEY,
            action.alias("action"),
            timestamp_micros("since").alias("valid_from"),
            timestamp_micros(nullif(valid_to, lit(_UNBOUNDED_MICROS))).alias(
                "valid_to"
            ),
        )
    )


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Match each row's `url` against the entries active at its `fetched_at`; see `build_validity_intervals`.

    An entry matches its domain and all subdomains (case-insensitively), and its path and all subpaths. Scheme, user,
    port, query and fragment are ignored. Precedence goes to the entry with the most domain labels, then the most path
    segments, then block over allow, then the first list by name. Adds `blocked` and the winning entry's `list_name`,
    `pattern` and `listed_at`, which are null if no entry matches. A capture without a host or fetch time matches
    nothing and is not blocked.
    """
    join_key = {"url": col("url"), "at": _to_epoch_micros("fetched_at")}
    intervals = materialize(build_validity_intervals(entries))
    fetches = (
        captures.select(*(column.alias(name) for name, column in join_key.items()))
        .dropna()
        .distinct()
    )
    matches = _as_of_join(_explode_covering_patterns(fetches, intervals), intervals)
    precedence = struct(
        (-size(_host_labels("pattern"))).alias("by_domain"),
        (-size(_path_segments("pattern"))).alias("by_path"),
        (col("action") == "allow").alias("allowed"),
        *_ENTRY_KEY,
        col("valid_from").alias("listed_at"),
    )
    decisions = (
        matches.groupBy(*join_key)
        .agg(F.min(precedence).alias("entry"))
        .select(*join_key, "entry.*")
    )

    def build_annotation(entry: Column) -> Column:
        blocked = coalesce(~entry["allowed"], lit(False)).alias("blocked")
        return struct(
            blocked, *(entry[name].alias(name) for name in (*_ENTRY_KEY, "listed_at"))
        )

    return annotate_rows(captures, decisions, join_key, build_annotation, sparse=True)


def _with_next_change(changes: DataFrame) -> DataFrame:
    """Add each entry's `next_change` time, bucketing by day so that no window partition holds a full history."""
    changes = changes.withColumn("day", floor(col("since") / _DAY_MICROS))
    days = (
        changes.groupBy(*_ENTRY_KEY, "day")
        .agg(F.min("since").alias("first"))
        .select(
            *_ENTRY_KEY,
            "day",
            lead("first")
            .over(Window.partitionBy(*_ENTRY_KEY).orderBy("day"))
            .alias("on_later_day"),
        )
    )
    next_same_day = lead("since").over(
        Window.partitionBy(*_ENTRY_KEY, "day").orderBy("since")
    )
    return changes.join(days, [*_ENTRY_KEY, "day"]).withColumn(
        "next_change", coalesce(next_same_day, "on_later_day")
    )


def _explode_covering_patterns(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each fetch into one row per `pattern` that could match it, up to the depth of the deepest entry."""
    max_depths = [
        zeroifnull(F.max(size(split_fn("pattern"))))
        for split_fn in (_host_labels, _path_segments)
    ]
    max_labels, max_segments = intervals.agg(*max_depths).first()
    labels = col("labels")
    segments = col("segments")
    n_labels = col("n_labels")
    pattern = _build_pattern(
        F.slice(labels, -n_labels, n_labels), F.slice(segments, 1, col("n_segments"))
    )
    return (
        fetches.withColumns(
            {"labels": _host_labels("url"), "segments": _path_segments("url")}
        )
        .where(size(labels) > 0)
        .withColumn(
            "n_labels",
            explode(sequence(lit(1), least(size(labels), lit(max(max_labels, 1))))),
        )
        .withColumn(
            "n_segments",
            explode(sequence(lit(0), least(size(segments), lit(max_segments)))),
        )
        .select("url", "at", pattern.alias("pattern"))
    )


def _as_of_join(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each fetch to the intervals of its pattern that contain `at`, avoiding a join on the pattern's full history.

    This is a binned range join whose bin widths grow by factors of 16. Each interval uses the narrowest bins that are
    at least as long as it is, so it spans at most two bins, and a bin holds at most 17 intervals per entry.
    """
    valid_from = _to_epoch_micros("valid_from")
    valid_to = _to_epoch_micros("valid_to", _UNBOUNDED_MICROS)

    def to_bin(micros: Column) -> Column:
        return call_function("shiftright", micros, col("scale"))

    scaled = intervals.withColumn(
        "scale", 4 * ceil(log2(valid_to - valid_from) / 4).cast("int")
    )
    binned = scaled.withColumn(
        "cell", explode(sequence(to_bin(valid_from), to_bin(valid_to - 1)))
    )
    fetch_scales = lookup_join(
        fetches, materialize(scaled.select("pattern", "scale").distinct()), ["pattern"]
    )
    candidates = lookup_join(
        fetch_scales.withColumn("cell", to_bin(col("at"))),
        binned,
        ["pattern", "scale", "cell"],
    )
    return candidates.where((valid_from <= col("at")) & (col("at") < valid_to))


def _host_labels(url: str) -> Column:
    return array_remove(split(lower(regexp_extract(url, _URL_PATTERN, 1)), r"\."), "")


def _path_segments(url: str) -> Column:
    return array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _to_epoch_micros(column: str, default: int | None = None) -> Column:
    return coalesce(unix_micros(col(column).cast("timestamp")), lit(default))
