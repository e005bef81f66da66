"""Interaction logs to typed ``(user, item, rating)`` tables.

Each reader validates every field in one projection and never stops the job:
records the source format forbids are rejected with a reason (see
``Ingested``).  Repeated rows and repeated ``(user, item)`` pairs are kept as
separate rows; nothing is summed, because implicit-feedback training counts
every observation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from implicit_recs.functions.text import parse_double, parse_int32, with_fields
from implicit_recs.functions.vectors import in_int32_range
from implicit_recs.sources.ingest import DROP, REJECT, Ingested, tag

INTERACTION_COLUMNS = ("user", "item", "rating")

# Doubles that truncate toward zero into a signed 32-bit int lie strictly
# between these bounds.
_TRUNC_LOW = -2147483649.0
_TRUNC_HIGH = 2147483648.0


def _missing(*cols: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _out_of_range(*cols: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~in_int32_range(F.col(c))
    return cond


def _typed_ids(user: str, item: str, rating: Column) -> dict[str, Column]:
    return {
        "user": F.col(user).try_cast("int"),
        "item": F.col(item).try_cast("int"),
        "rating": rating.cast("double"),
    }


def read_play_log(raw: DataFrame) -> Ingested:
    """Music plays ``(user_id, artist_id, play_count)`` as ``(user, item, rating)``.

    A row is valid when all three fields are present and both ids fit 32
    bits.  Zero and very large counts are kept; aliases are not applied.
    """
    return tag(
        raw,
        _typed_ids("user_id", "artist_id", F.col("play_count")),
        [
            (_missing("user_id", "artist_id", "play_count"), REJECT, "missing field"),
            (_out_of_range("user_id", "artist_id"), REJECT, "id out of int range"),
        ],
    )


def read_play_events(raw: DataFrame) -> Ingested:
    """Single plays with their time, ``(play_id, user, item, played_at)``; both ids must fit 32 bits."""
    ids = _typed_ids("user_id", "artist_id", F.lit(1))
    return tag(
        raw,
        {"play_id": F.col("play_id"), "user": ids["user"], "item": ids["item"], "played_at": F.col("played_at")},
        [
            (_missing("play_id", "user_id", "artist_id", "played_at"), REJECT, "missing field"),
            (_out_of_range("user_id", "artist_id"), REJECT, "id out of int range"),
        ],
    )


def read_view_log(raw: DataFrame) -> Ingested:
    """Video views as ``(user, item, rating = view_count)``.

    Every one of user, item, view count and watch time must be present (the
    record format has four numeric fields), and both ids must fit 32 bits.
    Re-delivered copies are kept: deduplicating views is a separate step.
    """
    return tag(
        raw,
        _typed_ids("user_id", "item_id", F.col("view_count")),
        [
            (_missing("user_id", "item_id", "view_count", "watch_time"), REJECT, "missing field"),
            (_out_of_range("user_id", "item_id"), REJECT, "id out of int range"),
        ],
    )


def read_view_log_rate_variant(raw: DataFrame) -> Ingested:
    """Video views with the count as a decimal strength and watch time ignored.

    Like ``read_view_log``, but a missing watch time does not invalidate a row.
    """
    return tag(
        raw,
        _typed_ids("user_id", "item_id", F.col("view_count")),
        [
            (_missing("user_id", "item_id", "view_count"), REJECT, "missing field"),
            (_out_of_range("user_id", "item_id"), REJECT, "id out of int range"),
        ],
    )


def _truncatable(c: str) -> Column:
    value = F.col(c)
    return value.isNotNull() & ~F.isnan(value) & (value > _TRUNC_LOW) & (value < _TRUNC_HIGH)


def read_watch_time_log(raw: DataFrame) -> Ingested:
    """Watch time exported as doubles: ids truncated toward zero, hours kept.

    An id that is null, NaN or does not truncate into 32 bits rejects the
    row.  Hours are kept as they are, zero, negative and NaN included.
    """
    outputs = {
        "user": F.when(_truncatable("user_key"), F.col("user_key").cast("int")),
        "item": F.when(_truncatable("item_key"), F.col("item_key").cast("int")),
        "rating": F.col("watch_hours").cast("double"),
    }
    return tag(
        raw,
        outputs,
        [
            (_missing("user_key", "item_key", "watch_hours"), REJECT, "missing field"),
            (~_truncatable("user_key") | ~_truncatable("item_key"), REJECT, "id not a 32-bit number"),
        ],
    )


def read_clip_log(lines: DataFrame) -> Ingested:
    """Comma-separated clip lines ``user,content,time`` as ``(user, item, rating)``.

    A line must split into exactly three fields, after trailing empty fields
    are removed, or it is rejected.  A three-field line is skipped when the
    user field is empty or any field is not a 32-bit integer, which covers
    header lines, decimals and stray spaces.
    """
    split = with_fields(lines, ",")
    fields = F.col("_fields")
    user = parse_int32(F.get(fields, 0))
    item = parse_int32(F.get(fields, 1))
    time = parse_int32(F.get(fields, 2))
    return tag(
        split,
        {"user": user, "item": item, "rating": time.cast("double")},
        [
            (F.col("line").isNull(), REJECT, "null line"),
            (F.size(fields) != 3, REJECT, "wrong field count"),
            (F.get(fields, 0) == "", DROP, "empty user"),
            (user.isNull() | item.isNull() | time.isNull(), DROP, "not an integer"),
        ],
        source_columns=tuple(lines.columns),
    )


def _read_int_lines(lines: DataFrame, delimiter: str, n_fields: int) -> Ingested:
    split = with_fields(lines, delimiter)
    numbers = [parse_int32(F.get(F.col("_fields"), i)) for i in range(n_fields)]
    bad = F.lit(False)
    for number in numbers:
        bad = bad | number.isNull()
    return tag(
        split,
        {"user": numbers[0], "item": numbers[1], "rating": numbers[2].cast("double")},
        [
            (F.col("line").isNull(), REJECT, "null line"),
            (F.size("_fields") != n_fields, REJECT, "wrong field count"),
            (bad, REJECT, "not a 32-bit integer"),
        ],
        source_columns=tuple(lines.columns),
    )


def read_play_lines(lines: DataFrame) -> Ingested:
    """Plays exported as text, ``user artist count`` with one space between."""
    return _read_int_lines(lines, " ", 3)


def read_view_lines(lines: DataFrame) -> Ingested:
    """Views exported as text, ``user title count seconds`` with tabs; every field must be an integer."""
    return _read_int_lines(lines, "\t", 4)


def read_watch_lines(lines: DataFrame) -> Ingested:
    """Watch time exported as text, ``user title hours`` with tabs, every field a double.

    Ids are truncated toward zero; hours are kept as they are.
    """
    split = with_fields(lines, "\t")
    # The doubles are computed behind a generator as well, once per line.
    parsed = split.select("*", F.explode(F.array(F.transform("_fields", parse_double))).alias("_numbers"))
    user, item, hours = (F.get(F.col("_numbers"), i) for i in range(3))
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (x > _TRUNC_LOW) & (x < _TRUNC_HIGH)
    return tag(
        parsed,
        {"user": F.when(fits(user), user.cast("int")), "item": F.when(fits(item), item.cast("int")), "rating": hours},
        [
            (F.col("line").isNull(), REJECT, "null line"),
            (F.size("_fields") != 3, REJECT, "wrong field count"),
            (user.isNull() | item.isNull() | hours.isNull(), REJECT, "not a number"),
            (~fits(user) | ~fits(item), REJECT, "id not a 32-bit number"),
        ],
        source_columns=tuple(lines.columns),
    )


def scale_strength(interactions: DataFrame, factor: float) -> DataFrame:
    """Multiply ``rating`` by a constant; NaN and negative values pass through."""
    return interactions.withColumn("rating", F.col("rating") * F.lit(float(factor)))
