"""Parsing of scraped text fields into typed values.

Scraped fields arrive as display strings.  These expressions turn them into
typed values with ``try_``-style semantics: anything that is not in a stated
format becomes NULL instead of failing the job (Spark runs in ANSI mode).
Nothing depends on the session time zone: times are ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelscope.functions.text import strip_ws

# Sentiment labels of the portal's analyzer: positive, negative, neutral.
POSITIVE = "긍정적"
NEGATIVE = "부정적"
NEUTRAL = "중립적"

# Placeholders written by the crawler for a missing element.
NO_TITLE = "영화 제목 없음"
NO_TEXT = "리뷰 내용 없음"
NO_RATING = "평점 없음"
NO_TIME = "작성 시간 없음"
NO_COUNTRY = "국가 정보 없음"

# Relative-time suffixes and their units; "시간전" means "hours ago".
HOURS_AGO = (("시간전", "HOUR"),)
# Positions of each unit among make_dt_interval's (days, hours, minutes, seconds).
_INTERVAL_FIELDS = {"DAY": 0, "HOUR": 1, "MINUTE": 2, "SECOND": 3}

# Absolute display formats: "yyyy. M. d. HH:mm" (optional spaces after the
# dots, optional final dot) and "yyyy-MM-dd HH:mm:ss".
_DOTTED = r"^([0-9]{4})\. *([0-9]{1,2})\. *([0-9]{1,2})\.? +([0-9]{2}):([0-9]{2})$"
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _wall_time(s: Column, pattern: str, with_seconds: bool) -> Column:
    parts = F.regexp_extract_all(s, F.lit("[0-9]+"), 0)

    def part(i: int) -> Column:
        # Only read once ``pattern`` matched, so every part is a short digit string.
        return F.get(parts, i).cast("int")

    sec = part(5) if with_seconds else F.lit(0)
    ts = F.try_make_timestamp_ntz(part(0), part(1), part(2), part(3), part(4), sec)
    # make_timestamp rolls a 60th second over into the next minute; reject it.
    matched = s.rlike(pattern)
    return F.when(matched, F.when(sec < 60, ts))


def parse_review_time(raw: Column, crawled_at: Column,
                      relative_units: Sequence[tuple[str, str]] = HOURS_AGO, stripped: bool = False) -> Column:
    """Displayed review time -> ``TIMESTAMP_NTZ``.

    ``N<suffix>`` counts back from ``crawled_at`` in the suffix's unit
    (hours by default); dotted and ISO wall times are taken as they are;
    anything else is NULL.  Pass ``stripped=True`` when ``raw`` already had
    its edge white space removed.
    """
    s = raw if stripped else strip_ws(raw)
    out = F.coalesce(_wall_time(s, _DOTTED, False), _wall_time(s, _ISO, True))
    for suffix, unit in relative_units:
        pattern = f"^0*([0-9]{{1,9}}){suffix}$"
        # Cast only what the pattern matched (1-9 digits): a failing cast per
        # row is far slower than the match itself.
        n = F.regexp_extract(s, pattern, 1).cast("bigint")
        fields = [F.lit(0), F.lit(0), F.lit(0), F.lit(0)]
        fields[_INTERVAL_FIELDS[unit]] = n.cast("int")
        ago = crawled_at - F.make_dt_interval(*fields)
        out = F.when(s.rlike(pattern), ago).otherwise(out)
    return out


def start_of_hour(time: Column) -> Column:
    """A wall-clock time without its minutes and seconds; no time zone takes part."""
    return time - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(time), F.date_part(F.lit("SECOND"), time))


def parse_rating(raw: Column, stripped: bool = False) -> Column:
    """Rating text -> DOUBLE when, stripped, it is a finite decimal number."""
    s = raw if stripped else strip_ws(raw)
    value = s.try_cast("double")
    return F.when(s.rlike(_DECIMAL) & (F.abs(value) < float("inf")), value)


def parse_release_date(raw: Column) -> Column:
    """Release-date text -> DATE, strictly eight digits ``yyyyMMdd`` of a real day."""
    return F.when(raw.rlike(r"^[0-9]{8}$"), F.try_to_date(raw, "yyyyMMdd"))


def label_score(label: Column) -> Column:
    """Sentiment label -> 1 (positive), -1 (negative), 0 for anything else or null."""
    return (F.when(label == POSITIVE, 1).when(label == NEGATIVE, -1).otherwise(0)).cast("int")


def classify_compound(compound: Column, threshold: float = 0.05) -> Column:
    """Compound score -> label: >= threshold positive, <= -threshold negative."""
    return (F.when(compound >= threshold, F.lit(POSITIVE))
            .when(compound <= -threshold, F.lit(NEGATIVE))
            .otherwise(F.lit(NEUTRAL)))


# DuckDB renderings of the same parsing rules, used by the SQL statements
# that restate a job's result over the raw tables.
WS_CLASS_SQL = r"[\x{9}-\x{D}\x{85}\p{Z}]"
_WS_SQL = WS_CLASS_SQL


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')"


def review_time_sql(raw: str, crawled_at: str) -> str:
    s = strip_sql(raw)
    dotted = r"([0-9]{4})\. *([0-9]{1,2})\. *([0-9]{1,2})\.? +([0-9]{2}):([0-9]{2})"
    iso = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{1,9}}시간전') "
        f"THEN {crawled_at} - to_hours(CAST(regexp_extract({s}, '^([0-9]+)', 1) AS BIGINT)) "
        f"WHEN regexp_full_match({s}, '{dotted}') "
        f"THEN try_strptime(regexp_replace({s}, '^{dotted}$', '\\1-\\2-\\3 \\4:\\5'), '%Y-%m-%d %H:%M') "
        f"WHEN regexp_full_match({s}, '{iso}') THEN try_strptime({s}, '%Y-%m-%d %H:%M:%S') END)"
    )


def rating_sql(raw: str) -> str:
    s = strip_sql(raw)
    return (f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN CAST({s} AS DOUBLE) END)")


def release_date_sql(raw: str) -> str:
    return f"(CASE WHEN regexp_full_match({raw}, '[0-9]{{8}}') THEN CAST(try_strptime({raw}, '%Y%m%d') AS DATE) END)"


def score_sql(label: str) -> str:
    return f"(CASE WHEN {label} = '긍정적' THEN 1 WHEN {label} = '부정적' THEN -1 ELSE 0 END)"
