"""Date columns: detect and parse mixed-format date strings, calendar parts, and shifts.

Times are wall-clock values without a zone (TIMESTAMP_NTZ), so nothing here
depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 23 recognised styles, in the order they are tried: seven with dashes,
# seven with slashes, seven with Chinese date marks, then two time-only styles.
DATE_STYLES = [
    "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm", "yyyy-MM-dd", "yyyy-MM",
    "MM-dd HH:mm:ss", "MM-dd HH:mm", "MM-dd",
    "yyyy/MM/dd HH:mm:ss", "yyyy/MM/dd HH:mm", "yyyy/MM/dd", "yyyy/MM",
    "MM/dd HH:mm:ss", "MM/dd HH:mm", "MM/dd",
    "yyyy年MM月dd日 HH:mm:ss", "yyyy年MM月dd日 HH:mm", "yyyy年MM月dd日", "yyyy年MM月",
    "MM月dd日 HH:mm:ss", "MM月dd日 HH:mm", "MM月dd日",
    "HH:mm:ss", "HH:mm",
]

# Weekday names, Monday first: English, short forms, and Chinese.
WEEKDAY_EN = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
WEEKDAY_SHORT = ["Mon.", "Tues.", "Wed.", "Thur.", "Fri.", "Sat.", "Sun."]
WEEKDAY_CN = ["星期一", "星期二", "星期三", "星期四", "星期五", "星期六", "星期日"]

# Date-time fields in the order every style writes them, with their digit widths.
_FIELDS = [("yyyy", 4), ("MM", 2), ("dd", 2), ("HH", 2), ("mm", 2), ("ss", 2)]
_DEFAULTS = [1970, 1, 1, 0, 0, 0]


def _shape(style: str) -> tuple[str, int, int]:
    """The style's shape (each digit as '#'), and the first and last field it writes."""
    shape, present = style, []
    for i, (token, width) in enumerate(_FIELDS):
        if token in shape:
            shape = shape.replace(token, "#" * width)
            present.append(i)
    return shape, present[0], present[-1]


def normalize_dates(df: DataFrame, column: str, styles=tuple(DATE_STYLES),
                    output_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Adds style, ts, is_date and formatted for the date strings in ``column``.

    Every style writes a contiguous run of the fields year..second in that
    order, so one pass finds the style: the value's shape (digits replaced by
    '#') is looked up among the styles' shapes, and the value's digits, read
    left to right, are the fields of that run. Year, day and time default to
    1970, 1 and midnight. A value whose shape is no style's, whose digits don't
    fill the fields, or that is no real date-time (02-29 without a year, 25:00)
    gets NULLs.
    """
    text = F.col(column)
    entries = []
    for style in styles:
        shape, first, last = _shape(style)
        entries += [F.lit(shape), F.struct(F.lit(style).alias("style"), F.lit(first).alias("first"),
                                           F.lit(last).alias("last"))]
    lookup = F.create_map(*entries)
    # Shape and digits are computed once per row, in their own projection, and
    # every field below reads those columns.
    staged = df.withColumns({
        "_found": lookup[F.regexp_replace(F.regexp_replace(text, "#", "x"), "[0-9]", "#")],
        "_digits": F.regexp_replace(text, "[^0-9]", ""),
    })
    first, last, digits = F.col("_found.first"), F.col("_found.last"), F.col("_digits")
    parts = []
    for i, (token, width) in enumerate(_FIELDS):
        # Digits before field i: the widths of the written fields from `first` up to i.
        before = F.lit(0)
        for j in range(i):
            before = before + F.when((F.lit(j) >= first) & (F.lit(j) <= last), F.lit(_FIELDS[j][1])).otherwise(0)
        inside = (F.lit(i) >= first) & (F.lit(i) <= last)
        parts.append(F.when(inside, digits.substr(before + 1, F.lit(width)).cast("int"))
                     .otherwise(F.lit(_DEFAULTS[i])))
    staged = staged.withColumn("_ts", F.when(F.col("_found").isNotNull() & (parts[-1] < 60),
                                               F.try_make_timestamp_ntz(*parts)))
    ok = F.col("_ts").isNotNull()
    return staged.withColumns({
        "style": F.when(ok, F.col("_found.style")),
        "ts": F.col("_ts"),
        "is_date": ok,
        "formatted": F.date_format(F.col("_ts"), output_format),
    }).drop("_found", "_digits", "_ts")


def add_calendar_columns(df: DataFrame, column: str) -> DataFrame:
    """Adds year to second, date, time (HH:mm:ss), weekday (Monday 1) and weekday names."""
    c = F.col(column)
    wd = (F.weekday(c) + 1).cast("int")

    def names(values):
        return F.when(wd.isNotNull(), F.element_at(F.array(*[F.lit(v) for v in values]), wd))

    return df.withColumns({
        "year": F.year(c), "month": F.month(c), "day": F.dayofmonth(c),
        "hour": F.hour(c), "minute": F.minute(c), "second": F.second(c).cast("int"),
        "date": F.to_date(c), "time": F.date_format(c, "HH:mm:ss"),
        "weekday": wd, "weekday_en": names(WEEKDAY_EN), "weekday_short": names(WEEKDAY_SHORT),
        "weekday_cn": names(WEEKDAY_CN),
    })


_UNITS = {"year": "YEAR", "month": "MONTH", "day": "DAY", "hour": "HOUR", "minute": "MINUTE", "second": "SECOND"}


def shift(column: Column, amount: int, unit: str) -> Column:
    """``column`` moved by ``amount`` units; years and months clamp to the month's last day."""
    if unit not in _UNITS:
        raise ValueError(f"unknown unit {unit!r}; use one of {sorted(_UNITS)}")
    return F.timestamp_add(_UNITS[unit], F.lit(amount), column)


def add_deadline(df: DataFrame, column: str, amount: int = 8, unit: str = "day",
                 as_of: dt.date = dt.date(2026, 11, 30)) -> DataFrame:
    """Adds ``deadline`` (``column`` shifted) and ``days_apart`` (calendar days to ``as_of``)."""
    return df.withColumns({
        "deadline": shift(F.col(column), amount, unit),
        "days_apart": F.abs(F.datediff(F.lit(as_of), F.to_date(F.col(column)))),
    })


CALENDAR_SQL = """
SELECT order_id, CAST(year(create_time) AS INTEGER) AS year, CAST(month(create_time) AS INTEGER) AS month,
       CAST(day(create_time) AS INTEGER) AS day, CAST(hour(create_time) AS INTEGER) AS hour,
       CAST(minute(create_time) AS INTEGER) AS minute, CAST(second(create_time) AS INTEGER) AS second,
       CAST(create_time AS DATE) AS date, strftime(create_time, '%H:%M:%S') AS time,
       CAST(isodow(create_time) AS INTEGER) AS weekday,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][isodow(create_time)] AS weekday_en,
       ['Mon.','Tues.','Wed.','Thur.','Fri.','Sat.','Sun.'][isodow(create_time)] AS weekday_short,
       ['星期一','星期二','星期三','星期四','星期五','星期六','星期日'][isodow(create_time)] AS weekday_cn
FROM sales_order
"""

DEADLINE_SQL = """
SELECT id, create_time, create_time + INTERVAL 8 DAY AS deadline,
       CAST(abs(date_diff('day', CAST(create_time AS DATE), DATE '2026-11-30')) AS INTEGER) AS days_apart
FROM coupon_claim
"""


def moment(value: dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal; a date stands for its midnight.

    It is written as text: a datetime literal would pass through the session's time zone.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def in_period(column: str, start: dt.datetime | dt.date | None = None,
              end: dt.datetime | dt.date | None = None) -> Column:
    """``start <= column < end`` on a TIMESTAMP_NTZ column; either bound may be left open.

    Bounds are typed literals, so the comparison can be pushed to the scan.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= moment(start))
    if end is not None:
        cond = cond & (F.col(column) < moment(end))
    return cond
