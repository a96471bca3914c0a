"""Date styles, calendar parts, shifts and search-log parsing on made-up rows."""

import datetime as dt

import pytest

from memberlens.functions.dates import DATE_STYLES, add_calendar_columns, add_deadline, normalize_dates

SAMPLES = {
    "yyyy-MM-dd HH:mm:ss": ("2026-03-04 05:06:07", dt.datetime(2026, 3, 4, 5, 6, 7)),
    "yyyy-MM-dd HH:mm": ("2026-03-04 05:06", dt.datetime(2026, 3, 4, 5, 6)),
    "yyyy-MM-dd": ("2026-03-04", dt.datetime(2026, 3, 4)),
    "yyyy-MM": ("2026-03", dt.datetime(2026, 3, 1)),
    "MM-dd HH:mm:ss": ("03-04 05:06:07", dt.datetime(1970, 3, 4, 5, 6, 7)),
    "MM-dd HH:mm": ("03-04 05:06", dt.datetime(1970, 3, 4, 5, 6)),
    "MM-dd": ("03-04", dt.datetime(1970, 3, 4)),
    "yyyy/MM/dd HH:mm:ss": ("2026/03/04 05:06:07", dt.datetime(2026, 3, 4, 5, 6, 7)),
    "yyyy/MM/dd HH:mm": ("2026/03/04 05:06", dt.datetime(2026, 3, 4, 5, 6)),
    "yyyy/MM/dd": ("2026/03/04", dt.datetime(2026, 3, 4)),
    "yyyy/MM": ("2026/03", dt.datetime(2026, 3, 1)),
    "MM/dd HH:mm:ss": ("03/04 05:06:07", dt.datetime(1970, 3, 4, 5, 6, 7)),
    "MM/dd HH:mm": ("03/04 05:06", dt.datetime(1970, 3, 4, 5, 6)),
    "MM/dd": ("03/04", dt.datetime(1970, 3, 4)),
    "yyyy年MM月dd日 HH:mm:ss": ("2026年03月04日 05:06:07", dt.datetime(2026, 3, 4, 5, 6, 7)),
    "yyyy年MM月dd日 HH:mm": ("2026年03月04日 05:06", dt.datetime(2026, 3, 4, 5, 6)),
    "yyyy年MM月dd日": ("2026年03月04日", dt.datetime(2026, 3, 4)),
    "yyyy年MM月": ("2026年03月", dt.datetime(2026, 3, 1)),
    "MM月dd日 HH:mm:ss": ("03月04日 05:06:07", dt.datetime(1970, 3, 4, 5, 6, 7)),
    "MM月dd日 HH:mm": ("03月04日 05:06", dt.datetime(1970, 3, 4, 5, 6)),
    "MM月dd日": ("03月04日", dt.datetime(1970, 3, 4)),
    "HH:mm:ss": ("05:06:07", dt.datetime(1970, 1, 1, 5, 6, 7)),
    "HH:mm": ("05:06", dt.datetime(1970, 1, 1, 5, 6)),
}


def test_every_style_round_trips(spark):
    assert sorted(SAMPLES) == sorted(DATE_STYLES) and len(DATE_STYLES) == 23
    rows = [(style, text) for style, (text, _) in SAMPLES.items()]
    out = normalize_dates(spark.createDataFrame(rows, "want string, v string"), "v").collect()
    for r in out:
        assert r.style == r.want, r
        assert r.ts == SAMPLES[r.want][1]
        assert r.is_date and r.formatted == SAMPLES[r.want][1].strftime("%Y-%m-%d %H:%M:%S")


@pytest.mark.parametrize("text", [None, "", "junk", "02-29", "2026-02-30", "2026-13-01", "25:00", "2026-3-04",
                                  "20261-03-04", " 2026-03-04", "2026-03-04 5:06", "12:60:00", "2026/03-04"])
def test_bad_values_have_no_style(spark, text):
    r = normalize_dates(spark.createDataFrame([(text,)], "v string"), "v").first()
    assert (r.style, r.ts, r.is_date, r.formatted) == (None, None, False, None)


def test_leap_day_with_year_is_valid(spark):
    r = normalize_dates(spark.createDataFrame([("2028-02-29",)], "v string"), "v").first()
    assert r.ts == dt.datetime(2028, 2, 29)


def test_calendar_parts_and_names(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 11, 30, 23, 59, 58),), (dt.datetime(2026, 11, 29, 0, 0, 1),),
                                (None,)], "t timestamp_ntz")
    rows = add_calendar_columns(df, "t").collect()
    assert (rows[0].weekday, rows[0].weekday_en, rows[0].weekday_short, rows[0].weekday_cn) == (
        1, "Monday", "Mon.", "星期一")
    assert (rows[1].weekday, rows[1].weekday_short, rows[1].time) == (7, "Sun.", "00:00:01")
    assert all(v is None for k, v in rows[2].asDict().items())


@pytest.mark.parametrize("amount,unit,want", [
    (1, "month", dt.datetime(2028, 2, 29, 10, 0)), (-1, "year", dt.datetime(2027, 1, 31, 10, 0)),
    (8, "day", dt.datetime(2028, 2, 8, 10, 0)), (-90, "minute", dt.datetime(2028, 1, 31, 8, 30)),
    (3600, "second", dt.datetime(2028, 1, 31, 11, 0)), (25, "hour", dt.datetime(2028, 2, 1, 11, 0))])
def test_deadline_shifts(spark, amount, unit, want):
    df = spark.createDataFrame([(dt.datetime(2028, 1, 31, 10, 0),)], "t timestamp_ntz")
    r = add_deadline(df, "t", amount, unit, dt.date(2026, 11, 30)).first()
    assert r.deadline == want and r.days_apart == (dt.date(2028, 1, 31) - dt.date(2026, 11, 30)).days


def test_deadline_distance_does_not_overflow(spark):
    df = spark.createDataFrame([(dt.datetime(1990, 1, 1, 0, 0),), (None,)], "t timestamp_ntz")
    rows = add_deadline(df, "t", as_of=dt.date(2026, 11, 30)).collect()
    assert rows[0].days_apart == (dt.date(2026, 11, 30) - dt.date(1990, 1, 1)).days
    assert rows[1].deadline is None and rows[1].days_apart is None


def regex_style_parse(text, style):
    """Brute-force parse of one style: a whole-string regex per style, fields by capture group."""
    import re as _re
    fields = {"yyyy": "y", "MM": "M", "dd": "d", "HH": "h", "mm": "m", "ss": "s"}
    pattern, order, i = "^", [], 0
    while i < len(style):
        for token, f in fields.items():
            if style.startswith(token, i):
                pattern += rf"(\d{{{len(token)}}})"
                order.append(f)
                i += len(token)
                break
        else:
            pattern += _re.escape(style[i])
            i += 1
    m = _re.fullmatch(pattern[1:], text or "", flags=_re.ASCII)
    if not m:
        return None
    v = {"y": 1970, "M": 1, "d": 1, "h": 0, "m": 0, "s": 0}
    v.update({f: int(g) for f, g in zip(order, m.groups())})
    try:
        return dt.datetime(v["y"], v["M"], v["d"], v["h"], v["m"], v["s"])
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_styles_match_a_regex_per_style(spark, folder):
    import os
    from memberlens.sources.tables import read_source
    b = read_source(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), "behavior").select("client_time")
    for r in normalize_dates(b, "client_time").collect():
        want_style, want_ts = None, None
        for style in DATE_STYLES:
            ts = regex_style_parse(r.client_time, style)
            if ts is not None:
                want_style, want_ts = style, ts
                break
        assert (r.style, r.ts) == (want_style, want_ts), r


def test_period_filter_bounds(spark):
    from memberlens.functions.dates import in_period
    # Made-up times around the bounds of a two-day period.
    df = spark.createDataFrame([(dt.datetime(2026, 11, 21, 23, 59, 59),), (dt.datetime(2026, 11, 22),),
                                (dt.datetime(2026, 11, 23, 23, 59),), (dt.datetime(2026, 11, 24),), (None,)],
                               "t timestamp_ntz")
    inside = df.where(in_period("t", dt.date(2026, 11, 22), dt.date(2026, 11, 24))).collect()
    assert [r.t for r in inside] == [dt.datetime(2026, 11, 22), dt.datetime(2026, 11, 23, 23, 59)]
    assert df.where(in_period("t", end=dt.date(2026, 11, 22))).count() == 1
    assert df.where(in_period("t", start=dt.datetime(2026, 11, 23, 23, 59))).count() == 2
